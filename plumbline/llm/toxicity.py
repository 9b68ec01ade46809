"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Features are binary (present or absent), so an insult is not diluted in a long text. Word stems
are also used as unigrams, so the model generalises to other forms of a word. As in large-scale
FTRL, a feature is included in the model only when its counts justify a weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct, xxhash64

from plumbline.llm.arrays import (
    to_list_array,
    combine,
    row_sums,
    offsets_to_row_indices,
    runs,
    splitmix64,
)
from plumbline.llm.ftrl import Ftrl, sigmoid
from plumbline.llm.sampling import labelled_sample
from plumbline.llm.tables import materialise_and_clean_shuffle, sum_counts_by_key
from plumbline.llm.text import (
    blocks,
    hash_strings,
    normalise_text,
    split_words,
    apply_text_udf,
)
from plumbline.sources.workspace import scratch_area

# Word offsets relative to a feature's first word: unigram, bigram, trigram and two skip-grams.
NGRAM_OFFSETS = ((), (1,), (1, 2), (2,), (3,))
STEM_LENGTHS = (4, 5, 6, 7)
MIN_TOXIC_TEXTS = 2
LLR_THRESHOLD_FACTOR = 0.7
MAX_FEATURES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of at most `MAX_FEATURES` feature hashes and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        ftrl: Ftrl = Ftrl(),
    ) -> "ToxicityModel":
        """Train on the full texts of at most `max_examples` rows of `labels` (doc_id, toxic).

        Labels other than 0 and 1 are skipped. Texts are deduplicated and labelled toxic if any
        duplicate is. With no labels, the model predicts every text as non-toxic.
        """
        valid_labels = labels.where("toxic IN (0, 1)").select(
            "doc_id", col("toxic").alias("label")
        )
        with scratch_area(docs.sparkSession) as area:
            sample = labelled_sample(docs, valid_labels, max_examples, area)
            n_toxic, n_total = sample.agg(
                count_if(col("label") == 1), F.count("*")
            ).first()
            if not n_toxic:
                return cls(np.zeros(0, np.int64), np.zeros(0), -math.log(n_total + 2))
            features = _select_features(sample, n_toxic, n_total)
            examples = materialise_and_clean_shuffle(
                _build_training_examples(sample, features), area
            )
            weights = ftrl.fit(examples, len(features) + 1)
        nonzero = np.flatnonzero(weights[:-1])
        return cls(features[nonzero], weights[nonzero], float(weights[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns `score` (0 to 1) and `predicted` (1 if score >= 0.5).

        Only the text column is read. Null or empty texts are scored from the intercept alone.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(self.features), self.weights)
        )
        intercept = self.intercept

        def score_block(texts: pa.Array) -> pa.Array:
            feature_index, weights = model_bc.value
            indices, offsets = _match_features(texts, feature_index)
            return pa.array(sigmoid(intercept + row_sums(weights[indices], offsets)))

        scored = docs.withColumn("score", apply_text_udf(score_block, "double"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame, max_score: float = 0.5) -> DataFrame:
        """Return the rows that score below `max_score`, with their columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("document")))
        return scored.where(col("score") < max_score).select("document.*")


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences, one pair of arrays per feature type."""
    words = split_words(normalise_text(texts))
    row_indices = offsets_to_row_indices(words.offsets)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        hashes = splitmix64(hash_strings(stems.dictionary) + np.uint64(length)).view(
            np.int64
        )
        has_stem = (pc.utf8_length(words.distinct).to_numpy() >= length)[words.codes]
        yield row_indices[has_stem], hashes[stems.indices.to_numpy()][
            words.codes[has_stem]
        ]
    hashes = hash_strings(words.distinct)[words.codes]
    for word_offsets in NGRAM_OFFSETS:
        max_offset = max(word_offsets, default=0)
        count = max(len(hashes) - max_offset, 0)
        ngrams = hashes[:count]
        for offset in word_offsets:
            ngrams = combine(
                ngrams + np.uint64(offset), hashes[offset : offset + count]
            )
        same_text = row_indices[:count] == row_indices[max_offset:]
        yield row_indices[:count][same_text], ngrams[same_text].view(np.int64)


def _match_features(
    texts: pa.Array, feature_index: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct matches in `feature_index` as CSR indices and row offsets."""
    pairs = []
    for row_indices, hashes in _extract_features(texts):
        indices = feature_index.get_indexer(hashes)
        found = indices >= 0
        pairs.append(row_indices[found] << 32 | indices[found])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[runs(pairs)[:-1]]
    return pairs.astype(np.int32), np.searchsorted(
        pairs >> 32, np.arange(len(texts) + 1)
    )


def _select_features(sample: DataFrame, n_toxic: int, n_total: int) -> np.ndarray:
    """Select features that are significantly more frequent in toxic texts than in clean ones.

    The log-likelihood ratio threshold increases with the number of features tested.
    """
    candidates = _count_top_features(sample.where("label = 1"))
    features = candidates["key"].to_numpy()
    toxic_counts = candidates["frequency"].to_numpy()
    clean_counts = _document_frequencies(features, sample.where("label = 0"))
    n_clean = n_total - n_toxic
    llr = (
        _log_likelihood(toxic_counts, n_toxic)
        + _log_likelihood(clean_counts, n_clean)
        - _log_likelihood(toxic_counts + clean_counts, n_total)
    )
    higher_in_toxic = toxic_counts * n_clean > clean_counts * n_toxic
    return np.sort(
        features[
            higher_in_toxic & (llr > LLR_THRESHOLD_FACTOR * math.log(len(features) + 1))
        ]
    )


def _log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
    outcomes = np.stack([successes, trials - successes])
    return (outcomes * np.log(np.maximum(outcomes, 1) / max(trials, 1))).sum(axis=0)


def _count_top_features(texts: DataFrame) -> pa.Table:
    """Return the features with the highest document frequency as (key, frequency) rows."""

    def count_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in blocks(batches):
            for row_indices, hashes in _extract_features(block["text"]):
                is_first = ~pd.Index(combine(hashes, row_indices)).duplicated()
                yield np.unique(hashes[is_first], return_counts=True)

    # Most n-grams occur only once, so a larger map-side aggregation buffer would not help.
    partial_counts = texts.mapInArrow(
        lambda batches: sum_counts_by_key(count_features(batches), max_keys=200_000),
        "key long, frequency long",
    )
    counts = partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency"))
    frequent = counts.where(col("frequency") >= MIN_TOXIC_TEXTS)
    return frequent.orderBy(desc("frequency"), "key").limit(MAX_FEATURES).toArrow()


def _document_frequencies(features: np.ndarray, texts: DataFrame) -> np.ndarray:
    """Count the texts that contain each feature."""
    index_bc = texts.sparkSession.sparkContext.broadcast(pd.Index(features))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index_bc.value), np.int64)
        for block in blocks(batches):
            counts += np.bincount(
                _match_features(block["text"], index_bc.value)[0], minlength=len(counts)
            )
        indices = np.flatnonzero(counts)
        yield pa.record_batch([indices, counts[indices]], ["entry", "n"])

    by_feature = texts.mapInArrow(count_partition, "entry long, n long").groupBy(
        "entry"
    )
    totals = by_feature.agg(F.sum("n").alias("n")).toArrow()
    index_bc.destroy()
    counts = np.zeros(len(features), np.int64)
    counts[totals["entry"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Build (lot, label, features) rows, appending a constant feature for the intercept."""
    index_bc = sample.sparkSession.sparkContext.broadcast(pd.Index(features))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            indices, offsets = _match_features(block["text"], index_bc.value)
            indices = np.insert(indices, offsets[1:], len(index_bc.value))
            feature_lists = to_list_array(indices, offsets + np.arange(len(offsets)))
            yield pa.record_batch(
                [block["lot"], block["label"], feature_lists],
                ["lot", "label", "features"],
            )

    labelled_texts = sample.select(
        xxhash64("text").alias("lot"), col("label").cast("int"), "text"
    )
    return labelled_texts.mapInArrow(
        vectorise, "lot long, label int, features array<int>"
    )
