"""Document scoring with a PPM model and a word-frequency baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from plumbline.llm.ppm import PartialMatchModel
from plumbline.llm.tables import materialise_and_clean_shuffle, sum_counts_by_key
from plumbline.llm.text import blocks, hash_strings, split_words, text_or_empty
from plumbline.llm.weights import Corpus, Items, sum_weights

_END_KEY = np.uint64(1)


@dataclass(frozen=True)
class WordFrequencyModel:
    """A unigram model with add-one smoothing. Tokens are a text's words plus an end token."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordFrequencyModel":
        """Fit the model by counting every token in `docs`."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = (_tokenize(block["text"]) for block in blocks(batches))
            return sum_counts_by_key(
                (keys[0], np.bincount(codes)) for keys, codes, _ in items
            )

        texts = docs.select(text_or_empty().alias("text"))
        partial_df = texts.mapInArrow(count_tokens, "key long, frequency long")
        counts_df = materialise_and_clean_shuffle(
            partial_df.groupBy("key").agg(F.sum("frequency").alias("frequency"))
        )
        num_tokens, vocab_size = counts_df.agg(F.sum("frequency"), count("*")).first()
        return cls(counts_df, num_tokens or 0, vocab_size)

    def measure(self, corpus: Corpus, max_broadcast_keys: int = 1 << 18) -> DataFrame:
        """Return `n_tokens`, `n_known`, `train_tokens` and log10 probability `base_score` per text."""
        weights_df = self.counts.withColumns(
            {"weight": expr("log10(frequency + 1)"), "one": lit(1)}
        )
        log_total = math.log10(self.tokens + self.distinct + 1)
        return sum_weights(corpus, weights_df, _tokenize, max_broadcast_keys).select(
            "doc_id",
            "variant",
            col("n_items").alias("n_tokens"),
            col("one").cast("long").alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            (col("weight") - col("n_items") * log_total).alias("base_score"),
        )


def score_documents(
    docs: DataFrame, training_docs: DataFrame, order: int = 5
) -> DataFrame:
    """Fit both models on all of `training_docs` and add their metrics to every row of `docs`.

    Both models split on ASCII whitespace and lowercase A to Z, so their scores are comparable. Null
    text is treated as empty, so only its end token is scored. Duplicate rows each count in training
    and get identical scores; null IDs are preserved. Added columns replace existing columns of the
    same name.
    """
    corpus = Corpus(docs)
    return corpus.with_measures(
        WordFrequencyModel.fit(training_docs).measure(corpus),
        PartialMatchModel.fit(training_docs, order).measure(corpus),
    )


def _tokenize(texts: pa.Array) -> Items:
    words = split_words(texts)
    keys = np.append(hash_strings(words.distinct), _END_KEY)
    codes = np.insert(words.codes, words.offsets[1:], len(keys) - 1)
    return Items(keys[None, :], codes, words.offsets + np.arange(len(words.offsets)))
