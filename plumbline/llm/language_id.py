"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own probability for every subword piece. A word's likelihood is the sum over
all its segmentations, and a text's is the product over its words. The probabilities are fitted by
expectation maximisation (EM), one Spark job per step, over the distinct words of each language.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from plumbline.llm.arrays import row_sums, offsets_to_row_indices, batch_slices
from plumbline.llm.lattice import Lattice, PieceTrie
from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.llm.text import (
    Words,
    blocks,
    byte_lengths,
    normalise_text,
    split_words,
    apply_text_udf,
    text_or_empty,
)
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import scratch_area

UNDETERMINED = "und"
MAX_LANGUAGES = 512
LONGEST_WORD = 256
POOLED_SHARE = 0.01
UNIFORM_SHARE = 0.001
_CELLS_PER_LATTICE = 1 << 19


def read_vocabulary(rank_file: str) -> list[bytes]:
    """Read the subword pieces from a tiktoken rank file."""
    lines = Path(rank_file).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `log_p[piece, i]` is a piece's log probability in `languages[i]`."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_p: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Sequence[bytes],
        documents_per_language: int = 5000,
        steps: int = 3,
    ) -> "LanguageModel":
        """Fit the model on `text` and `lang`, skipping rows where either is null.

        Languages with more than `documents_per_language` rows are downsampled by hash to about that
        many. To bound the model size, raises ValueError if there are over `MAX_LANGUAGES` labels.
        """
        labelled_df = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
        doc_counts = (
            labelled_df.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        trie = PieceTrie.of(vocabulary)
        log_p = _smoothed_log_probs(np.zeros((len(vocabulary), len(doc_counts))))
        with scratch_area(docs.sparkSession) as area:
            word_counts_df = materialise_and_clean_shuffle(
                _word_counts(
                    _sample_by_language(labelled_df, doc_counts, documents_per_language)
                ),
                area,
            )
            for _ in range(steps):
                log_p = _smoothed_log_probs(
                    _expected_counts(word_counts_df, trie, log_p)
                )
        return cls(tuple(row.lang for row in doc_counts), trie, log_p)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `lang_pred` column and its confidence `score` (0 to 1).

        Only the text is used. The prior is uniform, and ties resolve to the first language by name.
        Words in a text are not independent, so the score is the posterior after dividing the log
        likelihoods by the square root of the word count. Texts that are null or have no letters get
        `und` with score 0, as do all texts if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.trie), self.log_p)
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            trie, log_p = broadcast_model.value
            language_ids, scores = _predict_languages(texts, PieceTrie(*trie), log_p)
            return pa.StructArray.from_arrays(
                [labels.take(language_ids), scores], ["lang_pred", "score"]
            )

        prediction = apply_text_udf(predict_batch, "lang_pred string, score double")
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` with a score of at least `min_score`.

        `languages` defaults to all of the model's languages. Rows are returned unchanged.
        """
        is_target_language = col("lang_pred").isin(
            *(self.languages if languages is None else languages)
        )
        predictions_df = self.predict(
            docs.select("text", struct("*").alias("document"))
        )
        return predictions_df.filter(
            is_target_language & (col("score") >= min_score)
        ).select("document.*")


def _split_bounded_words(texts: pa.Array) -> Words:
    """Normalise texts and split them into words of at most `LONGEST_WORD` characters.

    Longer words are chunked because a lattice takes a step per position in its longest word.
    """
    normalised = normalise_text(texts)
    words = split_words(normalised)
    if byte_lengths(words.distinct).max(initial=0) <= LONGEST_WORD:
        return words
    return split_words(
        pc.replace_substring_regex(normalised, f"[^ ]{{{LONGEST_WORD}}}", r"\0 ")
    )


def _sample_by_language(
    labelled_df: DataFrame, doc_counts: Sequence[tuple[str, int]], sample_size: int
) -> DataFrame:
    rows = [
        (lang, language_id, sample_size / count)
        for language_id, (lang, count) in enumerate(doc_counts)
    ]
    fractions_df = create_local_df(
        labelled_df.sparkSession, rows, "lang string, language long, share double"
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / float(2**53)
    joined_df = labelled_df.select("doc_id", "text", "lang").join(
        broadcast(fractions_df), "lang"
    )
    return joined_df.filter(uniform_hash < col("share")).select(
        "language", text_or_empty().alias("text")
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = _split_bounded_words(block["text"])
            languages = block["language"].to_numpy()[
                offsets_to_row_indices(words.offsets)
            ]
            pairs, counts = np.unique(languages << 32 | words.codes, return_counts=True)
            word_strings = words.distinct.take(pairs & 0xFFFFFFFF).cast(pa.string())
            yield pa.record_batch(
                [pairs >> 32, word_strings, counts], ["language", "word", "n"]
            )

    partial_df = sample_df.mapInArrow(count_words, "language long, word string, n long")
    return partial_df.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _expected_counts(
    word_counts_df: DataFrame, trie: PieceTrie, log_p: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under the current probabilities (the E-step)."""
    broadcast_model = word_counts_df.sparkSession.sparkContext.broadcast(
        (tuple(trie), log_p)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(*broadcast_model.value[0])
        log_p = broadcast_model.value[1]
        piece_counts = np.zeros(log_p.size)
        for batch in batches:
            languages = batch["language"].to_numpy()
            counts = batch["n"].to_numpy()
            for word_slice, lattice in _build_lattices(batch["word"], trie, 4):
                flat_indices = (
                    lattice.pieces * log_p.shape[1]
                    + languages[word_slice][lattice.words]
                )
                posteriors = lattice.edge_shares(log_p.ravel()[flat_indices])
                np.add.at(
                    piece_counts,
                    flat_indices,
                    posteriors * counts[word_slice][lattice.words],
                )
        flat_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            [flat_indices, piece_counts[flat_indices]], ["cell", "uses"]
        )

    partial_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell long, uses double"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    counts = np.zeros(log_p.size)
    counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts.reshape(log_p.shape)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities smoothed across languages, so no rare piece decides a prediction."""
    per_language = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = per_language.sum(axis=1, keepdims=True) / max(counts.shape[1], 1)
    smoothed = per_language + POOLED_SHARE * pooled + UNIFORM_SHARE / len(counts)
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)


def _build_lattices(
    words: pa.Array, trie: PieceTrie, num_columns: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices of bounded size, prefixing each word with the space the vocabulary expects."""
    prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
    for word_slice in batch_slices(
        byte_lengths(prefixed_words), _CELLS_PER_LATTICE // num_columns
    ):
        yield word_slice, Lattice(prefixed_words[word_slice], trie)


def _predict_languages(
    texts: pa.Array, trie: PieceTrie, log_p: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each text's most likely language.

    An index equal to the number of languages means undetermined.
    """
    num_languages = log_p.shape[1]
    if not num_languages:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    words = _split_bounded_words(texts)
    word_log_p = np.empty((num_languages, len(words.distinct)))
    for word_slice, lattice in _build_lattices(words.distinct, trie, num_languages):
        word_log_p[:, word_slice] = lattice.log_likelihoods(log_p).T
    text_log_p = np.stack(
        [
            row_sums(language_log_p[words.codes], words.offsets)
            for language_log_p in word_log_p
        ]
    )
    logits = text_log_p / np.sqrt(np.maximum(np.diff(words.offsets), 1))
    scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return np.where(has_letter, text_log_p.argmax(axis=0), num_languages), np.where(
        has_letter, scores, 0
    )
