"""Sum n-gram weights from a model table for each document.

The table can be any size. A bounded number of its most frequent keys are broadcast and summed
map-side, which also keeps hot keys out of the shuffle. The remaining keys go through a shuffle
join, after a bounded-size Bloom filter drops those that are definitely not in the table.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod, rint, xxhash64

from plumbline.functions.columns import quoted
from plumbline.llm.arrays import row_sums
from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.llm.text import blocks, text_or_empty

NO_KEY = 0
MAX_FILTER_WORDS = (1 << 22) - 3
# Two primes below 64; a key modulo each gives its bit positions in a Bloom filter word.
_BIT_MODULI = (59, 61)
# Weights are rounded to multiples of this so that sums do not depend on the order of addition.
QUANTIZATION_STEP = 2.0**-30


class Items(NamedTuple):
    """Dictionary-encoded items for a batch of texts.

    Text i contains the items `codes[offsets[i]:offsets[i + 1]]`; item j has the keys `keys[:, j]`.
    """

    keys: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class Corpus:
    """Documents whose metrics are aggregated by id and joined back to the original rows.

    If ids are not unique (including repeated nulls), `variant` holds a hash of the text to
    disambiguate the join key.
    """

    def __init__(self, docs: DataFrame):
        ids_are_unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
        text = text_or_empty(docs["text"])
        self._docs = docs
        self._doc_id = docs["doc_id"].cast("long")
        self._variant = lit(0).cast("long") if ids_are_unique else xxhash64(text)
        self.texts = docs.select(
            self._doc_id, self._variant.alias("variant"), text.alias("text")
        )

    def with_measures(self, *metric_dfs: DataFrame) -> DataFrame:
        """Join the metric tables to the documents, replacing columns with the same names."""
        joined_df, metric_cols = self._docs, {}
        for df in metric_dfs:
            same_id = self._doc_id.eqNullSafe(df["doc_id"])
            joined_df = joined_df.join(df, same_id & (self._variant == df["variant"]))
            metric_cols |= {
                name: df[name] for name in df.drop("doc_id", "variant").columns
            }
        doc_cols = [
            name for name in self._docs.columns if name.lower() not in metric_cols
        ]
        return joined_df.select(
            *[self._docs[quoted(name)] for name in doc_cols], *metric_cols.values()
        )


def sum_weights(
    corpus: Corpus,
    model_df: DataFrame,
    extract_items: Callable[[pa.Array], Items],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return `n_items` and the sum of each weight over all item keys, per (doc_id, variant).

    `model_df` must be materialised, with a unique `key` and its `frequency`; all other columns are
    weights. Missing keys have weight 0. The result does not depend on `max_broadcast_keys`.
    """
    weight_cols = model_df.drop("key", "frequency").columns
    model_df = model_df.withColumns(
        {
            name: rint(col(name) / QUANTIZATION_STEP) * QUANTIZATION_STEP
            for name in weight_cols
        }
    )
    cutoff = frequency_cutoff(model_df.groupBy("frequency").count(), max_broadcast_keys)
    is_frequent = col("frequency") > cutoff
    frequent = model_df.where(is_frequent).toArrow()
    rare = model_df.where(~is_frequent)
    weights = np.stack(
        [np.append(frequent[name].to_numpy(), 0) for name in weight_cols], axis=1
    )
    lookup_arrays = frequent["key"].to_numpy(), weights, _build_bloom_filter(rare)
    lookup_bc = model_df.sparkSession.sparkContext.broadcast(lookup_arrays)

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, bloom_filter = lookup_bc.value
        key_index = pd.Index(keys)
        for block in blocks(batches):
            yield from _terms(
                block,
                extract_items(block["text"]),
                key_index,
                weights,
                bloom_filter,
                weight_cols,
            )

    sum_fields = ", ".join(f"{name}_sum double" for name in weight_cols)
    schema = f"doc_id long, variant long, key long, n_items long, {sum_fields}"
    terms = corpus.texts.mapInArrow(look_up_weights, schema).join(
        rare.drop("frequency"), "key", "left"
    )
    n_copies = count("n_items")
    totals = [
        (F.sum(coalesce(f"{name}_sum", name)) / n_copies).alias(name)
        for name in weight_cols
    ]
    metrics_df = terms.groupBy("doc_id", "variant").agg(
        F.max("n_items").alias("n_items"), *totals
    )
    return materialise_and_clean_shuffle(metrics_df)


def frequency_cutoff(key_counts: DataFrame, max_keys: int) -> int:
    """Return the lowest frequency exceeded by at most `max_keys` keys, or -1 if all keys fit.

    `key_counts` holds the `count` of keys per `frequency`. It is small enough to collect, because
    frequencies that sum to n have at most sqrt(2n) distinct values.
    """
    counts = key_counts.toArrow().sort_by([("frequency", "descending")])
    excluded = counts["frequency"].to_numpy()[
        np.cumsum(counts["count"].to_numpy()) > max_keys
    ]
    return int(excluded[0]) if len(excluded) else -1


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    n_words = min(df.count() // 3 | 1, MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(pmod(key, {modulus})))" for modulus in _BIT_MODULI
    )
    by_word = df.groupBy(pmod("key", n_words).alias("word"))
    nonzero_words = by_word.agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _bloom_might_contain(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce([1 << keys % modulus for modulus in _BIT_MODULI])
    return (bloom_filter[keys % len(bloom_filter)] & masks == masks) & (keys != NO_KEY)


def _terms(
    block: pa.RecordBatch,
    items: Items,
    key_index: pd.Index,
    weights: np.ndarray,
    bloom_filter: np.ndarray,
    weight_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per rare-key occurrence, then one per text with its frequent-key sums."""
    columns = [
        "doc_id",
        "variant",
        "key",
        "n_items",
        *[f"{name}_sum" for name in weight_cols],
    ]
    doc_keys = block.select(["doc_id", "variant"])
    item_weights = np.zeros((items.keys.shape[1], len(weight_cols)))
    for keys in items.keys.view(np.int64):
        indices = key_index.get_indexer(keys)
        item_weights += weights[indices]
        is_rare = indices < 0
        is_rare[is_rare] = _bloom_might_contain(keys[is_rare], bloom_filter)
        positions = np.flatnonzero(is_rare[items.codes])
        rows = doc_keys.take(np.searchsorted(items.offsets, positions, "right") - 1)
        null_cols = [
            pa.nulls(len(rows), dtype)
            for dtype in ["int64", *["double"] * len(weight_cols)]
        ]
        yield pa.record_batch(
            [*rows.columns, keys[items.codes[positions]], *null_cols], columns
        )
    # Use doc_id as a placeholder join key, only to avoid partition skew.
    sums = row_sums(item_weights[items.codes], items.offsets).T
    yield pa.record_batch(
        [*doc_keys.columns, block["doc_id"], np.diff(items.offsets), *sums], columns
    )
