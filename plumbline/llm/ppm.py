"""A pretrained byte-level language model using prediction by partial matching (PPM).

Each byte is predicted from the longest known context. If it was never seen in that context, the
model escapes to the next shorter one, excluding bytes already ruled out, and finally falls back to
a uniform distribution. As in method C (Moffat, 1990), a context's escape count is its number of
distinct next bytes, and shorter contexts are updated only on an escape. These counts do not depend
on the order of the training texts, so Spark can aggregate them.

The trie is a table with one row per node, keyed by the node's bytes prefixed with a sentinel 1 bit.
A node's weight is its change in log probability relative to its shorter suffix, plus the cost of
escaping from it as the next context. Summing the weights of all nodes that a text visits gives the
text's log probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log10, shiftright

from plumbline.llm.tables import materialise_and_clean_shuffle, sum_counts_by_key
from plumbline.llm.text import blocks, text_or_empty, to_utf8
from plumbline.llm.weights import Corpus, Items, sum_weights
from plumbline.sources.workspace import scratch_area

MAX_ORDER = 6
# Text delimiters: two bytes that never occur in UTF-8. Any byte except START can be predicted.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 255
_ROOT = 1


@dataclass(frozen=True)
class PartialMatchModel:
    """A PPM trie stored as (key, frequency, weight) rows, for contexts of up to `order` bytes.

    `floor` is the log10 probability of an unseen byte, excluding escapes from longer contexts.
    """

    trie: DataFrame
    order: int
    floor: float

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> "PartialMatchModel":
        """Fit on every byte of every text, including duplicates. No rows give a uniform model."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        with scratch_area(docs.sparkSession) as scratch_dir:
            trie = materialise_and_clean_shuffle(
                _counts_to_weights(_nodes(docs, order, scratch_dir), scratch_dir)
            )
        root = trie.where(col("key") == _ROOT).first()
        return cls(
            trie, order, (root.weight if root else 0) - math.log10(ALPHABET_SIZE)
        )

    def measure(self, corpus: Corpus, max_broadcast_keys: int = 1 << 20) -> DataFrame:
        """Return each text's log10 probability (`score`), code length (`bits`) and `n_symbols`."""
        order = self.order
        weight_sums = sum_weights(
            corpus,
            self.trie,
            lambda texts: _suffix_keys(texts, order),
            max_broadcast_keys,
        )
        n_symbols = col("n_items") - 1
        score = col("weight") + n_symbols * self.floor
        return weight_sums.select(
            "doc_id",
            "variant",
            score.alias("score"),
            (-score / math.log10(2)).alias("bits"),
            n_symbols.alias("n_symbols"),
        )


def _encode_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol and its `order` predecessors packed into an integer, plus text offsets.

    The symbols are the bytes of a text's lowercased words, with one space after each word, followed
    by END. A text's first window holds only START padding, which is a context but is not predicted.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, _ = to_utf8(
        pc.binary_join_element_wise(START * 8, lowercased, b" " + END, b"")
    )
    data = np.where((data >= 0x09) & (data <= 0x0D), np.uint8(0x20), data)
    is_extra_space = data == 0x20
    is_extra_space[1:] &= (data[:-1] == 0x20) | (data[:-1] == START[0])
    data = data[~is_extra_space]

    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)).astype(np.int64)
    start_window = int.from_bytes(START * 8, "big", signed=True)
    windows = windows[(data[7:] != START[0]) | (windows == start_window)]
    offsets = np.append(np.flatnonzero(windows == start_window), len(windows))
    return windows & (256 ** (order + 1) - 1), offsets


def _suffix_keys(texts: pa.Array, order: int) -> Items:
    """Return the trie keys of all suffixes of each distinct window."""
    windows, offsets = _encode_windows(texts, order)
    codes, unique_windows = pd.factorize(windows)
    sentinel_bits = 256 ** np.arange(1, order + 2)[:, None]
    return Items(unique_windows & (sentinel_bits - 1) | sentinel_bits, codes, offsets)


def _nodes(docs: DataFrame, order: int, scratch_dir: str) -> DataFrame:
    """Return all trie nodes with their `suffix`, corpus `frequency` and PPM count `n`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            windows, offsets = _encode_windows(texts, order)
            keys, counts = np.unique(
                np.delete(windows, offsets[:-1]), return_counts=True
            )
            return keys | 256 ** (order + 1), counts

        return sum_counts_by_key(
            count_block(block["text"]) for block in blocks(batches)
        )

    texts = docs.select(text_or_empty().alias("text"))
    counts = texts.mapInArrow(count_partition, "key long, frequency long")
    levels, count_expr = [], F.sum("frequency")
    for sentinel_bit in (256**length for length in range(order, -1, -1)):
        level = counts.groupBy("key").agg(
            F.sum("frequency").alias("frequency"), count_expr.alias("n")
        )
        levels.append(
            materialise_and_clean_shuffle(level, scratch_dir).withColumn(
                "suffix", col("key") % sentinel_bit + sentinel_bit
            )
        )
        counts, count_expr = levels[-1].selectExpr("suffix AS key", "frequency"), count(
            "*"
        )
    return reduce(DataFrame.union, levels)


def _counts_to_weights(nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Convert counts to weights. Window partitions are small: at most 255 nodes per context."""
    context_window = Window.partitionBy("context")
    n_distinct = count("*").over(context_window)
    counts = nodes.withColumn("context", shiftright("key", 8)).withColumns(
        {"escapes": n_distinct, "total": F.sum("n").over(context_window) + n_distinct}
    )
    counts = materialise_and_clean_shuffle(counts, scratch_dir)
    suffix_counts = counts.selectExpr(
        "key AS suffix", "n AS shorter_n", "total AS shorter_total"
    )
    joined = counts.join(suffix_counts, "suffix", "left").fillna(
        {"shorter_n": 1, "shorter_total": ALPHABET_SIZE}
    )
    total_after_exclusion = col("shorter_total") - F.sum("shorter_n").over(
        context_window
    )
    escape = log10(expr("escapes / total * shorter_total") / total_after_exclusion)
    gain = expr("log10(n / total) - log10(shorter_n / shorter_total)")
    weighted = joined.withColumns({"escape": escape, "gain": gain})
    contributions = weighted.selectExpr(
        "stack(2, key, frequency, gain - escape, context, frequency, escape / escapes) "
        "AS (key, frequency, weight)"
    )
    return contributions.groupBy("key").agg(
        F.max("frequency").alias("frequency"), F.sum("weight").alias("weight")
    )
