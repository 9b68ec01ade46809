"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), built by count joins.

    p(w | c) = (count(cw) - discount(count(cw))) / total(c) + backoff(c) * p(w | suffix(c))

Lower orders use continuation counts: the number of distinct words that precede an n-gram. Unigrams
back off to a uniform distribution over the vocabulary plus one unknown word.

The model is a table of hashed n-grams. An n-gram's weight is its log gain over the backoff
estimate, plus its own log backoff as the next context, so the weights of a text's n-grams sum to
its log10 probability.

Only windows (the highest-order n-grams) are counted. They are sharded by their last two words, so
each shard can derive all its lower orders except unigrams. One exchange between shards aggregates
the unigram and context counts, then each shard computes its own n-gram weights. Large corpora are
processed in multiple passes, each of which frees its disk space when it finishes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, octet_length

from plumbline.llm.arrays import (
    combine,
    sizes_to_offsets,
    unique_with_inverse,
    runs,
    sort_with_indices,
    concat_ranges,
)
from plumbline.llm.sharded_weights import ENTRIES_SCHEMA, ShardedWeights, entries
from plumbline.llm.shards import (
    StagedShards,
    dealt,
    pack_arrays,
    pack_ragged,
    packed_schema,
    packed_sizes,
    hash_to_shard,
    shard_ranges,
    unpack_arrays,
)
from plumbline.llm.tables import shuffle_partitions
from plumbline.llm.text import blocks, hash_words, text_or_empty
from plumbline.llm.weights import NO_KEY, Corpus
from plumbline.sources.workspace import scratch_area

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Training text sizes in bytes: the maximum per shard, and the minimum to justify a separate pass.
SHARD_BYTES = 5 << 20
TURN_BYTES = 24 << 20
MAX_COUNTING_TURNS, MAX_WEIGHING_TURNS = 3, 9
_START, _END = 1, 2
# Aggregates per key. As an n-gram: its frequency and, for a unigram, its adjusted count. As a
# context: the total count of its extensions, and how many have a count of 1, 2, or 3 and above.
_TALLIES = ("frequency", "n", "total", "once", "twice", "more")


class WindowCounts(NamedTuple):
    """Distinct windows of `order` words and their frequencies, packed into one row per shard."""

    windows: StagedShards
    order: int
    turns: list[range]


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one order. `suffix` indexes into the next lower order."""

    key: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    frequency: np.ndarray
    n: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney model, stored as weights for n-grams of up to `order` words.

    `floor` is the log10 probability of an unknown word in an unknown context.
    """

    weights: ShardedWeights
    order: int
    floor: float

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Fit the model on the full text of every document. Scans `docs` several times.

        If `docs` is empty, the model assigns probability 1 to every text.
        """
        with scratch_area(docs.sparkSession) as area:
            return cls.estimate(count_windows(docs, order, area), area)

    @classmethod
    def estimate(cls, counts: WindowCounts, area: str) -> "KneserNeyModel":
        """Estimate the model from window counts. Consumes `counts`, which cannot be reused."""
        windows, order, passes = counts
        windows_df = windows.read()
        num_shards = passes[-1].stop
        spark = windows_df.sparkSession
        tallies_df = _aggregate_tallies(windows_df, order, num_shards)
        tallies = StagedShards(
            spark, f"{area}/tallies", tallies_df.schema.toDDL(), passes
        )
        tallies.append(tallies_df)

        histograms = _sum_histograms(tallies.read().coalesce(num_shards), order)
        discount_table = np.array(
            [(0, *discounts(dict(enumerate(level)))) for level in histograms]
        )
        total, n1, n2, *n3_plus = histograms[0]
        backoff = (
            discount_table[0] @ (0, n1, n2, sum(n3_plus)) / total if total else 1.0
        )
        unknown_prob = backoff / (n1 + n2 + sum(n3_plus) + 1)
        # Weight lookups need far less memory than weight computation, so fewer tasks are enough.
        num_buckets = math.ceil(num_shards / 3)

        def compute_weights(rows: pa.Table) -> pa.Table:
            return entries(
                *_compute_ngram_weights(
                    rows.sort_by("sender"), discount_table, total, unknown_prob
                ),
                num_buckets,
            )

        weight_dfs = (
            pass_windows.unionByName(pass_tallies, allowMissingColumns=True)
            .repartitionById(len(shard_range), "shard")
            .groupBy("shard")
            .applyInArrow(compute_weights, ENTRIES_SCHEMA)
            for pass_windows, pass_tallies, shard_range in zip(
                windows.use_up(), tallies.use_up(), passes, strict=True
            )
        )
        return cls(
            ShardedWeights.store(spark, weight_dfs, num_buckets),
            order,
            math.log10(unknown_prob),
        )

    @property
    def table(self) -> DataFrame:
        """One (key, frequency, weight) row per n-gram."""
        return self.weights.rows()

    def measure(self, corpus: Corpus, max_broadcast_keys: int = 1 << 20) -> DataFrame:
        """Return each text's `n_tokens` (words plus the end token) and per-token `perplexity`."""
        order = self.order

        def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            keys, offsets = _ngram_keys(texts, order)
            return keys[1:], offsets

        num_tokens = col("n_items") - 1
        perplexity = F.pow(10, -(col("weight") / num_tokens + self.floor))
        return self.weights.sums(corpus, extract_keys, max_broadcast_keys).select(
            "doc_id",
            "variant",
            num_tokens.alias("n_tokens"),
            perplexity.alias("perplexity"),
        )


def count_windows(docs: DataFrame, order: int, area: str) -> WindowCounts:
    """Count the windows formed by each word or end token and the `order` - 1 preceding words."""
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = max(math.ceil(total_bytes / SHARD_BYTES), shuffle_partitions(spark))
    max_passes = math.ceil(total_bytes / TURN_BYTES)
    weighting_passes = shard_ranges(num_shards, min(max_passes, MAX_WEIGHING_TURNS))
    counting_passes = shard_ranges(num_shards, min(max_passes, MAX_COUNTING_TURNS))
    window_dfs = [
        _build_windows(texts, order, num_shards, shard_range)
        for shard_range in counting_passes
    ]
    windows = StagedShards(
        spark, f"{area}/windows", window_dfs[0].schema.toDDL(), weighting_passes
    )
    for df in window_dfs:
        windows.append(df)
    return WindowCounts(windows, order, weighting_passes)


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key matrix and per-text offsets, including start and end tokens.

    Row n holds the key of the n-gram ending at each position.
    """
    hashes, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    offsets = sizes_to_offsets(lengths + 2)
    starts = offsets[:-1]
    keys = np.full((order + 1, offsets[-1]), NO_KEY, np.uint64)
    keys[1, starts], keys[1, offsets[1:] - 1] = _START, _END
    keys[1][concat_ranges(starts + 1, lengths)] = hashes
    for length in range(2, order + 1):
        keys[length, 1:] = combine(keys[length - 1, :-1], keys[1, 1:])
        keys[length, concat_ranges(starts, np.minimum(lengths + 2, length - 1))] = (
            NO_KEY
        )
    return keys.view(np.int64), offsets


def _build_windows(
    texts: DataFrame, order: int, num_shards: int, shard_range: range
) -> DataFrame:
    """Extract and count the windows that belong to the shards in `shard_range`.

    Words are stored in reverse order, with `NO_KEY` padding positions before the start of a text.
    """
    word_cols = [f"word{lag}" for lag in range(order)]

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, offsets = _ngram_keys(block["text"], min(order, 2))
            shard_ids = hash_to_shard(keys[-1], num_shards)
            ends = np.flatnonzero(
                (shard_ids >= shard_range.start)
                & (shard_ids < shard_range.stop)
                & (keys[1] != _START)
            )
            starts = np.repeat(offsets[:-1], np.diff(np.searchsorted(ends, offsets)))
            positions = ends - np.arange(order)[:, None]
            words = np.where(
                positions >= starts, keys[1].take(positions, mode="clip"), NO_KEY
            )
            unique_indices, frequency = _deduplicate_windows(
                reduce(combine, words).view(np.int64), np.ones_like(ends)
            )
            columns = dict(
                zip(word_cols, words.take(unique_indices, axis=1)), frequency=frequency
            )
            yield pa.record_batch(
                dealt(shard_ids[ends[unique_indices]], num_shards, **columns)
            ).take(list(shard_range))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = counts = np.empty(0, np.int64)
        codes = np.empty((order, 0), np.int64)
        for batch in batches:
            words = [
                (vocabulary[row], unpack_arrays(batch[name]))
                for row, name in zip(codes, word_cols)
            ]
            codes, vocabulary = _dictionary_encode(np.concatenate(sum(words, ())))
            codes, counts = codes.reshape(order, -1), np.append(
                counts, unpack_arrays(batch["frequency"])
            )
            unique_indices, counts = _deduplicate_windows(
                _assign_window_ids(codes, len(vocabulary)), counts
            )
            codes, shard = codes.take(unique_indices, axis=1), batch["shard"][:1]
        columns = {"vocabulary": vocabulary, "codes": codes.ravel(), "uses": counts}
        packed = {name: pack_arrays([values]) for name, values in columns.items()}
        yield pa.record_batch({"shard": shard, **packed})

    partial_df = texts.mapInArrow(
        emit_partial_counts, packed_schema(*word_cols, "frequency")
    )
    schema = packed_schema("vocabulary", "codes", "uses")
    return (
        partial_df.repartitionById(len(shard_range), "shard")
        .groupBy("shard")
        .applyInArrow(merge_counts, schema)
    )


def _dictionary_encode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index and the sorted vocabulary."""
    codes, distinct = pd.factorize(words, size_hint=len(words) // 16)
    vocabulary, ranks = unique_with_inverse(distinct)
    return ranks.take(codes), vocabulary


def _assign_window_ids(codes: np.ndarray, vocab_size: int) -> np.ndarray:
    """Assign an ID to each distinct window. Sorting by ID groups windows that share a suffix."""
    window_ids = codes[0]
    for i, preceding_codes in enumerate(codes[1:]):
        window_ids = (
            unique_with_inverse(window_ids)[1] if i else window_ids
        ) * vocab_size + preceding_codes
    return window_ids


def _deduplicate_windows(
    window_ids: np.ndarray, frequency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the total frequency per distinct window, sorted by ID or hash."""
    sorted_ids, sort_indices = sort_with_indices(window_ids)
    offsets = runs(sorted_ids)
    return sort_indices[offsets[:-1]], np.diff(
        sizes_to_offsets(frequency[sort_indices])[offsets]
    )


def _sum_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, codes, values.astype(np.int64, copy=False))
    return sums


def _build_levels(words: np.ndarray, uses: np.ndarray) -> list[_NgramLevel]:
    """Derive suffix n-grams from distinct windows, shortest first. Unigram counts are partial."""
    levels = []
    prev_indices = np.zeros(1, np.int64)
    cumulative_counts = sizes_to_offsets(uses)
    for length in range(1, len(words) + 1):
        offsets = runs(*words[:length])
        is_complete = words[length - 1].take(offsets[:-1]) != NO_KEY
        indices, frequency = (
            offsets[:-1][is_complete],
            np.diff(cumulative_counts[offsets])[is_complete],
        )
        *context_words, last_word = (row.take(indices) for row in words[:length][::-1])
        context = (
            reduce(combine, context_words).view(np.int64)
            if context_words
            else last_word[:0]
        )
        key = combine(context, last_word).view(np.int64) if context_words else last_word
        suffix = np.bincount(prev_indices[1:], minlength=len(uses)).cumsum()[indices]
        prev_indices = indices
        if levels:
            continuation_counts = np.bincount(suffix, minlength=len(levels[-1].key))
            # N-grams at the start of a text have no preceding word, so keep their raw frequency.
            levels[-1] = levels[-1]._replace(
                n=np.where(continuation_counts, continuation_counts, levels[-1].n)
            )
        levels.append(_NgramLevel(key, context, suffix, frequency, frequency))
    return levels


def _load_levels(rows: pa.Table | pa.RecordBatch, order: int) -> list[_NgramLevel]:
    words = unpack_arrays(rows["vocabulary"])[unpack_arrays(rows["codes"])]
    return _build_levels(words.reshape(order, -1), unpack_arrays(rows["uses"]))


def _shared_keys(
    levels: Sequence[_NgramLevel],
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the sorted keys that other shards may also count: unigrams and possible contexts.

    Also return indices into that array for each shared level's keys and each level's contexts.
    """
    level_keys = [level.key for level in levels[: max(len(levels) - 1, 1)]]
    parts = level_keys + [level.context for level in levels]
    keys, indices = unique_with_inverse(np.concatenate(parts))
    indices = np.split(indices, np.cumsum([len(part) for part in parts[:-1]]))
    return keys, indices[: len(level_keys)], indices[len(level_keys) :]


def _partial_tallies(levels: Sequence[_NgramLevel]) -> dict[str, np.ndarray]:
    """Return a shard's shared keys and its partial `_TALLIES` aggregates for them."""
    keys, key_indices, context_indices = _shared_keys(levels)
    frequency, unigram_counts = np.zeros((2, len(keys)), np.int64)
    unigram_counts[key_indices[0]] = levels[0].n
    for level, indices in zip(levels, key_indices):
        frequency[indices] = level.frequency
    for bigrams in levels[1:2]:
        frequency[keys == _START] = bigrams.frequency[bigrams.context == _START].sum()
    context_codes = np.concatenate(context_indices)
    n = np.concatenate([level.n for level in levels])[len(levels[0].n) :]
    context_tallies = [
        _sum_by_code(context_codes, values, len(keys))
        for values in (n, n == 1, n == 2, n > 2)
    ]
    return {
        "key": keys,
        **dict(zip(_TALLIES, [frequency, unigram_counts, *context_tallies])),
    }


def _aggregate_tallies(windows: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Aggregate `_TALLIES` across shards and return the totals for each shard's shared keys.

    Sorting a shard's rows by `sender` aligns the totals with its keys. Of the shards that hold an
    n-gram, only one receives its frequency and writes it to the model. One row per sender carries
    that sender's `histograms`, one for each n-gram order.
    """

    def emit_partial_tallies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            levels, histograms = _load_levels(row, order), [None] * num_shards
            histograms[row["shard"][0].as_py()] = [
                _histogram(level.n) for level in levels[1:]
            ]
            partial = _partial_tallies(levels)
            sender = pa.repeat(row["shard"][0], num_shards)
            columns = dealt(
                hash_to_shard(partial["key"], num_shards), num_shards, **partial
            )
            yield pa.record_batch(
                {
                    **columns,
                    "sender": sender,
                    "histograms": _histograms_to_arrow(histograms),
                }
            )

    def merge_tallies(rows: pa.Table) -> pa.Table:
        keys, codes = unique_with_inverse(unpack_arrays(rows["key"]))
        sums = {
            name: _sum_by_code(codes, unpack_arrays(rows[name]), len(keys))
            for name in _TALLIES
        }
        candidates = np.flatnonzero(unpack_arrays(rows["frequency"]))
        owners = np.zeros_like(keys)
        np.maximum.at(owners, codes[candidates], candidates)
        offsets = sizes_to_offsets(packed_sizes(rows["key"]))
        columns = {"shard": rows["sender"]}
        for name, values in sums.items():
            should_emit = name != "frequency" or owners[codes] == np.arange(len(codes))
            columns[name] = pack_ragged(values[codes] * should_emit, offsets)
        (higher_order_histograms,) = rows["histograms"].drop_null().to_pylist() or [[]]
        histograms = _histograms_to_arrow(
            [
                [_histogram(sums["n"]), *higher_order_histograms],
                *[None] * (len(rows) - 1),
            ]
        )
        return pa.table({**columns, "sender": rows["shard"], "histograms": histograms})

    extra_fields = "sender int, histograms array<array<long>>"
    partial_df = windows.mapInArrow(
        emit_partial_tallies, f"{packed_schema('key', *_TALLIES)}, {extra_fields}"
    )
    schema = f"{packed_schema(*_TALLIES)}, {extra_fields}"
    return (
        partial_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_tallies, schema)
    )


def _histogram(n: np.ndarray) -> list[int]:
    """Return the sum of the counts, followed by how many are 1, 2, 3, 4 and 5+."""
    return [int(n.sum()), *np.bincount(np.minimum(n, 5), minlength=6)[1:].tolist()]


def _histograms_to_arrow(histograms: Sequence[list[list[int]] | None]) -> pa.Array:
    return pa.array(histograms, pa.list_(pa.list_(pa.int64())))


def _sum_histograms(df: DataFrame, num_levels: int) -> list[list[int]]:
    cells = [
        [get("histograms", level)[n] for n in range(6)] for level in range(num_levels)
    ]
    sums = [
        array(*[coalesce(F.sum(cell), lit(0)) for cell in level]) for level in cells
    ]
    return list(df.agg(*sums).first())


def _compute_ngram_weights(
    rows: pa.Table, discount_table: np.ndarray, total: int, unknown_prob: float
) -> tuple[np.ndarray, ...]:
    """Return the keys, frequencies and weights of the n-grams that a shard writes to the model.

    `discount_table[i]` holds the discounts for counts 0 to 3 at order i + 1. `total` is the sum of
    all unigram counts, and `unknown_prob` is the probability every word receives from backoff.
    """
    levels = _load_levels(rows, len(discount_table))
    keys, key_indices, context_indices = _shared_keys(levels)
    frequency, unigram_counts, context_totals, *counts_of_counts = (
        unpack_arrays(rows[name]) for name in _TALLIES
    )
    lengths = np.full(len(keys), min(len(levels) - 1, 1))
    for length in range(2, len(levels)):
        lengths[key_indices[length - 1]] = lengths[context_indices[length]] = length
    discounted_mass = sum(
        discount_table[:, n].take(lengths) * num_ngrams
        for n, num_ngrams in enumerate(counts_of_counts, 1)
    )
    backoff = np.divide(
        discounted_mass,
        context_totals,
        out=np.ones(len(keys)),
        where=context_totals > 0,
    )

    n = unigram_counts[key_indices[0]]
    p = (n - discount_table[0, np.minimum(n, 3)]) / total + unknown_prob
    gains = [np.log10(p / unknown_prob)]
    for level, context, discount in zip(
        levels[1:], context_indices[1:], discount_table[1:]
    ):
        backoff_prob = backoff[context] * p[level.suffix]
        p = (level.n - discount[np.minimum(level.n, 3)]) / context_totals[
            context
        ] + backoff_prob
        gains.append(np.log10(p / backoff_prob))

    weight = np.log10(backoff)
    for indices, gain in zip(key_indices, gains):
        weight[indices] += gain
    owned_indices = np.flatnonzero(frequency > 0)
    parts = [[values[owned_indices] for values in (keys, frequency, weight)]]
    if len(levels) > 1:
        parts.append([levels[-1].key, levels[-1].frequency, gains[-1]])
    return tuple(map(np.concatenate, zip(*parts)))
