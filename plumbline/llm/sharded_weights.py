"""Sum n-gram weights per document for long-tailed models, such as word n-gram models.

A word n-gram model has about as many keys as its texts have words, so no broadcast can cover most
lookups. It is therefore stored in packed shards, bucketed so that joins do not shuffle it. The
documents' rare keys are shuffled to it in multiple passes, each of which frees its shuffle files.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from plumbline.functions.columns import typed_literal
from plumbline.llm.arrays import (
    sizes_to_offsets,
    row_sums,
    runs,
    splitmix64,
    batch_slices,
    sort_with_indices,
)
from plumbline.llm.shards import (
    PARQUET_OPTIONS,
    dealt,
    pack_arrays,
    pack_ragged,
    packed_schema,
    packed_sizes,
    hash_to_shard,
    unpack_arrays,
)
from plumbline.llm.tables import freeing_shuffles, materialise_and_clean_shuffle
from plumbline.llm.text import blocks
from plumbline.llm.weights import QUANTIZATION_STEP, NO_KEY, Corpus, frequency_cutoff
from plumbline.sources.workspace import scratch_area, scratch_folder

ENTRIES_SCHEMA = packed_schema("key", "frequency", "weight")
MIN_KEYS_PER_TURN = 16_000_000
MAX_KEYS_PER_SHARD = 2_000_000
# The first pass processes 1 in N documents, to estimate how many keys the rest will shuffle.
_FIRST_PASS_DIVISOR = 12
_HASH_BUCKETS = _FIRST_PASS_DIVISOR << 16
# An arbitrary 64-bit value substituted for a null id.
_NULL_ID_SENTINEL = 0x5BD1_E995_27D4_EB2F
# Batch size for unpacking and looking up keys, small enough to fit in the CPU cache.
_KEYS_AT_ONCE = 1 << 16

# Maps a block of texts to a 2D key array and each text's column offsets (at least one column each).
# A key is never more frequent in the model than the one above it, as with an n-gram and its suffix.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Maps an array of keys to (found mask, weights). Missing keys get weight 0.
_Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def entries(
    key: np.ndarray, frequency: np.ndarray, weight: np.ndarray, shards: int
) -> pa.Table:
    """Pack part of a model into `ENTRIES_SCHEMA` rows. Keys must be unique across the model."""
    key, order = sort_with_indices(key)
    frequency = frequency[order]
    weight = np.rint(weight[order] / QUANTIZATION_STEP)
    columns = {"key": key, "frequency": frequency, "weight": weight.astype(np.int64)}
    return pa.table(dealt(hash_to_shard(key, shards), shards, **columns))


@dataclass(frozen=True)
class ShardedWeights:
    """A stored `ENTRIES_SCHEMA` table. Shard i has id `labels[i]`, hashed to its own bucket."""

    stored: DataFrame
    labels: list[int]

    @classmethod
    def store(
        cls, spark: SparkSession, parts: Iterable[DataFrame], shards: int
    ) -> "ShardedWeights":
        """Write one or more `entries` tables sequentially. They last until the application ends."""
        candidates = spark.range(64 * shards).select(col("id").cast("int"))
        by_bucket = candidates.groupBy(pmod(F.hash("id"), shards)).min("id")
        labels = sorted(label for _, label in by_bucket.collect())
        label = typed_literal(labels, "array<int>")[col("shard")]
        table_name = f"weights_{uuid.uuid4().hex}"
        folder = scratch_folder(spark)
        try:
            for part in parts:
                df = part.withColumn("shard", label).repartition(shards, "shard")
                writer = df.write.bucketBy(shards, "shard").options(**PARQUET_OPTIONS)
                with freeing_shuffles(spark):
                    writer.saveAsTable(table_name, "parquet", "append", path=folder)
            return cls(spark.table(table_name), labels)
        finally:
            # Drop only the catalog entry. The files remain and the DataFrame keeps its bucket spec.
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def rows(self) -> DataFrame:
        """Unpack the model into one (key, frequency, weight) row per key."""

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {name: unpack_arrays(batch[name]) for name in batch.schema.names}
                )

        df = self.stored.drop("shard").mapInArrow(
            unpack_batches, "key long, frequency long, weight long"
        )
        return df.withColumn("weight", col("weight") * QUANTIZATION_STEP)

    def sums(
        self, corpus: Corpus, extract_keys: KeyExtractor, max_broadcast_keys: int
    ) -> DataFrame:
        """Return the key column count (`n_items`) and total `weight` per (doc_id, variant).

        Keys missing from the model get weight 0. `max_broadcast_keys` does not affect the result.
        """
        spark = self.stored.sparkSession
        owner = coalesce("doc_id", lit(_NULL_ID_SENTINEL)).bitwiseXOR(col("variant"))
        texts = corpus.texts.withColumn("owner", owner)
        with scratch_area(spark) as area:
            counts = materialise_and_clean_shuffle(self._frequency_counts(), area)
            cutoff = frequency_cutoff(counts, max_broadcast_keys)
            broadcast_weights = spark.sparkContext.broadcast(self._frequent(cutoff))

            def run_pass(start: int, stop: int) -> DataFrame:
                pass_df = texts.where(
                    pmod(xxhash64("owner"), _HASH_BUCKETS).between(start, stop - 1)
                )
                return materialise_and_clean_shuffle(
                    self._sums_by_owner(
                        pass_df, extract_keys, broadcast_weights, cutoff >= 0
                    ),
                    area,
                )

            first_pass_end = (
                _HASH_BUCKETS // _FIRST_PASS_DIVISOR if cutoff >= 0 else _HASH_BUCKETS
            )
            parts = [run_pass(0, first_pass_end)]
            if first_pass_end < _HASH_BUCKETS:
                n_passes = self._further_turns(
                    _total(parts[0], "sent"), _total(counts, "count")
                )
                bounds = np.linspace(
                    first_pass_end, _HASH_BUCKETS, n_passes + 1, dtype=int
                ).tolist()
                parts += [run_pass(start, stop) for start, stop in pairwise(bounds)]
            owners_df = texts.drop("text").distinct()
            sums_df = owners_df.join(reduce(DataFrame.union, parts), "owner")
            return materialise_and_clean_shuffle(
                sums_df.select("doc_id", "variant", "n_items", "weight")
            )

    def _further_turns(self, first_pass_keys: int, model_keys: int) -> int:
        """Return the number of passes needed after the first.

        Each pass scans the whole model, so it aims to shuffle half as many keys as the model has,
        subject to the per-shard limit.
        """
        target_keys = max(model_keys // 2, first_pass_keys, MIN_KEYS_PER_TURN)
        keys_per_pass = min(target_keys, len(self.labels) * MAX_KEYS_PER_SHARD)
        return max(
            math.ceil(first_pass_keys * (_FIRST_PASS_DIVISOR - 1) / keys_per_pass), 1
        )

    def _frequency_counts(self) -> DataFrame:
        def count_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                histogram = np.unique(
                    unpack_arrays(batch["frequency"]), return_counts=True
                )
                yield pa.record_batch(list(histogram), ["frequency", "count"])

        frequencies = self.stored.select("frequency").coalesce(len(self.labels))
        counts = frequencies.mapInArrow(count_frequencies, "frequency long, count long")
        return counts.groupBy("frequency").agg(F.sum("count").alias("count"))

    def _frequent(self, cutoff: int) -> dict[str, pa.Array]:
        def filter_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in (
                part for batch in batches for part in _iter_entry_batches(batch)
            ):
                is_frequent = unpack_arrays(part["frequency"]) > cutoff
                yield pa.record_batch(
                    {n: unpack_arrays(part[n])[is_frequent] for n in ("key", "weight")}
                )

        stored = self.stored.coalesce(len(self.labels))
        table = (
            stored.mapInArrow(filter_frequent, "key long, weight long")
            .toArrow()
            .sort_by("key")
        )
        return {
            name: pack_arrays([table[name].to_numpy()]) for name in table.column_names
        }

    def _sums_by_owner(
        self,
        texts: DataFrame,
        extract_keys: KeyExtractor,
        broadcast_weights: Broadcast,
        has_rare_keys: bool,
    ) -> DataFrame:
        shards = len(self.labels)
        labels = pa.array(self.labels, pa.int32())
        term_cols = ("owner", "n_items", "weight")

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent = broadcast_weights.value
            # Cache the lookup table on the broadcast value, which workers reuse across tasks.
            if "look_up" not in frequent:
                frequent["look_up"] = _build_lookup(
                    unpack_arrays(frequent["key"]), unpack_arrays(frequent["weight"])
                )
            for block in blocks(batches):
                (keys, offsets), owner = (
                    extract_keys(block["text"]),
                    block["owner"].to_numpy(),
                )
                weight, is_rare = _sum_frequent_weights(
                    keys, offsets, frequent["look_up"]
                )
                frequent_terms = _terms(owner, np.diff(offsets), weight, shards)
                requests = _build_lookup_requests(
                    keys, is_rare & has_rare_keys, offsets, owner, shards
                )
                yield pa.record_batch(requests | frequent_terms | {"shard": labels})

        def resolve_requests(requests: pa.Table, stored: pa.Table) -> pa.Table:
            weights = _lookup_stored_weights(
                unpack_arrays(requests["key"]), stored
            ) * unpack_arrays(requests["times"])
            owners = unpack_arrays(requests["user"])
            n_keys = unpack_arrays(requests["n_keys"])
            rare_terms = (
                owners,
                np.zeros_like(owners),
                row_sums(weights, sizes_to_offsets(n_keys)),
            )
            all_terms = [
                np.append(unpack_arrays(requests[name]), values)
                for name, values in zip(term_cols, rare_terms)
            ]
            keys_sent = np.bincount(
                hash_to_shard(splitmix64(owners), shards), n_keys, shards
            )
            return pa.table(
                _terms(*all_terms, shards) | {"sent": keys_sent.astype(np.int64)}
            )

        schema = packed_schema("user", "n_keys", "key", "times", *term_cols)
        requests_df = (
            texts.select("owner", "text")
            .mapInArrow(build_requests, schema)
            .repartition(shards, "shard")
        )
        cogrouped = requests_df.groupBy("shard").cogroup(
            self.stored.drop("frequency").groupBy("shard")
        )
        partial_sums_df = cogrouped.applyInArrow(
            resolve_requests, f"{packed_schema(*term_cols)}, sent long"
        )
        return partial_sums_df.groupBy("shard").applyInArrow(
            _sum_by_owner, "owner long, n_items long, weight double, sent double"
        )


def _total(df: DataFrame, name: str) -> int:
    return round(df.agg(F.sum(name)).first()[0] or 0)


def _build_prefilter(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fast filter that returns the indices matching `keys`, with some false positives.

    It is indexed by the highest bits that vary, so sorted inputs read its table sequentially.
    """
    mask = (4 << len(keys).bit_length()) - 1
    shift = max(
        (int(keys.max()) - int(keys.min())).bit_length() - mask.bit_length() - 1, 0
    )
    is_occupied = np.zeros(mask + 1, bool)
    is_occupied[keys >> shift & mask] = True
    return lambda query_keys: np.flatnonzero(
        is_occupied.take(query_keys >> shift & mask)
    )


def _build_lookup(keys: np.ndarray, weights: np.ndarray) -> _Lookup:
    """Build an exact hash table from distinct hashes to weights. Most lookups take one memory read.

    Each key is stored next to its weight, in the slot given by its low bits. Colliding keys set a
    flag in the bit below that slot's weight and go into a smaller, recursive overflow table.
    """
    mask = (2 << len(keys).bit_length()) - 1
    slots = keys & mask
    table = np.zeros((mask + 1, 2), np.int64)
    # An empty slot holds a key that maps to a different slot, so it can never match.
    table[0, 0] = 1
    slot_keys, slot_weights = table.T
    slot_keys[slots] = keys
    has_slot = slot_keys[slots] == keys
    inserted = np.flatnonzero(has_slot)
    collided = np.flatnonzero(~has_slot)
    slot_weights[slots[inserted]] = weights[inserted] << 1
    slot_weights[slots[collided]] |= 1
    overflow_lookup = (
        _build_lookup(splitmix64(keys[collided]).view(np.int64), weights[collided])
        if len(collided)
        else None
    )

    def lookup(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stored_keys, flagged_weights = table.take(query_keys & mask, axis=0).T
        is_found = stored_keys == query_keys
        weight = (flagged_weights >> 1) * is_found
        unresolved = np.flatnonzero((flagged_weights & 1) > is_found)
        if len(unresolved):
            is_found[unresolved], weight[unresolved] = overflow_lookup(
                splitmix64(query_keys[unresolved]).view(np.int64)
            )
        return is_found, weight

    return lookup


def _sum_frequent_weights(
    keys: np.ndarray, offsets: np.ndarray, lookup: _Lookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total weight of frequent keys, and a mask of the rare keys.

    Keys below a rare key are also rare, so they are not looked up.
    """
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_rare = keys != NO_KEY
    indices = np.arange(offsets[-1])
    for row, rare_in_row in zip(keys, is_rare):
        is_found, weight = lookup(row.take(indices))
        sums += row_sums(weight, np.searchsorted(indices, offsets))
        indices = indices.compress(is_found)
        rare_in_row[indices] = False
    return sums, is_rare


def _iter_entry_batches(
    stored: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        stored[rows]
        for rows in batch_slices(packed_sizes(stored["key"]), _KEYS_AT_ONCE)
    )


def _lookup_stored_weights(query_keys: np.ndarray, stored: pa.Table) -> np.ndarray:
    """Look up each key's weight in an `ENTRIES_SCHEMA` table, defaulting to 0."""
    if not len(query_keys):
        return query_keys
    prefilter = _build_prefilter(query_keys)
    keys = [query_keys[:0]]
    weights = [query_keys[:0]]
    for part in _iter_entry_batches(stored):
        stored_keys = unpack_arrays(part["key"])
        indices = prefilter(stored_keys)
        keys.append(stored_keys[indices])
        weights.append(unpack_arrays(part["weight"])[indices])
    lookup = _build_lookup(np.concatenate(keys), np.concatenate(weights))
    parts = np.array_split(query_keys, math.ceil(len(query_keys) / _KEYS_AT_ONCE))
    return np.concatenate([lookup(part)[1] for part in parts])


def _build_lookup_requests(
    keys: np.ndarray,
    needs_lookup: np.ndarray,
    offsets: np.ndarray,
    owner: np.ndarray,
    shards: int,
) -> dict[str, pa.Array]:
    """Pack requests by shard: each owner (`user`), its `n_keys` keys and their counts (`times`).

    The sort uses only some bits of each key, so a key's count may occasionally be split across
    several entries.
    """
    indices = np.flatnonzero(needs_lookup)
    width = keys.shape[1]
    bounds = np.searchsorted(indices, offsets + width * np.arange(len(keys))[:, None])
    text_indices = np.repeat(
        np.tile(np.arange(len(owner)), len(keys)), np.diff(bounds).ravel()
    )
    key = keys.take(indices)
    index_bits = len(indices).bit_length()
    free_bits = 63 - (shards * len(owner)).bit_length()
    sort_keys = (hash_to_shard(key, shards) * len(owner) + text_indices) << free_bits
    sort_keys |= key & ((1 << free_bits) - (1 << index_bits))
    sort_keys |= np.arange(len(key))
    sort_keys.sort()
    key = key.take(sort_keys & ((1 << index_bits) - 1))
    group = sort_keys >> free_bits
    key_offsets = runs(key, group)
    key = key.take(key_offsets[:-1])
    group = group.take(key_offsets[:-1])
    group_offsets = runs(group)
    shard_ids, text_indices = np.divmod(group[group_offsets[:-1]], len(owner))
    owner_columns = dealt(
        shard_ids, shards, user=owner[text_indices], n_keys=np.diff(group_offsets)
    )
    shard_offsets = group_offsets[np.searchsorted(shard_ids, np.arange(shards + 1))]
    return owner_columns | {
        "key": pack_ragged(key, shard_offsets),
        "times": pack_ragged(np.diff(key_offsets), shard_offsets),
    }


def _terms(
    owner: np.ndarray, n_items: np.ndarray, weight: np.ndarray, shards: int
) -> dict[str, pa.Array]:
    """Partition partial sums by owner. Only one partial sum per corpus row carries `n_items`."""
    shard_ids = hash_to_shard(splitmix64(owner), shards)
    return dealt(shard_ids, shards, owner=owner, n_items=n_items, weight=weight)


def _sum_by_owner(terms: pa.Table) -> pa.Table:
    """Sum by owner, counting duplicate rows once, and split the `sent` key count evenly."""
    codes, owner = pd.factorize(unpack_arrays(terms["owner"]))
    n_items = unpack_arrays(terms["n_items"])
    copies = np.bincount(codes, n_items > 0)
    return pa.table(
        {
            "owner": owner,
            "n_items": (np.bincount(codes, n_items) / copies).astype(np.int64),
            "weight": np.bincount(codes, unpack_arrays(terms["weight"]))
            * QUANTIZATION_STEP
            / copies,
            "sent": np.full(
                len(owner), terms["sent"].to_numpy().sum() / max(len(owner), 1)
            ),
        }
    )
