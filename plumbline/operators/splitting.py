"""Deterministic, exactly stratified train/test splits and folds.

Rows are ordered within their class by a seeded hash of their unique key. Neither operator sorts a
class in one task, and neither depends on how the input is partitioned.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    md5,
    substring,
    when,
)

from plumbline.functions.columns import as_column
from plumbline.functions.numbers import rounded_ratio
from plumbline.operators.features import to_cells
from plumbline.operators.ordering import compute_num_ranges, running_totals
from plumbline.schema import ID, LABEL, SEED
from plumbline.sources.workspace import materialize

SPLIT = "split"
IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"
TEST_SHARE = Fraction(1, 5)

_HASH_PREFIX = "_leading_digits"
_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3
_HASH_UPPER_BOUND = "g"


def shuffle_key(key: str = ID, seed: int = SEED) -> Column:
    """Return a row's seeded sort key: the hexadecimal MD5 of '<seed>:<key>'."""
    return md5(concat_ws(":", lit(str(seed)), as_column(key).cast("string")))


def allocate_class_quotas(
    class_sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ceil(fraction * total) rows by largest remainder; ties go to the lower label."""
    total = sum(class_sizes.values())
    sample_size = math.ceil(total * fraction)
    exact_quotas = {
        label: Fraction(sample_size * size, total)
        for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
    key: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Add `split`: 'test' for the lowest hashes in each class up to its exact quota, else 'train'.

    The rows are materialised, but not sorted or shuffled. Each pass extends the hash prefix by
    three digits and recounts only the prefix containing a class's cutoff, until the cutoff falls
    between two prefixes. A pass collects at most 4,096 counts per class; a trillion rows take about
    five passes.
    """
    full_hash = shuffle_key(key, seed)
    hash_prefix = col(_HASH_PREFIX)
    # Store the hash prefix. It determines the split for nearly every row, so few need rehashing.
    df = materialize(
        df.withColumn(_HASH_PREFIX, substring(full_hash, 1, _DIGITS_PER_PASS))
    )
    cutoff = _lookup_by_class(
        label, _find_cutoffs(df, label, full_hash, Fraction(str(test_fraction)))
    )
    is_test = (
        when(cutoff.startswith(hash_prefix), full_hash).otherwise(hash_prefix) < cutoff
    )
    return df.withColumn(SPLIT, when(is_test, "test").otherwise("train")).drop(
        _HASH_PREFIX
    )


def stratified_folds(
    df: DataFrame, num_folds: int, seed: int = SEED, key: str = ID, label: str = LABEL
) -> DataFrame:
    """Add `fold`, assigning the rows of each class round-robin in seeded hash order.

    `df` is read more than once and should be materialised.
    """
    prefix_length = math.ceil(math.log(compute_num_ranges(df), 16)) or 1
    hashed_df = df.withColumns({"_hash": shuffle_key(key, seed), "_rows": lit(1)})
    numbered_df = running_totals(
        hashed_df, [label], "_hash", ["_rows"], substring("_hash", 1, prefix_length)
    )
    return numbered_df.select(
        *df.columns, expr(f"int(_rows_below % {num_folds}) AS fold")
    )


def train_cells(split_df: DataFrame) -> DataFrame:
    """Aggregate the training split by feature vector and materialise it for reuse across fits."""
    return materialize(to_cells(split_df.filter(IS_TRAIN)))


def split_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the row count and positive rate of the train and test splits."""
    counts_df = df.groupBy(SPLIT).agg(
        count("*").alias("n"), count_if(as_column(label) == 1).alias("positives")
    )
    return counts_df.withColumn("positive_rate", rounded_ratio("positives", "n", 3))


def _find_cutoffs(
    df: DataFrame, label: str, full_hash: Column, fraction: Fraction
) -> dict[int, str]:
    """Find a cutoff string for each class such that exactly its quota of hashes sort below it."""
    hash_prefix = col(_HASH_PREFIX)
    counts = _count_prefixes(df, label, hash_prefix)
    remaining = allocate_class_quotas(
        {value: sum(sizes.values()) for value, sizes in counts.items()}, fraction
    )
    cutoffs = {}
    for prefix_length in range(
        _DIGITS_PER_PASS, _HASH_DIGITS + _DIGITS_PER_PASS, _DIGITS_PER_PASS
    ):
        for value, prefix_counts in counts.items():
            cutoffs[value], remaining[value] = _find_boundary_prefix(
                prefix_counts, remaining[value]
            )
        unresolved = {value: cutoffs[value] for value in counts if remaining[value]}
        if not unresolved:
            return cutoffs
        boundary_prefix = _lookup_by_class(label, unresolved)
        boundary_df = df.filter(
            boundary_prefix.startswith(hash_prefix)
            & full_hash.startswith(boundary_prefix)
        )
        longer_prefix = substring(full_hash, 1, prefix_length + _DIGITS_PER_PASS)
        counts = _count_prefixes(boundary_df, label, longer_prefix)
    raise ValueError("Cannot split exactly: the key is not unique")


def _count_prefixes(
    df: DataFrame, label: str, prefix_col: Column
) -> dict[int, dict[str, int]]:
    counts = defaultdict(dict)
    for value, prefix, row_count in df.groupBy(label, prefix_col).count().collect():
        counts[value][prefix] = row_count
    return counts


def _find_boundary_prefix(
    prefix_counts: Mapping[str, int], quota: int
) -> tuple[str, int]:
    """Return the first prefix whose cumulative count exceeds `quota`, and the remaining quota."""
    for prefix, row_count in sorted(prefix_counts.items()):
        if row_count > quota:
            return prefix, quota
        quota -= row_count
    return _HASH_UPPER_BOUND, 0


def _lookup_by_class(label: str, texts: Mapping[int, str]) -> Column:
    cases = [when(as_column(label) == value, text) for value, text in texts.items()]
    return coalesce(*cases, lit(None).cast("string"))
