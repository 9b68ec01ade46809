"""Mix sources to target weights by upsampling and downsampling documents, in plain Spark SQL.

The source table is never collected to the driver, so there can be as many sources as documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plumbline.llm.tables import materialise_and_clean_shuffle, with_lookup_columns
from plumbline.llm.text import WORD_PATTERN
from plumbline.operators.joins import lookup_join
from plumbline.operators.ordering import running_totals
from plumbline.sources.tables import create_local_df

WeightFunction = Callable[[DataFrame], DataFrame]

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sources AS (
    SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+'))) AS size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM documents GROUP BY source
), levels(step, level) AS (
    SELECT 0, sum(size) / sum(weight) FROM sources
    UNION ALL
    SELECT step + 1, (
        SELECT sum(if(level * weight > 3 * size, -2 * size, size))
            / sum(if(level * weight > 3 * size, 0, weight))
        FROM sources
    ) FROM levels WHERE step < (SELECT count(*) FROM sources)
)
SELECT source, size::BIGINT AS source_size,
    least(3 * size, weight * (SELECT arg_max(level, step) FROM levels))::DOUBLE AS target
FROM sources
"""


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get 0 and are excluded from the mix."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup_join(sources_df, weights_df, ["source"], "left").fillna(
            {"weight": 0}
        )

    return assign_weights


def cycled_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sorted_df = sources_df.orderBy(asc_nulls_last("source"))
        indexed_df = sorted_df.withColumns(
            {"place": monotonically_increasing_id(), "one": lit(1)}
        )
        ranked_df = running_totals(
            materialise_and_clean_shuffle(indexed_df), [], "place", ["one"]
        )
        weight = lit([float(value) for value in pattern])[
            col("one_below") % len(pattern)
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def source_targets(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute each source's `source_size` and its `target` size in the mix.

    Targets are allocated by weight and sum to `fraction` of the corpus size. Each is capped at
    `max_rate` times its source's size, with the excess redistributed until all sources are at
    capacity. `size` defaults to the word count. A null source is treated like any other source.
    """
    size = word_count() if size is None else size
    sizes_df = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    capacity = col("source_size") * float(max_rate)
    sources_df = materialise_and_clean_shuffle(
        weight_fn(materialise_and_clean_shuffle(sizes_df)).withColumn(
            "capacity", capacity
        )
    )
    total_target = fraction * (sources_df.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources saturate in order of capacity / weight. Assuming any prefix is
    # saturated gives a lower bound on the remaining sources' target per unit weight. The bound is
    # exact for the correct prefix, so take the maximum.
    thresholds_df = (
        sources_df.filter("weight > 0")
        .groupBy(expr("capacity / weight").alias("full_at"))
        .agg(F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight"))
    )
    totals_df = running_totals(
        materialise_and_clean_shuffle(thresholds_df),
        [],
        "full_at",
        ["capacity", "weight"],
    )
    lower_bounds = try_divide(
        total_target - col("capacity_below"), expr("weight_total - weight_below")
    )
    target_per_weight = totals_df.agg(F.max(lower_bounds)).first()[0] or 0.0
    target = least(col("capacity"), col("weight") * target_per_weight)
    return sources_df.select("source", "source_size", target.alias("target"))


def with_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace the `source_size`, `target` and `copies` columns.

    `copies` is the integer part of the source's sampling rate (target / size), plus one if the
    hashed document ID falls below the fractional part. The draw is deterministic across reruns and
    rows that share an ID. Rows with a null ID are hashed by text. Sources of size 0 get no copies.
    """
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    doc_id = col("doc_id").cast("long")
    sample_hash = xxhash64(lit(seed), doc_id, when(doc_id.isNull(), col("text")))
    has_extra_copy = shiftrightunsigned(sample_hash, 11) / float(
        2**53
    ) < rate - floor(rate)
    copies = floor(rate) + has_extra_copy.cast("long")
    return with_lookup_columns(docs, targets, "source").withColumn("copies", copies)


def replicate_rows(df: DataFrame) -> DataFrame:
    """Emit each row `copies` times."""
    repeated = array_repeat(struct("*"), col("copies").cast("int"))
    return df.select(inline(repeated))


def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` using the counts from `with_copy_counts`, keeping the original columns."""
    wrapped_df = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    copy_counts_df = with_copy_counts(wrapped_df, targets, seed).select(
        "original", "copies"
    )
    return replicate_rows(copy_counts_df).select("original.*")
