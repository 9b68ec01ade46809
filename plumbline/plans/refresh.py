"""Stages that build Bronze, Silver and Gold, and the entry point for a full refresh."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from plumbline.operators import profiling
from plumbline.operators.cleaning import clean, enforce_types, reconcile_row_counts
from plumbline.operators.features import to_gold
from plumbline.operators.joins import union_with_source
from plumbline.schema import (
    BASELINE,
    EXPORT_TYPES,
    GROUP,
    OUTCOME,
    PRIORS,
    SILVER_TYPES,
)
from plumbline.sources.csv_files import read_inferred
from plumbline.sources.lakehouse import STREAMED_BRONZE, Lakehouse
from plumbline.sources.workspace import exists

# Columns checked for nulls, keyed by the name of the output count column.
KEY_COLUMNS = {
    "null_label": OUTCOME,
    "null_score": BASELINE,
    "null_age": "age",
    "null_priors": PRIORS,
    "null_race": GROUP,
}
SUMMARY_COLUMNS = ("age", PRIORS, "prior_crime_density", "charge_severity_score")


def refresh_layers(lake: Lakehouse, csv_dir: str, resume: bool = False) -> DataFrame:
    """Rebuild the three layers from a directory of CSV files, and return Gold.

    An interrupted refresh is safe to rerun. If the files have not changed since, `resume` saves
    time by continuing an incomplete load after its last recorded layer.
    """
    load_no, completed_layers = lake.last_load()
    if not (resume and "bronze" in completed_layers and "gold" not in completed_layers):
        load_no, completed_layers = load_no + 1, set()
        build_bronze(lake, csv_dir, load_no)
    if "silver" not in completed_layers:
        build_silver(lake, lake.read("bronze"), load_no)
    return build_gold(lake, lake.read("silver"), load_no)


def build_bronze(lake: Lakehouse, csv_dir: str, load_no: int) -> DataFrame:
    """Overwrite Bronze from the CSV files with an inferred schema, and verify the row count."""
    raw_df, line_count = read_inferred(lake.spark, csv_dir, EXPORT_TYPES)
    bronze = lake.write("bronze", raw_df, load_no)
    if (row_count := bronze.count()) != line_count:
        raise RuntimeError(
            f"Bronze holds {row_count} rows, but the files have {line_count} data lines"
        )
    return bronze


def read_bronze(lake: Lakehouse) -> DataFrame | None:
    """Union batch and streaming Bronze using the Silver schema, or return None if neither exists."""
    source_dfs = [lake.read("bronze")] if lake.table("bronze").exists() else []
    if exists(lake.spark, stream_path := lake.path(STREAMED_BRONZE)):
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SILVER_TYPES.items()
        )
        source_dfs.append(lake.spark.read.load(stream_path, lake.file_format, schema))
    typed_dfs = [
        enforce_types(df, SILVER_TYPES, lenient=True).select(*SILVER_TYPES)
        for df in source_dfs
    ]
    return reduce(DataFrame.union, typed_dfs) if typed_dfs else None


def received_before(day: str) -> Column:
    """Return a predicate for records received before the start of `day`."""
    return col("received_at") < lit(day).cast("timestamp_ntz")


def build_silver(lake: Lakehouse, bronze: DataFrame, load_no: int) -> DataFrame:
    """Overwrite Silver from Bronze. Values that cannot be cast to their Silver type become null."""
    return lake.write(
        "silver", clean(enforce_types(bronze, SILVER_TYPES, lenient=True)), load_no
    )


def build_gold(lake: Lakehouse, silver: DataFrame, load_no: int) -> DataFrame:
    """Overwrite Gold from Silver."""
    return lake.write("gold", to_gold(silver), load_no)


def write_silver_reports(lake: Lakehouse, bronze: DataFrame, silver: DataFrame) -> None:
    """Write the cleaning reports: null counts, row reconciliation and class distribution."""
    lake.report(
        null_counts=compare_null_counts(bronze, silver),
        row_reconciliation=reconcile_row_counts(bronze, silver.count()),
        silver_labels=profiling.class_distribution(silver),
    )


def write_gold_reports(lake: Lakehouse, silver: DataFrame, gold: DataFrame) -> None:
    """Write row counts for Silver and Gold, and summary statistics for Gold."""
    row_count = count("*").alias("n")
    lake.report(
        layer_rows=union_by_layer(
            silver=silver.agg(row_count), gold=gold.agg(row_count)
        ),
        gold_summary=profiling.describe_numeric(gold, SUMMARY_COLUMNS),
    )


def compare_null_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return key column null counts and the baseline score range for both layers."""
    return union_by_layer(
        bronze=profiling.null_counts(bronze, KEY_COLUMNS),
        silver=profiling.null_counts(silver, KEY_COLUMNS),
    )


def union_by_layer(**reports: DataFrame) -> DataFrame:
    """Union per-layer reports into one DataFrame with a leading `layer` column."""
    return union_with_source("layer", reports)
