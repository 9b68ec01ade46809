"""Ingestion jobs for the source CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from plumbline.operators import cleaning
from plumbline.operators.validation import find_malformed_lines
from plumbline.plans import inputs
from plumbline.plans.refresh import build_bronze, refresh_layers
from plumbline.schema import EXPORT_TYPES, ID, SILVER_TYPES
from plumbline.sources.csv_files import (
    infer_types,
    read_header,
    read_inferred,
    read_text_columns,
)
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line of the source files, using a schema inferred from all of them."""
    df, _ = read_inferred(spark, inputs.restore_source_files(spark, data_dir))
    return df


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns with their unique names, inferred types and non-null counts.

    A single invalid value such as 'N/A' makes a column a string, showing where cleaning is needed.
    """
    csv_dir = inputs.restore_source_files(spark, data_dir)
    header_name = get(lit(read_header(spark, csv_dir)), "column_no")
    return infer_types(read_text_columns(spark, csv_dir)).select(
        "column_no",
        header_name.alias("header_name"),
        "column_name",
        "inferred_type",
        "filled",
    )


def csv_duplicate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's id and the columns that were renamed to resolve duplicate headers."""
    csv_dir = inputs.restore_source_files(spark, data_dir)
    text_df = read_text_columns(spark, csv_dir)
    name_pairs = zip(text_df.columns, read_header(spark, csv_dir), strict=True)
    return text_df.select(
        ID, *[unique for unique, original in name_pairs if unique != original]
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that violate the declared schema, with their source and error reason."""
    malformed_lines = find_malformed_lines(read_table(spark, data_dir, "export_lines"))
    return Store(spark, out_dir).table("quarantine").replace(malformed_lines)


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the source string columns to the Silver schema, setting unparseable values to null."""
    text_df = read_text_columns(spark, inputs.restore_source_files(spark, data_dir))
    return cleaning.enforce_types(
        text_df.select(*SILVER_TYPES), SILVER_TYPES, lenient=True
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the source files unchanged into Bronze, and return it cast to the declared types.

    The Bronze table preserves invalid values such as 'N/A'; they are null in the returned rows.
    """
    lake = Lakehouse(spark, out_dir)
    bronze = build_bronze(
        lake, inputs.restore_source_files(spark, data_dir), lake.next_load()
    )
    return cleaning.enforce_types(bronze, EXPORT_TYPES, lenient=True)


def csv_to_gold_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild Bronze, Silver and Gold from the source files. Interrupted runs can be restarted."""
    return refresh_layers(
        Lakehouse(spark, out_dir), inputs.restore_source_files(spark, data_dir)
    )
