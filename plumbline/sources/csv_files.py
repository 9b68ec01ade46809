"""Read and write directories of CSV files that share a header."""

import csv
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    from_csv,
    get,
    inline,
    lit,
    posexplode,
)

from plumbline.functions.columns import as_column, quoted
from plumbline.functions.text_types import (
    RAW_TEXT_TAG,
    needs_raw_text,
    infer_narrowest_type,
    parse_text,
)

# Quotes inside a quoted field are escaped by doubling, and a line may have any number of extra fields.
CSV_DIALECT = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": "1000000"}

LINES_PER_PART = 100_000


def read_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV data lines under `folder` as untrimmed string columns.

    Duplicate header names are suffixed with their zero-based index. Empty and missing fields are null.
    """
    header = read_header(spark, folder)
    name_counts = Counter(name.lower() for name in header)
    column_names = [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]
    return split_lines(spark.read.text(folder, recursiveFileLookup=True), column_names)


def split_lines(
    lines_df: DataFrame, column_names: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Parse the `value` column of a text source or stream as CSV, skipping empty lines and headers.

    Spark's CSV source would also skip whitespace-only lines, and no input record may be dropped.
    """
    schema = ", ".join(f"{quoted(name)} string" for name in column_names)
    parsed_fields = inline(array(from_csv("value", schema, CSV_DIALECT)))
    parsed_df = lines_df.filter("value <> ''").select(parsed_fields, *extra_cols)
    header_conditions = [
        coalesce(as_column(name), lit("_c")).isin(name, name.removesuffix(str(index)))
        for index, name in enumerate(column_names)
    ]
    return parsed_df.filter(~reduce(and_, header_conditions))


def read_header(spark: SparkSession, folder: str) -> list[str]:
    """Return the raw header names, including duplicates."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    first_line = lines_df.filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    ).first()
    if first_line is None:
        raise FileNotFoundError(f"There is no CSV file with a header in {folder}")
    return next(csv.reader([first_line.value]))


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, in one full scan.

    `filled` is the column's non-null count and `lines` is the table's row count.
    """
    column_names = lit(df.columns)
    values = posexplode(array(*map(quoted, df.columns))).alias("column_no", "text")
    # Add one placeholder row per column so every column is reported even if the table is empty.
    placeholders_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("column_no")
    )
    return (
        df.select(values)
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            get(column_names, "column_no").alias("column_name"),
            infer_narrowest_type(col("text")).alias("inferred_type"),
            count("text").alias("filled"),
            (count("*") - 1).alias("lines"),
        )
    )


def read_inferred(
    spark: SparkSession, folder: str, declared_types: Mapping[str, str] | None = None
) -> tuple[DataFrame, int]:
    """Read the CSV files under `folder` with inferred types; return the DataFrame and row count.

    If the inferred type loses information that the declared type needs (e.g. 7.0 versus 7), the
    raw text is also kept in `<column>__as_written`.
    """
    raw_df = read_text_columns(spark, folder)
    column_stats = sorted(infer_types(raw_df).collect())
    inferred_types = {row.column_name: row.inferred_type for row in column_stats}
    typed_cols = [
        parse_text(as_column(name), dtype).alias(name)
        for name, dtype in inferred_types.items()
    ]
    raw_text_cols = [
        as_column(name).alias(name + RAW_TEXT_TAG)
        for name, dtype in (declared_types or {}).items()
        if name in inferred_types and needs_raw_text(inferred_types[name], dtype)
    ]
    return raw_df.select(*typed_cols, *raw_text_cols), column_stats[0].lines


def restore_files(
    lines_df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Rebuild CSV files from an archive of (file_id, line_no, line_text) rows.

    Each file is written to `file_id=<id>_<part>/`, nested under the `partition_by` directories.
    Large files are split into parts, each starting with the header, to parallelize the write.
    """
    partition_cols = [*partition_by, "file_id"]
    parts_df = lines_df.withColumn("part", expr(f"line_no div {lines_per_part}"))
    is_header = col("line_no") == 0
    headers_df = (
        parts_df.select(*partition_cols, "part")
        .distinct()
        .join(
            lines_df.filter(is_header).select("file_id", "line_no", "line_text"),
            "file_id",
        )
    )
    (
        parts_df.filter(~is_header)
        .unionByName(headers_df)
        .withColumn("file_id", concat_ws("_", "file_id", "part"))
        .repartition("file_id")
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )
