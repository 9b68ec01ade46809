"""Streaming jobs that incrementally update the Bronze and Gold layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from plumbline.operators.cleaning import clean, enforce_types
from plumbline.operators.features import to_gold
from plumbline.schema import EXPORT_TYPES, ID
from plumbline.sources.csv_files import split_lines
from plumbline.sources.lakehouse import STREAMED_BRONZE
from plumbline.sources.store import Store
from plumbline.sources.tables import SCHEMAS
from plumbline.streaming.running import append_stream, read_landing, upsert_into

# Extracts the file ID from a path: the value after `file_id=`, or else the last number in the file name.
FILE_ID_PATTERN = r"(?:^.*file_id=|(?<!\d)(?=\d+[^/\d]*$))(-?\d+)"


def append_bronze(
    store: Store,
    landing: str,
    types: Mapping[str, str] = EXPORT_TYPES,
    file_id_pattern: str = FILE_ID_PATTERN,
) -> DataFrame:
    """Append rows from new CSV files to Bronze, adding `source_file` and `file_id` columns."""
    lines_df = read_landing(store.spark, landing, "value string", "text")
    parsed_df = split_lines(
        lines_df, list(types), col("_metadata.file_path").alias("source_file")
    )
    file_id = regexp_extract("source_file", file_id_pattern, 1).try_cast("bigint")
    typed_df = enforce_types(
        parsed_df.withColumn("file_id", file_id), types, lenient=True
    )
    return append_stream(typed_df, store, STREAMED_BRONZE)


def refresh_gold(store: Store, landing: str) -> DataFrame:
    """Incrementally update Gold to match a full rebuild from all raw records received so far.

    State holds the deduplicated record for each case. Each batch upserts only the affected cases.
    """
    raw_df = read_landing(store.spark, landing, SCHEMAS["screenings"])
    return upsert_into(to_gold(clean(raw_df)), store, "gold", [ID])
