"""Merge late-arriving and out-of-order corrections into stored layers.

Incoming rows are deduplicated by case before any join, so a case with many records does not cause
skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from plumbline.functions.columns import nulls_last_key
from plumbline.operators.cleaning import dedup_by_key, is_valid_record
from plumbline.operators.joins import lookup_join
from plumbline.schema import ID, OUTCOME, SILVER_VALUE_COLUMNS

IS_USABLE_REPORT = f"{OUTCOME} IN (0, 1)"

# Sorting ascending by this interval puts the latest record first.
_STALENESS = "TIMESTAMP_NTZ '1970-01-01' - received_at AS staleness"
_LATEST_FIRST = ("staleness", *SILVER_VALUE_COLUMNS, "received_at")


def get_latest_valid_records(df: DataFrame) -> DataFrame:
    """Return each case's last-received valid record, breaking ties in Silver column order."""
    valid_df = df.filter(is_valid_record()).selectExpr("*", _STALENESS)
    return dedup_by_key(valid_df, ID, _LATEST_FIRST).drop("staleness")


def get_rows_to_upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the latest valid source records that are new cases or supersede their target row.

    `change_kind` is 'inserted', 'updated', or 'unchanged' if only `received_at` advances.
    """

    def pack_record(df: DataFrame, alias: str) -> DataFrame:
        record = nulls_last_key(_LATEST_FIRST).alias(alias)
        return df.selectExpr("*", _STALENESS).select(ID, record)

    def get_values(alias: str) -> Column:
        return struct(*[f"{alias}.{name}" for name in SILVER_VALUE_COLUMNS])

    change_kind = (
        when(isnull("old"), "inserted")
        .when(get_values("old") == get_values("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_record(get_latest_valid_records(source_df), "new")
        .join(pack_record(target_df, "old"), ID, "left")
        .filter("old IS NULL OR new < old")
        .select(ID, "new.*", change_kind.alias("change_kind"))
        .select(ID, *SILVER_VALUE_COLUMNS, "received_at", "change_kind")
    )


def changed_rows(older: DataFrame, newer: DataFrame, key: str = ID) -> DataFrame:
    """Return each changed key with its `change_kind` and new values, or old values if deleted.

    Only columns common to both tables are compared and returned. Comparisons are null-safe.
    """
    values = struct(
        *[name for name in newer.columns if name in older.columns and name != key]
    )
    old_df = older.select(col(key).alias("old_key"), values.alias("old"))
    new_df = newer.select(col(key).alias("new_key"), values.alias("new"))
    kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return (
        old_df.join(new_df, expr("old_key <=> new_key"), "full")
        .filter("NOT old <=> new")
        .withColumn("shown", coalesce("new", "old"))
        .select(
            coalesce("new_key", "old_key").alias(key),
            kind.alias("change_kind"),
            "shown.*",
        )
    )


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return each case's latest usable report, ties broken by highest ID. Supports streaming."""
    return (
        reports_df.filter(IS_USABLE_REPORT)
        .groupBy(ID)
        .agg(F.max(struct("reported_at", "report_id", OUTCOME)).alias("report"))
    )


def merge_labels(gold_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Update Gold labels from each case's latest report, keeping the previous one in `old_label`.

    The report ID and timestamp are stored on the row, so later merges ignore older reports.
    """
    if "report_id" not in gold_df.columns:
        gold_df = gold_df.selectExpr(
            "*",
            "CAST(NULL AS bigint) AS report_id",
            "CAST(NULL AS timestamp_ntz) AS reported_at",
        )
    is_newer = "(report.reported_at, report.report_id) > (reported_at, report_id)"
    updates = {
        name: expr(f"if({is_newer}, report.{name}, {name})")
        for name in (OUTCOME, "report_id", "reported_at")
    }
    return (
        gold_df.join(get_latest_reports(reports_df), ID, "left")
        .withColumns({"old_label": col(OUTCOME), **updates})
        .drop("report")
    )


def get_rejected_reports(gold_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return rejected reports with a `reason` of 'unusable_outcome' or 'unknown_case'."""
    valid_df = reports_df.filter(IS_USABLE_REPORT)
    unknown_ids_df = (
        valid_df.select(ID).distinct().join(gold_df, ID, "left").filter(isnull(OUTCOME))
    )
    unmatched_df = lookup_join(valid_df, unknown_ids_df.select(ID), [ID])
    invalid_df = reports_df.filter(f"({IS_USABLE_REPORT}) IS NOT TRUE")
    return invalid_df.withColumn("reason", lit("unusable_outcome")).unionByName(
        unmatched_df.withColumn("reason", lit("unknown_case"))
    )
