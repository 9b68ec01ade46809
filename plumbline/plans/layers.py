"""Jobs that write and update the lakehouse layers from the typed raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.operators import merging
from plumbline.plans import inputs, stages
from plumbline.plans.refresh import (
    build_gold,
    build_silver,
    received_before,
    write_gold_reports,
    write_silver_reports,
    read_bronze,
)
from plumbline.schema import ID, OUTCOME
from plumbline.session import run_concurrently
from plumbline.sources.lakehouse import Lakehouse

# Scheduled dates of the yearly refreshes, and the start date for incremental merges into Silver.
REFRESH_DAYS = ("2023-01-01", "2024-01-01")
FIRST_MERGE_DAY = "2023-07-01"


def layer_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite Bronze with the raw records and return the load history entry for that write."""
    lake = Lakehouse(spark, out_dir)
    load_no = lake.next_load()
    lake.write("bronze", inputs.read_screenings(spark, data_dir), load_no)
    return lake.history().filter(col("load_no") == load_no).drop("written_at")


def layer_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the Bronze table, first loading it from the raw records if it does not exist."""
    lake = Lakehouse(spark, out_dir)
    if not lake.table("bronze").exists():
        lake.write("bronze", inputs.read_screenings(spark, data_dir), lake.next_load())
    return lake.read("bronze")


def silver_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write Silver (one row per case with a label and a baseline score) and its quality reports.

    The source is the Bronze table in `out_dir`, or the raw records if Bronze does not exist.
    """
    lake = Lakehouse(spark, out_dir)
    if (bronze := read_bronze(lake)) is None:
        bronze = inputs.read_screenings(spark, data_dir)
    silver = build_silver(lake, bronze, lake.load_for("silver"))
    write_silver_reports(lake, bronze, silver)
    return silver


def gold_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write Gold: every case in the Silver table with the five engineered features.

    Silver is built first if it does not exist.
    """
    lake = Lakehouse(spark, out_dir)
    load_no = lake.load_for("gold")
    if not lake.table("silver").exists():
        bronze = read_bronze(lake)
        build_silver(
            lake,
            inputs.read_screenings(spark, data_dir) if bronze is None else bronze,
            load_no,
        )
    silver = lake.read("silver")
    gold = build_gold(lake, silver, load_no)
    write_gold_reports(lake, silver, gold)
    return gold


def load_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh all layers as of each refresh date and as of now, and return the load history."""
    lake = Lakehouse(spark, out_dir)
    for load_no, snapshot in enumerate(
        _load_refresh_snapshots(spark, data_dir), lake.next_load()
    ):
        bronze = lake.write("bronze", snapshot, load_no)
        build_gold(lake, build_silver(lake, bronze, load_no), load_no)
    return lake.history().drop("written_at")


def gold_time_travel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Refresh Gold three times, roll back the last refresh, and return the change log per write.

    If `keep` is set, all but the latest `keep` versions are then expired.
    """
    lake = Lakehouse(spark, out_dir)
    for load_no, snapshot in enumerate(
        _load_refresh_snapshots(spark, data_dir), lake.next_load()
    ):
        build_gold(lake, build_silver(lake, snapshot, load_no), load_no)
    lake.restore("gold", lake.table("gold").versions()[-2])
    changes = stages.write_change_log(lake, "gold")
    if keep:
        lake.table("gold").expire(keep)
    return changes


def silver_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the initial records into Silver, upsert later ones, and return each case's merge result.

    This job keeps the latest received record per case, so that court corrections take effect.
    """
    lake = Lakehouse(spark, out_dir)
    records = inputs.read_screenings(spark, data_dir)
    is_initial_load = received_before(FIRST_MERGE_DAY)
    stages.init_incremental_silver(lake, records.filter(is_initial_load))
    return stages.merge_into_silver(lake, records.filter(~is_initial_load)).drop(
        "received_at"
    )


def outcome_label_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update Gold labels from each case's latest outcome report, and return old and new labels.

    Gold is built first if it does not exist. Rejected reports are written to a separate table.
    """
    lake = Lakehouse(spark, out_dir)
    if not lake.table("gold").exists():
        lake.write("gold", inputs.gold(spark, data_dir), lake.next_load())
    gold = lake.read("gold")
    reports = inputs.outcome_reports(spark, data_dir)
    merged_df, _ = run_concurrently(
        spark,
        lambda: lake.write(
            "gold", merging.merge_labels(gold, reports), lake.next_load(), "relabel"
        ),
        lambda: lake.table("unmerged_reports").replace(
            merging.get_rejected_reports(gold, reports)
        ),
    )
    return merged_df.selectExpr(
        ID, "old_label", OUTCOME, "report_id", f"old_label <> {OUTCOME} AS changed"
    )


def _load_refresh_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    records = inputs.read_screenings(spark, data_dir)
    return [*(records.filter(received_before(day)) for day in REFRESH_DAYS), records]
