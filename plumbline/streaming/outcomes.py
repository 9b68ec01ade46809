"""Streaming jobs that join outcome reports to screenings and audit error rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from plumbline.functions.decisions import baseline_flag
from plumbline.operators.cleaning import filter_range
from plumbline.operators.fairness import CONFUSION_COLUMNS, with_error_rates
from plumbline.operators.joins import lookup_join
from plumbline.operators.merging import IS_USABLE_REPORT, get_latest_reports
from plumbline.operators.metrics import confusion_counts
from plumbline.schema import BASELINE, GROUP, ID, LABEL, OUTCOME
from plumbline.session import run_concurrently
from plumbline.sources.store import Store
from plumbline.sources.tables import SCHEMAS, create_local_df
from plumbline.sources.workspace import materialize, scratch_area
from plumbline.streaming.batches import BUCKET, BatchTable, with_bucket
from plumbline.streaming.running import for_each_batch, read_landing

FOLLOW_UP_DAYS = 730

_SCREENING_COLUMNS = (ID, "screening_date", BASELINE)
_SCREENINGS_SCHEMA = f"{ID} bigint, screening_date date, {BASELINE} int"
_REPORTS_SCHEMA = f"{ID} bigint, report_id bigint, outcome int, report_date date"
_MATCHES_SCHEMA = f"""
    report_id bigint, screening_date date, {BASELINE} int, {ID} bigint, outcome int,
    days_after int"""
_CASES_SCHEMA = (
    f"{ID} bigint, {GROUP} string, {BASELINE} int, {LABEL} int, batch_id bigint"
)
_COUNTS_SCHEMA = ", ".join(
    [
        f"{GROUP} string",
        *[f"{name} bigint" for name in (*CONFUSION_COLUMNS, "batch_id")],
    ]
)


def match_outcomes(
    store: Store,
    screenings_landing: str,
    reports_landing: str,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Join each usable report to its case's distinct screenings up to `days` earlier; append matches.

    Either side may arrive first, with unbounded delay. Both are persisted, and each batch joins the
    new rows on each side to the other. Every join detects skewed keys and spreads them across tasks.
    """
    spark = store.spark
    screenings_table = BatchTable(store, "matched_screenings", _SCREENINGS_SCHEMA)
    reports_table = BatchTable(store, "matched_reports", _REPORTS_SCHEMA)
    matches_table = BatchTable(store, "outcome_matches", _MATCHES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_batch = [batch_id]
        previous_batches = range(batch_id)
        all_batches = range(batch_id + 1)
        with scratch_area(spark) as area:
            input_df = materialize(batch_df, area)
            screenings_df = input_df.filter("report_id IS NULL").select(
                *_SCREENING_COLUMNS
            )
            existing_df = _filter_to_batch_cases(
                screenings_table.read(
                    previous_batches, _collect_bucket_ids(screenings_df)
                ),
                screenings_df,
            )
            new_screenings_df = screenings_df.distinct().join(
                existing_df, list(_SCREENING_COLUMNS), "left_anti"
            )
            new_reports_df = input_df.filter("report_id IS NOT NULL").drop(
                "screening_date", BASELINE
            )
            screening_buckets, report_buckets = run_concurrently(
                spark,
                lambda: screenings_table.add(batch_id, new_screenings_df),
                lambda: reports_table.add(batch_id, new_reports_df),
            )
            candidate_screenings_df = _filter_to_batch_cases(
                screenings_table.read(all_batches, report_buckets), new_reports_df
            )
            previous_reports_df = reports_table.read(
                previous_batches, screening_buckets
            )
            new_report_matches_df, new_screening_matches_df = run_concurrently(
                spark,
                lambda: _join_reports_to_screenings(
                    reports_table.read(current_batch), candidate_screenings_df, area
                ),
                lambda: _join_reports_to_screenings(
                    previous_reports_df, screenings_table.read(current_batch), area
                ),
            )
            matches_df = new_report_matches_df.union(new_screening_matches_df)
            matches_table.add(
                batch_id, matches_df.filter(f"days_after BETWEEN 0 AND {days}")
            )

    screenings_stream = (
        filter_range(read_landing(spark, screenings_landing, SCHEMAS["screenings"]))
        .filter(isnotnull("screening_date"))
        .select(*_SCREENING_COLUMNS)
    )
    reports_stream = (
        read_landing(spark, reports_landing, SCHEMAS["outcome_reports"])
        .filter(IS_USABLE_REPORT)
        .selectExpr(
            ID,
            "report_id",
            f"{OUTCOME} AS outcome",
            "to_date(reported_at) AS report_date",
        )
    )
    combined_stream = screenings_stream.unionByName(
        reports_stream, allowMissingColumns=True
    )
    for_each_batch(combined_stream, store, "outcome_matches", process_batch)
    return matches_table.read()


def audit_outcomes(store: Store, silver: DataFrame, landing: str) -> DataFrame:
    """Incrementally update baseline error rates by group, labeling each case by its latest report.

    Each batch adjusts the confusion matrix counts only for the cases it reports on. If `silver` is
    partitioned by `id_bucket`, only the buckets containing those cases are read.
    """
    spark = store.spark
    cases_table = BatchTable(store, "followed_cases", _CASES_SCHEMA)
    audit_table = store.table("outcome_audit")

    def read_counts() -> DataFrame:
        if not audit_table.exists():
            return create_local_df(spark, [], _COUNTS_SCHEMA)
        return audit_table.read().drop("fpr", "fnr")

    def process_batch(latest_reports_df: DataFrame, batch_id: int) -> None:
        with scratch_area(spark) as area:
            labels_df = latest_reports_df.selectExpr(
                ID, f"report.{OUTCOME} AS {LABEL}", f"{batch_id}L AS batch_id"
            )
            labels_df = materialize(labels_df, area)
            pruned_silver_df = with_bucket(silver).filter(
                col(BUCKET).isin(*_collect_bucket_ids(labels_df))
            )
            buckets = cases_table.add(
                batch_id,
                pruned_silver_df.select(ID, GROUP, BASELINE).join(labels_df, ID),
            )
        counts_df = read_counts()
        if counts_df.filter(col("batch_id") >= batch_id).isEmpty():
            deltas_df = _compute_count_deltas(
                cases_table.read([batch_id]), cases_table.read(range(batch_id), buckets)
            )
            totals = counts_df.drop("batch_id").unionByName(deltas_df).groupBy(GROUP)
            totals = totals.agg(
                *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS]
            ).filter("n > 0")
            audit_table.replace(
                with_error_rates(totals).selectExpr("*", f"{batch_id}L AS batch_id")
            )

    stream = get_latest_reports(
        read_landing(spark, landing, SCHEMAS["outcome_reports"])
    )
    for_each_batch(stream, store, "outcome_audit", process_batch)
    return with_error_rates(read_counts().drop("batch_id"))


def _collect_bucket_ids(df: DataFrame) -> list[int]:
    return [row[BUCKET] for row in with_bucket(df).select(BUCKET).distinct().collect()]


def _filter_to_batch_cases(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored rows to the batch's case IDs, which avoids shuffling them for small batches."""
    return stored_df.join(batch_df.select(ID).distinct(), ID, "left_semi")


def _join_reports_to_screenings(
    reports: DataFrame, screenings: DataFrame, area: str
) -> DataFrame:
    """Join reports to screenings on case ID. A case has few screenings but may have many reports."""
    return lookup_join(reports, screenings, [ID], area=area).selectExpr(
        "report_id",
        "screening_date",
        BASELINE,
        ID,
        "outcome",
        "datediff(report_date, screening_date) AS days_after",
    )


def _compute_count_deltas(changed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the confusion counts of the changed cases minus those of their previous state."""
    latest_state = max_by(struct(*history_df.columns), "batch_id").alias("last")
    previous_df = (
        _filter_to_batch_cases(history_df, changed_df)
        .groupBy(ID)
        .agg(latest_state)
        .select("last.*")
    )
    signed_df = changed_df.withColumn("sign", lit(1)).unionByName(
        previous_df.withColumn("sign", lit(-1))
    )
    return confusion_counts(signed_df, [GROUP], baseline_flag(), weight="sign")
