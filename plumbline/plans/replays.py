"""Jobs that replay the input tables through the streaming jobs.

Rows arrive out of order in several batches, and the stream is restarted between batches.
Each replay writes to a new directory and returns the final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from plumbline.operators.scoring import IS_ACCEPTED, RESPONSE_COLUMNS
from plumbline.plans import inputs
from plumbline.schema import OUTCOME
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table
from plumbline.streaming.batches import BUCKET, with_bucket
from plumbline.streaming.layers import append_bronze, refresh_gold
from plumbline.streaming.outcomes import audit_outcomes, match_outcomes
from plumbline.streaming.replay import Replay, run_replay
from plumbline.streaming.requests import answer_stream, monitor_stream


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each CSV file to Bronze exactly once as it arrives, and summarise the rows per file."""
    files = Replay.of_csv_lines(read_table(spark, data_dir, "export_lines"))
    bronze = run_replay(partial(append_bronze, Store(spark)), files)
    return bronze.groupBy("file_id").agg(
        count("*").alias("n"),
        count(OUTCOME).alias("labelled"),
        count("age").alias("with_age"),
        F.min("screening_date").alias("first_date"),
        F.max("screening_date").alias("last_date"),
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Gold from a stream of raw records. The result matches a full rebuild."""
    records = Replay.of_rows(inputs.read_screenings(spark, data_dir))
    return run_replay(partial(refresh_gold, Store(spark)), records)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request exactly once with the served model."""
    job = partial(answer_stream, Store(spark), inputs.load_saved_model(spark, data_dir))
    responses = run_replay(
        job, Replay.of_rows(read_table(spark, data_dir, "score_requests"))
    )
    return responses.filter(IS_ACCEPTED).select(*RESPONSE_COLUMNS)


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of requests, rejections and high-risk decisions per court."""
    job = partial(
        monitor_stream, Store(spark), inputs.load_saved_model(spark, data_dir)
    )
    return run_replay(
        job, Replay.of_rows(read_table(spark, data_dir, "score_requests"))
    )


def stream_outcome_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed reports to streamed screenings of the same case, up to two years earlier."""
    screenings = Replay.of_rows(inputs.read_screenings(spark, data_dir))
    reports = Replay.of_rows(inputs.outcome_reports(spark, data_dir))
    return run_replay(partial(match_outcomes, Store(spark)), screenings, reports)


def stream_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the baseline's error rates by group as outcome reports and corrections arrive."""
    store = Store(spark)
    cases = with_bucket(inputs.silver(spark, data_dir)).hint("rebalance", BUCKET)
    silver = store.table("silver").replace(cases, [BUCKET])
    reports = Replay.of_rows(inputs.outcome_reports(spark, data_dir))
    return run_replay(partial(audit_outcomes, store, silver), reports)
