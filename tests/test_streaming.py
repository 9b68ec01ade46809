"""Tests for streaming jobs: arrival order, key skew, incremental audits and batch tables."""

from datetime import date, datetime
from pathlib import Path

import pytest

from plumbline.operators import joins
from plumbline.plans import inputs, replays
from plumbline.sources.store import Store
from plumbline.streaming import outcomes
from plumbline.streaming.batches import BatchTable
from plumbline.streaming.replay import Replay
from tests.awkward_data import write_table
from tests.support import assert_same_rows, get_physical_plan, stated, to_sorted_tuples

REPLAY_JOBS = [
    replays.stream_bronze_append,
    replays.stream_gold_refresh,
    replays.stream_score,
    replays.stream_request_monitor,
    replays.stream_outcome_match,
    replays.stream_outcome_audit,
]


def delete_last_checkpoint_commit(store: Store) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    (commits_dir,) = Path(store.root).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("first", ["screenings", "reports"])
def test_outcome_join_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, monkeypatch, first
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    store = Store(spark, tmp_path)
    screenings = Replay.of_rows(inputs.read_screenings(spark, awkward_dir))
    reports = Replay.of_rows(inputs.outcome_reports(spark, awkward_dir))
    for replay in (
        (screenings, reports) if first == "screenings" else (reports, screenings)
    ):
        for batch_index in range(3):
            replay.deliver(batch_index)
        matches_df = outcomes.match_outcomes(store, screenings.landing, reports.landing)
    assert_same_rows(matches_df, stated("stream_outcome_match", awkward_dir))


def write_reports(landing_dir, first_id, *reports):
    reported_at = datetime(2024, 1, 2)
    rows = [
        {
            "report_id": report_id,
            "id": case_id,
            "is_violent_recid": outcome,
            "reported_at": reported_at,
        }
        for report_id, (case_id, outcome) in enumerate(reports, first_id)
    ]
    write_table(landing_dir / f"{first_id}.parquet", "outcome_reports", rows)
    return str(landing_dir)


def test_hot_key_in_later_batch_is_salted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    store = Store(spark, tmp_path / "out")
    screenings_dir = tmp_path / "screenings"
    screening = {"id": 7, "screening_date": date(2024, 1, 1), "v_decile_score": 3}
    write_table(screenings_dir / "a.parquet", "screenings", [screening])
    outcomes.match_outcomes(
        store, str(screenings_dir), write_reports(tmp_path / "reports", 0, (7, 1))
    )

    salt_counts = []
    original_join = joins._null_safe_join

    def spy_join(left, right, keys, how):
        if "_salt" in keys:
            salt_counts.append(left.select("_salt").distinct().count())
        return original_join(left, right, keys, how)

    monkeypatch.setattr(joins, "_null_safe_join", spy_join)
    reports_dir = write_reports(tmp_path / "reports", 1, *[(7, 0)] * 200)
    assert (
        outcomes.match_outcomes(store, str(screenings_dir), reports_dir).count() == 201
    )
    assert max(salt_counts) == 20


def test_audit_batch_aggregates_only_changed_cases(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path / "out")
    landing_dir = tmp_path / "reports"
    silver_df = spark.range(100).selectExpr("id", "'a' AS race", "9 AS v_decile_score")
    outcomes.audit_outcomes(
        store, silver_df, write_reports(landing_dir, 0, *[(n, 0) for n in range(100)])
    )

    row_counts = []
    original_confusion_counts = outcomes.confusion_counts

    def spy_confusion_counts(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_confusion_counts(df, *args, **kwargs)

    monkeypatch.setattr(outcomes, "confusion_counts", spy_confusion_counts)
    audit_df = outcomes.audit_outcomes(
        store, silver_df, write_reports(landing_dir, 100, (5, 1))
    )
    assert to_sorted_tuples(audit_df) == [("a", 100, 0, 99, 0, 1, 1.0, 0.0)]
    assert row_counts == [2]


def test_batch_table_prunes_partitions_to_requested_buckets(spark, tmp_path):
    table = BatchTable(Store(spark, tmp_path), "t", "id bigint")
    (bucket,) = table.add(0, spark.range(1))
    assert table.add(0, spark.range(100)) == {bucket}
    table.add(1, spark.range(1, 100))
    bucket_df = table.read(buckets=[bucket])
    assert (0,) in to_sorted_tuples(bucket_df) and bucket_df.count() < 20
    assert "id_bucket" in get_physical_plan(bucket_df).partition("PartitionFilters")[2]
