"""Tests for table storage, the workspace directory and recovery of interrupted refreshes."""

from datetime import date, datetime
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from plumbline.operators import merging
from plumbline.plans import ingestion, inputs, layers, refresh
from plumbline.plans.sql import build_sql
from plumbline.session import run_concurrently
from plumbline.sources import store as store_module
from plumbline.sources import workspace
from plumbline.sources.csv_files import read_inferred, read_text_columns, restore_files
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from plumbline.sources.tables import SCHEMAS, read_table, create_local_df
from tests.support import assert_same_rows, run_sql, stated, to_sorted_tuples


def make_id_value_df(spark, *rows):
    return create_local_df(spark, rows, "id bigint, value string")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_can_be_overwritten_from_itself(spark, tmp_path, file_format):
    table = Store(spark, tmp_path, file_format).table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(make_id_value_df(spark, (1, "a"), (2, "b")))
    table.replace(table.read().filter("id = 2"))
    assert to_sorted_tuples(table.read()) == [(2, "b")]
    assert first_version_df.count() == 2


def test_partitioned_tables_preserve_schema(spark, tmp_path):
    table = Store(spark, tmp_path).table("t")
    df = make_id_value_df(spark, (1, "007"), (2, "7")).select("value", "id")
    for input_df in (df, df.limit(0)):
        table.replace(input_df, ["value"])
        assert_same_rows(table.read(), input_df)


def test_partitioned_write_opens_files_before_input_is_exhausted(spark, tmp_path):
    def generate_batches_with_file_count(_):
        run_ids = np.arange(50_000) % 4
        for _ in range(40):
            file_count = len(list(tmp_path.rglob("part-*.parquet")))
            yield pa.record_batch(
                {"run": run_ids, "files": np.full(len(run_ids), file_count)}
            )

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches_with_file_count, "run long, files long"
    )
    stored_df = Store(spark, tmp_path).table("t").replace(df, ["run"])
    summary_df = stored_df.groupBy("run").agg(count("*"), F.max("files"))
    assert to_sorted_tuples(summary_df) == [(run_id, 500_000, 4) for run_id in range(4)]


def test_writes_exceeding_max_open_files_preserve_rows_and_restore_config(
    spark, tmp_path
):
    num_partitions = store_module.MAX_OPEN_FILES + 3
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", f"id % {num_partitions} AS part"
    )
    writes = [
        partial(Store(spark, tmp_path).table(name).replace, df, ["part"])
        for name in "ab"
    ]
    for stored_df in run_concurrently(spark, *writes):
        assert_same_rows(stored_df, df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Store(spark, tmp_path).table("t", ["id"])
    table.replace(make_id_value_df(spark, (1, "a")))
    failing_df = spark.range(1).select(
        "id", raise_error("on purpose").cast("string").alias("value")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="on purpose"):
            write(failing_df)
    table.upsert(make_id_value_df(spark, (2, "b")))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_upserts_keep_latest_value_and_compact_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    table = Store(spark, tmp_path).table("t", ["id"])
    expected = {}
    for step in range(5):
        changes = {0: f"write {step}", step + 1: None}
        table.upsert(make_id_value_df(spark, *changes.items()))
        expected.update(changes)
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("t/*-full"))) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get(workspace.CHECKPOINT_SETTING) in path for path in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    header = "small,k,wide,real,k,day,bad.day,none\n"
    (tmp_path / "a.csv").write_text(
        header + '1,"x, ""y""",1,1,7,2024-02-29,2024-01-01,\n'
    )
    (tmp_path / "b.csv").write_text(
        header + "\n+2, 3,3000000000,.5,N/A,,2023-02-29,,extra\n-3\n"
    )
    df, line_count = read_inferred(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        **{"small": "int", "k1": "string", "wide": "bigint", "real": "double"},
        **{"k4": "string", "day": "date", "bad.day": "string", "none": "string"},
    }
    assert line_count == 3
    assert to_sorted_tuples(df) == [
        (-3, None, None, None, None, None, None, None),
        (1, 'x, "y"', 1, 1.0, "7", date(2024, 2, 29), "2024-01-01", None),
        (2, " 3", 3_000_000_000, 0.5, "N/A", None, "2023-02-29", None),
    ]


def test_csv_scan_preserves_all_source_values(spark, data_dir):
    columns = stated("csv_schema_inference", data_dir).sort_by("column_no").to_pylist()
    cast_template = "fields[{column_no} + 1]::{inferred_type} AS {column_name}"
    select_list = ", ".join(cast_template.format(**column) for column in columns)
    expected = run_sql(
        f"SELECT {select_list} FROM ({build_sql('csv_values')})", data_dir
    )
    assert_same_rows(ingestion.csv_scan(spark, data_dir), expected)


def test_large_files_are_restored_as_part_files_with_headers(
    spark, awkward_dir, tmp_path
):
    restore_files(
        read_table(spark, awkward_dir, "export_lines"), str(tmp_path / "csv"), (), 50
    )
    part_files = list(tmp_path.glob("csv/file_id=1_*/*.txt"))
    assert len(part_files) > 4
    assert all(path.read_text().startswith("id,court_id,") for path in part_files)
    assert_same_rows(
        read_text_columns(spark, str(tmp_path / "csv")),
        read_text_columns(spark, inputs.restore_source_files(spark, awkward_dir)),
    )


def test_refresh_resumes_from_failed_stage(spark, awkward_dir, tmp_path, monkeypatch):
    def crash(*_):
        raise InterruptedError

    lake = Lakehouse(spark, tmp_path)
    csv_path = inputs.restore_source_files(spark, awkward_dir)
    for stage in ("build_bronze", "build_silver", "build_gold"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, stage, crash)
            refresh.refresh_layers(lake, csv_path, resume=True)
    expected = stated("csv_to_gold_refresh", awkward_dir)
    for _ in range(2):
        assert_same_rows(refresh.refresh_layers(lake, csv_path, resume=True), expected)

    n_lines = stated("bronze_ingest", awkward_dir).num_rows
    n_cases = expected.num_rows
    assert to_sorted_tuples(
        lake.history().select("load_no", "layer", "row_count", "replaced_rows")
    ) == [
        *[
            (1, "bronze", n_lines, 0),
            (1, "gold", n_cases, 0),
            (1, "silver", n_cases, 0),
        ],
        *[
            (2, "bronze", n_lines, n_lines),
            (2, "gold", n_cases, n_cases),
            (2, "silver", n_cases, n_cases),
        ],
    ]
    assert lake.history().filter("written_at IS NULL").isEmpty()
    assert not lake.read("bronze").filter("age = 'N/A'").isEmpty()


def test_refresh_without_resume_ignores_incomplete_load(spark, awkward_dir, tmp_path):
    layers.layer_write(spark, awkward_dir, str(tmp_path))
    gold_df = ingestion.csv_to_gold_refresh(spark, awkward_dir, str(tmp_path))
    assert_same_rows(gold_df, stated("csv_to_gold_refresh", awkward_dir))


def test_merging_corrections_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    screenings_df = inputs.read_screenings(spark, awkward_dir)
    initial_df, *later_batches = [
        screenings_df.filter(f"pmod(hash(received_at, age), 3) = {k}") for k in range(3)
    ]
    table = Store(spark, tmp_path).table("silver", ["id"])
    table.replace(merging.get_latest_valid_records(initial_df))
    for batch_df in later_batches:
        table.upsert(
            merging.get_rows_to_upsert(table.read(), batch_df).drop("change_kind")
        )
    expected = stated("silver_upsert", awkward_dir).drop_columns("change_kind")
    assert_same_rows(table.read().drop("received_at"), expected)
    assert merging.get_rows_to_upsert(table.read(), screenings_df).isEmpty()


def test_late_arriving_report_does_not_overwrite_newer_label(spark):
    def make_reports_df(*rows):
        return create_local_df(spark, rows, SCHEMAS["outcome_reports"])

    gold_df = create_local_df(
        spark, [(1, 0), (2, 0)], "id bigint, is_violent_recid int"
    )
    gold_df = merging.merge_labels(
        gold_df, make_reports_df((5, 1, 1, datetime(2024, 6, 1)))
    )
    late_df = make_reports_df(
        (6, 1, 0, datetime(2024, 1, 1)), (7, 2, 1, datetime(2024, 1, 1))
    )
    merged_df = merging.merge_labels(gold_df, late_df).select(
        "id", "is_violent_recid", "report_id"
    )
    assert to_sorted_tuples(merged_df) == [(1, 1, 5), (2, 1, 7)]
