"""Tests for CSV ingestion using hand-written synthetic files, including malformed records."""

import pytest

from plumbline.operators.cleaning import enforce_types
from plumbline.plans import inputs, refresh, stages
from plumbline.schema import EXPORT_TYPES
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.tables import read_table
from plumbline.streaming.layers import append_bronze
from tests.awkward_data import EXPORT_HEADER
from tests.support import assert_same_rows, to_sorted_tuples


def make_csv_line(case_id, **overrides):
    values = {
        "id": case_id,
        "age": 30,
        "v_decile_score": 5,
        "is_violent_recid": 0,
        **overrides,
    }
    return ",".join(str(values.get(name, "")) for name in EXPORT_TYPES)


def write_csv_folder(path, *lines, name="export-2024_17.csv"):
    (path / "csv").mkdir(exist_ok=True)
    (path / "csv" / name).write_text("\n".join([EXPORT_HEADER, *lines]) + "\n")
    return str(path / "csv")


@pytest.mark.parametrize(
    "others", [[], [make_csv_line(9, age="N/A", v_decile_score="N/A")]]
)
def test_float_strings_are_invalid_integers_regardless_of_other_rows(
    spark, tmp_path, others
):
    lines = (
        make_csv_line(1, v_decile_score="7.0"),
        make_csv_line(2, age="3e1"),
        make_csv_line(2**53 + 1, c_case_number="007"),
    )
    csv_dir = write_csv_folder(
        tmp_path, *lines, make_csv_line("4.5", is_violent_recid=""), *others
    )
    lakehouse = Lakehouse(spark, tmp_path / "out")
    gold_df = refresh.refresh_layers(lakehouse, csv_dir)
    assert to_sorted_tuples(gold_df.select("id", "age")) == [(2, None), (2**53 + 1, 30)]
    typed_df = enforce_types(lakehouse.read("bronze"), EXPORT_TYPES, lenient=True)
    assert typed_df.columns == list(EXPORT_TYPES)
    assert to_sorted_tuples(typed_df.select("c_case_number").dropna()) == [("007",)]


def test_whitespace_only_line_is_ingested_in_batch_and_streaming(spark, tmp_path):
    csv_dir = write_csv_folder(
        tmp_path, make_csv_line(1), "   ", "", "#2", make_csv_line(3)
    )
    lakehouse = Lakehouse(spark, tmp_path / "out")
    batch_df = refresh.build_bronze(lakehouse, csv_dir, 1).select("id")
    assert to_sorted_tuples(batch_df) == [("   ",), ("#2",), ("1",), ("3",)]
    streamed_df = append_bronze(lakehouse, csv_dir).select("id", "file_id")
    assert to_sorted_tuples(streamed_df) == [(1, 17), (3, 17), (None, 17), (None, 17)]


def test_silver_includes_batch_and_streaming_loads(spark, tmp_path):
    lakehouse = Lakehouse(spark, tmp_path / "out")
    append_bronze(
        lakehouse, write_csv_folder(tmp_path, make_csv_line(1), make_csv_line(2))
    )
    assert to_sorted_tuples(stages.rebuild_silver(lakehouse).select("id")) == [
        (1,),
        (2,),
    ]
    refresh.build_bronze(
        lakehouse,
        write_csv_folder(tmp_path, make_csv_line(2), make_csv_line(3, age="N/A")),
        lakehouse.next_load(),
    )
    assert to_sorted_tuples(stages.rebuild_silver(lakehouse).select("id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_restore_source_files_preserves_text(spark, awkward_dir):
    restored_df = spark.read.text(
        inputs.restore_source_files(spark, awkward_dir), recursiveFileLookup=True
    )
    archived_df = read_table(spark, awkward_dir, "export_lines").selectExpr(
        "line_text AS value"
    )
    assert_same_rows(restored_df, archived_df)
