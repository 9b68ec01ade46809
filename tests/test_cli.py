"""End-to-end CLI tests, from CSV files and input tables to stored results."""

import pytest

from plumbline.cli import main
from plumbline.models.linear import LinearModel
from plumbline.models.registry import Registry
from plumbline.operators.scoring import IS_ACCEPTED, RESPONSE_COLUMNS
from plumbline.plans import inputs
from plumbline.plans.catalog import all_jobs
from plumbline.sources.store import Store
from tests import awkward_data
from tests.support import assert_same_rows, stated


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())
    assert all(description.endswith(".") for _, description in lines)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])


def test_refresh_builds_layers_from_csv_directory(spark, awkward_dir, tmp_path, capsys):
    csv_dir = inputs.restore_source_files(spark, awkward_dir)
    main(["refresh", "--csv", csv_dir, "--out", str(tmp_path)], spark)
    gold_df = Store(spark, tmp_path).table("gold").read()
    assert_same_rows(gold_df, stated("csv_to_gold_refresh", awkward_dir))
    main(["history", "--out", str(tmp_path)], spark)
    assert capsys.readouterr().out.count("overwrite") == 3


def test_stream_scores_requests_with_registered_model(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    requests = awkward_data.generate_tables()["score_requests"]
    awkward_data.write_table(landing_dir / "day.parquet", "score_requests", requests)
    Registry(Store(spark, output_dir)).save(
        "mine", LinearModel(**awkward_data.LIVE_MODEL)
    )
    options = [
        "--landing",
        str(landing_dir),
        "--models",
        output_dir,
        "--run-id",
        "mine",
        "--out",
        output_dir,
    ]
    for _ in range(2):
        main(["stream-score", *options], spark)
    responses_df = spark.read.parquet(f"{output_dir}/answers_stream").filter(
        IS_ACCEPTED
    )
    assert_same_rows(
        responses_df.select(*RESPONSE_COLUMNS), stated("batch_score", awkward_dir)
    )
