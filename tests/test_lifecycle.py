"""Stages that hand their work on through one output folder, and jobs made of such stages."""

from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from plumbline.cli import main
from plumbline.models.registry import FOREST, Registry
from plumbline.operators.features import to_gold, to_model_rows
from plumbline.operators.splitting import IS_TRAIN, stratified_split
from plumbline.plans import evaluation, inputs, layers, lifecycle, serving, stages
from plumbline.session import run_concurrently
from plumbline.sources import workspace
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from tests.plain_numpy import (
    ReferenceLogisticRegression,
    sigmoid,
    load_train_test_split,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    stated,
    get_reference_pandas_df,
    to_pandas,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    """The results and folders of everything here that trains three models, side by side."""

    def in_separate_calls(spark, data_dir, out):
        main(
            [
                "bronze",
                "--csv",
                inputs.restore_source_files(spark, data_dir),
                "--out",
                out,
            ],
            spark,
        )
        for command in ("silver", "gold", "train"):
            main([command, "--out", out], spark)

    def run(job):
        out = str(tmp_path_factory.mktemp("out"))
        return lambda: (job.__name__, (job(spark, awkward_dir, out), out))

    jobs = (
        in_separate_calls,
        lifecycle.serve_trained_runs,
        lifecycle.log_and_compare_runs,
    )
    return dict(run_concurrently(spark, *map(run, jobs)))


def test_separate_calls_lead_from_csv_files_to_answers(spark, awkward_dir, trained):
    _, out = trained["in_separate_calls"]
    lake = Lakehouse(spark, out)
    assert_same_rows(lake.read("gold"), stated("csv_to_gold_refresh", awkward_dir))
    written = to_sorted_tuples(lake.history().select("layer", "load_no"))
    assert written == [("bronze", 1), ("gold", 1), ("silver", 1)]

    runs = index_by_key(Registry(lake).runs(), "run_name")
    answers = to_pandas(
        serving.batch_score(spark, awkward_dir, out, runs[FOREST.name].run_id)
    )
    assert sorted(answers.request_id) == sorted(
        get_reference_pandas_df("batch_score", awkward_dir).request_id
    )
    assert answers.risk_score.between(0, 1).all()
    board = index_by_key(evaluation.model_comparison(spark, awkward_dir, out), "run_id")
    assert len(board) == stated("model_comparison", awkward_dir).num_rows + 3
    assert all(
        board[run.run_id].roc_auc == approx(run.roc_auc) for run in runs.values()
    )


def test_forms_are_assessed_by_the_model_of_the_delivered_files(
    spark, sample_dir, tmp_path
):
    result = to_pandas(lifecycle.csv_to_assessments(spark, sample_dir, str(tmp_path)))
    gold = spark.createDataFrame(stated("csv_to_gold_refresh", sample_dir)).where(
        "id IS NOT NULL"
    )
    exact = ReferenceLogisticRegression(
        to_pandas(stratified_split(to_model_rows(gold)).where(IS_TRAIN))
    )
    forms = get_reference_pandas_df("form_features", sample_dir).sort_values("form_id")
    result = result.sort_values("form_id")
    np.testing.assert_allclose(result.probability, exact.probability(forms), rtol=1e-6)
    margins = result.filter(like="phi_").sum(axis=1) + result.base_value
    np.testing.assert_allclose(sigmoid(margins), result.probability, atol=1e-9)


def test_updates_end_where_a_rebuild_does_and_can_be_repeated(
    spark, awkward_dir, tmp_path
):
    lifecycle.rescore_corrected_cases(spark, awkward_dir, str(tmp_path))
    lake = Lakehouse(spark, tmp_path)
    stages.merge_into_silver(lake, inputs.read_screenings(spark, awkward_dir))
    assert_same_rows(stages.update_gold(lake), to_gold(lake.read("silver")))
    writes = index_by_key(lake.history(), "load_no", "layer")
    modes = [writes[load, "gold"].write_mode for load in (1, 2, 3)]
    assert modes == ["overwrite", "merge", "merge"]
    assert writes[3, "silver"].row_count == writes[3, "gold"].row_count == 0


def test_expiry_keeps_current_gold_and_the_history(spark, awkward_dir, tmp_path):
    changes = layers.gold_time_travel(spark, awkward_dir, str(tmp_path), keep=1)
    assert_same_rows(changes, stated("gold_time_travel", awkward_dir))
    lake = Lakehouse(spark, tmp_path)
    writes = index_by_key(lake.history().where("layer = 'gold'"), "load_no")
    assert writes[4].write_mode == "restore"
    assert lake.read("gold").count() == writes[2].row_count
    assert [folder.name for folder in (tmp_path / "gold").iterdir()] == [
        "v000000004-full"
    ]
    with pytest.raises(FileNotFoundError):
        lake.read("gold", 2)


def test_versions_of_an_earlier_run_are_expired_but_not_removed(
    spark, tmp_path, monkeypatch
):
    table = Store(spark, tmp_path).table("t", ["id"])
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    table.upsert(spark.range(2, 3))
    monkeypatch.setattr(workspace, "_OWN_FOLDERS", set())
    (folder,) = table.expire(keep=1)
    assert Path(folder).is_dir()
    assert table.versions() == [2, 3]
    assert (table.read(2).count(), table.read().count()) == (2, 3)
