"""Check the model studies against reference models fitted separately on unaggregated rows."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from plumbline.models import constrained, logistic
from plumbline.models.linear import load_models
from plumbline.models.studies import fit_adjusted_odds_ratios, cross_validate
from plumbline.operators.features import to_cells
from plumbline.operators.splitting import stratified_split
from plumbline.plans import inputs, studies
from plumbline.sources.store import Store
from tests.plain_numpy import (
    ALL_FEATURES,
    ReferenceLogisticRegression,
    minimize_log_loss,
    sigmoid,
    load_train_test_split,
)
from tests.support import index_by_key, group_rows_by, make_model_input_df, to_pandas


def approx_or_none(value):
    return None if np.isnan(value) else approx(value, abs=1e-6)


def test_cross_validation_metrics_are_null_for_folds_missing_a_class(spark):
    df = make_model_input_df(
        spark, [(case_id, int(case_id < 2), "a", 20 + case_id) for case_id in range(6)]
    )
    result = index_by_key(cross_validate(df), "c_exponent", "fold")
    assert [result[0, k].n for k in range(5)] == [2, 2, 1, 1, 0]
    for metric in ("roc_auc", "log_loss"):
        assert [result[0, k][metric] is None for k in range(5)] == [
            False,
            False,
            True,
            True,
            True,
        ]
    assert {exponent for (exponent, _), row in result.items() if row.chosen} == {-4}


def test_adjusted_odds_ratios_with_single_group_or_constant_target(spark):
    df = make_model_input_df(
        spark,
        [
            (case_id, case_id % 2, "ab"[case_id % 2], 20 + case_id)
            for case_id in range(8)
        ],
    )
    constant_target_odds_df = fit_adjusted_odds_ratios(
        df.selectExpr("*", "0 AS flag"), "flag"
    )
    assert index_by_key(constant_target_odds_df, "race") == {
        "a": ("a", 4, 0, True, None),
        "b": ("b", 4, 0, False, None),
    }
    single_group_df = df.where("race = 'b'").selectExpr("*", "int(id > 3) AS flag")
    assert fit_adjusted_odds_ratios(single_group_df, "flag").collect() == [
        ("b", 4, 2, True, 1.0)
    ]


def test_groups_differing_only_after_nul_character_remain_distinct(spark):
    df = make_model_input_df(
        spark, [(case_id, 0, "a\0" + "bc"[case_id % 2], 20) for case_id in range(8)]
    )
    odds_ratios = index_by_key(
        fit_adjusted_odds_ratios(df.selectExpr("*", "id % 2 AS flag"), "flag"), "race"
    )
    assert odds_ratios["a\0b"].odds_ratio == 1 < odds_ratios["a\0c"].odds_ratio


def compute_fpr_gaps_and_accuracy(split_pdf, flags, z):
    """Return the FPR gap across groups, its Wilson lower bound, and the balanced accuracy."""
    flags = pd.Series(flags, split_pdf.index)
    groups = flags[split_pdf.label == 0].groupby(
        split_pdf.race[split_pdf.label == 0], dropna=False
    )
    n = groups.size().to_numpy()
    fpr = groups.mean().to_numpy()
    centre = (fpr + z**2 / (2 * n)) / (1 + z**2 / n)
    margin = z * np.sqrt(fpr * (1 - fpr) / n + z**2 / (4 * n**2)) / (1 + z**2 / n)
    gap_lower_bound = max((centre - margin).max() - (centre + margin).min(), 0)
    return (
        np.ptp(fpr),
        gap_lower_bound,
        (flags == split_pdf.label).groupby(split_pdf.label).mean().mean(),
    )


def test_constrained_training_meets_gap_limits_and_matches_or_beats_threshold_tuning(
    spark, data_dir, tmp_path
):
    report = to_pandas(
        studies.fairness_constrained_training(spark, data_dir, str(tmp_path))
    )
    models = load_models(Store(spark, tmp_path).table("gap_models").read())
    splits = group_rows_by(
        to_pandas(
            constrained.with_validation_split(inputs.load_split_rows(spark, data_dir))
        ),
        "split",
    )
    z = constrained.extreme_z_score(splits["fit"].race.nunique(dropna=False))
    baseline_model = ReferenceLogisticRegression(splits["fit"])
    metrics_by_threshold = [
        [
            compute_fpr_gaps_and_accuracy(
                split_pdf, baseline_model.probability(split_pdf) > pct / 100, z
            )
            for pct in range(101)
        ]
        for split_pdf in (splits["fit"], splits["validation"])
    ]

    rows = list(
        report.drop_duplicates("gap_limit").sort_values("gap_limit")[::-1].itertuples()
    )
    assert [row.gap_limit for row in rows] == list(constrained.GAP_LIMITS)
    for row in rows:
        model = models[row.run_id]
        report_by_group = group_rows_by(
            report[report.gap_limit == row.gap_limit], "race"
        )
        assert max(row.fit_sure_gap, row.validation_sure_gap) <= row.gap_limit
        assert row.held_on_test == (row.test_sure_gap <= row.gap_limit)
        for split_name, split_pdf in splits.items():
            scaled = (split_pdf[ALL_FEATURES].to_numpy() - model.means) / model.scales
            flags = sigmoid(scaled @ model.coefs + model.intercept) > row.threshold
            metrics = ("fpr_gap", "sure_gap", "balanced_accuracy")
            reported = [getattr(row, f"{split_name}_{metric}") for metric in metrics]
            assert reported == approx(
                compute_fpr_gaps_and_accuracy(split_pdf, flags, z)
            )
            for group, negatives_pdf in group_rows_by(
                split_pdf.assign(flag=flags)[split_pdf.label == 0], "race"
            ).items():
                group_metrics = report_by_group[group][
                    [f"{split_name}_negatives", f"{split_name}_fpr"]
                ].iloc[0]
                assert list(group_metrics) == approx(
                    [len(negatives_pdf), negatives_pdf.flag.mean()]
                )
        best_baseline_accuracy = max(
            validation_metrics[2]
            for fit_metrics, validation_metrics in zip(*metrics_by_threshold)
            if max(fit_metrics[1], validation_metrics[1]) <= row.gap_limit
        )
        assert row.validation_balanced_accuracy >= best_baseline_accuracy - 1e-12
    accuracies = [row.validation_balanced_accuracy for row in rows]
    assert accuracies == sorted(accuracies, reverse=True)
    assert rows[-1].test_sure_gap < max(rows[0].test_sure_gap, rows[-1].gap_limit)
    assert rows[-1].test_balanced_accuracy > 0.5


def test_small_and_null_groups_are_constrained_and_reported(spark):
    # Risk is higher under age 35. The tiny group (0.5% of rows) is all 20, the null group all 60.
    df = spark.range(40_000).selectExpr(
        "id",
        "CASE id % 200 WHEN 0 THEN 'tiny' WHEN 1 THEN NULL ELSE 'most' END AS race",
        "CASE id % 200 WHEN 0 THEN 20D WHEN 1 THEN 60D ELSE 18 + id % 47 END AS age",
        "int(pmod(xxhash64(id), 100) < if(age < 35, 40, 10)) AS label",
        *[f"0D AS {name}" for name in ALL_FEATURES[1:]],
    )
    trade_off = constrained.train_within_gap_limits(
        stratified_split(df), (1.0, 0.1), (0.0, 64.0)
    )
    report = index_by_key(trade_off.report, "gap_limit", "race")
    assert report[1.0, "tiny"].test_fpr - report[1.0, None].test_fpr == 1
    assert (
        np.ptp([report[0.1, group].test_fpr for group in ("tiny", None, "most")]) < 0.15
    )
    assert (
        sum(
            report[0.1, "tiny"][f"{split_name}_n"]
            for split_name in constrained.SPLIT_NAMES
        )
        == 200
    )


def test_adjusted_odds_ratios_match_reference_with_many_groups(spark):
    rng = np.random.default_rng(2)
    races = np.r_[[0] * 100, rng.integers(1, 300, 1400)]
    ages = rng.integers(18, 70, 1500)
    flagged = rng.random(1500) < sigmoid(races % 3 - ages / 40)
    df = make_model_input_df(
        spark,
        [
            (int(flag), 0, f"g{race}", int(age))
            for flag, race, age in zip(flagged, races, ages)
        ],
    )
    non_reference_races = np.unique(races)[1:]
    design_matrix = np.column_stack(
        [races[:, None] == non_reference_races, ages / ages.std()]
    )
    expected = np.exp(
        minimize_log_loss(design_matrix, flagged, np.ones(1500), c=1)[
            : len(non_reference_races)
        ]
    )
    odds_ratios = index_by_key(fit_adjusted_odds_ratios(df, "id"), "race")
    assert [
        odds_ratios[f"g{race}"].odds_ratio for race in non_reference_races
    ] == approx(expected, rel=1e-6)


def test_feature_scaling_is_numerically_stable_with_large_mean(spark):
    ages = [10**9 + age for age in range(18, 58)]
    df = make_model_input_df(spark, [(age, age % 3 % 2, "a", age) for age in ages])
    assert logistic.fit_logistic(to_cells(df)).scales[0] == approx(
        np.std(ages), rel=1e-8
    )


def test_expanding_window_models_match_reference_with_many_periods(spark):
    rng = np.random.default_rng(3)
    records = [
        (n // 5, int(rng.random() < 0.4), "a", 18 + n * 7 % 40) for n in range(1000)
    ]
    df = make_model_input_df(spark, records)
    models = logistic.fit_expanding_window(to_cells(df, ["id"]).repartition(3), "id")
    pdf = to_pandas(df)
    for period in (4, 77, 199):
        (model,) = models[period].values()
        expected = ReferenceLogisticRegression(pdf[pdf.id < period]).parameters
        assert [*model.coefs, model.intercept] == approx(expected, abs=1e-7)
