"""Check audits and what-if reports on small synthetic datasets against hand-computed values."""

import math

from pyspark.sql.functions import col, expr, lit
from pytest import approx

from plumbline.models.linear import LinearModel
from plumbline.operators import explanation, fairness, monitoring, sensitivity
from plumbline.schema import FEATURES
from plumbline.sources.tables import create_local_df
from tests.support import index_by_key, make_model_input_df, to_sorted_tuples


def make_df_from_counts(spark, schema, counts):
    return create_local_df(
        spark, [row for row, n in counts.items() for _ in range(n)], schema
    )


def make_unscaled_model(intercept, **coefs):
    weights = tuple(float(coefs.get(name, 0)) for name in FEATURES)
    return LinearModel(FEATURES, (0.0,) * 9, (1.0,) * 9, weights, intercept)


def make_two_group_df(spark):
    """Build predictions for groups a (TP=3, FN=1, FP=2, TN=2) and b (TP=1, FN=1, FP=1, TN=7)."""
    outcomes = [(1, 0.9), (1, 0.1), (0, 0.9), (0, 0.1)]
    confusion_counts = {"a": (3, 1, 2, 2), "b": (1, 1, 1, 7)}
    counts = {
        ("r", race, *outcome): n
        for race in confusion_counts
        for outcome, n in zip(outcomes, confusion_counts[race])
    }
    return make_df_from_counts(
        spark, "run_id string, race string, label int, probability double", counts
    )


def test_disparity_ratios(spark):
    ratios = index_by_key(
        fairness.disparity_ratios(make_two_group_df(spark), ["run_id"]), "race"
    )
    expected = (0.5 / 0.2, (5 / 8) / 0.2, 0.5 / (1 / 8), 0.25 / 0.5, 0.6 / 0.5)
    assert ratios["a"][:5] == ("r", "a", "b", 8, 10)
    assert ratios["a"][5:] == approx(expected)
    assert ratios["b"][5:] == approx([1 / ratio for ratio in expected])


def test_implied_fpr(spark):
    # Overall precision is 4/7 and recall is 2/3, so implied FPR = group base-rate odds * 3/4 * 2/3.
    assert to_sorted_tuples(
        fairness.implied_fpr(make_two_group_df(spark), ["run_id"])
    ) == [
        ("r", "a", 8, 0.5, 0.5, approx(1 / 2)),
        ("r", "b", 10, 0.2, 0.125, approx(1 / 8)),
    ]


def test_standardized_fpr(spark):
    # The pooled FPR is 2/10 in the "few" priors stratum and 6/10 in the "many" stratum.
    counts = {
        **{("a", "few", 0, 1): 1, ("a", "few", 0, 0): 1, ("a", "many", 0, 1): 5},
        **{("a", "many", 0, 0): 3, ("b", "few", 0, 1): 1, ("b", "few", 0, 0): 7},
        **{("b", "many", 0, 1): 1, ("b", "many", 0, 0): 1, ("b", "many", 1, 1): 4},
    }
    df = make_df_from_counts(
        spark, "race string, priors string, label int, flag int", counts
    )
    assert to_sorted_tuples(fairness.standardized_fpr(df, ["priors"], col("flag"))) == [
        ("a", 10, 0.6, approx(0.52), approx(0.6 / 0.52)),
        ("b", 10, 0.2, approx(0.28), approx(0.2 / 0.28)),
    ]


def test_fpr_z_test_vs_rest_within_court(spark):
    counts = {
        (1, "a", 0, 1): 6,
        (1, "a", 0, 0): 2,
        (1, "b", 0, 1): 2,
        (1, "b", 0, 0): 6,
    }
    schema = "court int, race string, label int, flag int"
    df = make_df_from_counts(spark, schema, {**counts, (2, "a", 0, 1): 3})
    # The pooled FPR is 1/2, so the FPR difference of 1/2 has variance 1/4 * (1/8 + 1/8).
    assert to_sorted_tuples(fairness.fpr_z_test_vs_rest(df, "court", col("flag"))) == [
        (1, "a", 8, 0.75, 8, 0.25, 2.0),
        (1, "b", 8, 0.25, 8, 0.75, -2.0),
        (2, "a", 3, 1.0, 0, None, None),
    ]


def test_population_stability(spark):
    train_df = make_df_from_counts(spark, "age double", {(20,): 19, (60,): 1})
    counts = {(1, 20): 19, (1, 60): 1, (2, 20): 4, (2, 21): 5}
    live_df = make_df_from_counts(spark, "month int, age double", counts)
    # All deciles are 20, which leaves two bins. Smoothing adds 0.5 to each bin count.
    bin_shares = [(4.5 / 10, 19.5 / 21), (5.5 / 10, 1.5 / 21)]
    expected_psi = sum(
        (live_share - train_share) * math.log(live_share / train_share)
        for live_share, train_share in bin_shares
    )
    assert to_sorted_tuples(
        monitoring.population_stability(live_df, train_df, "month", ["age"])
    ) == [
        (1, "age", 20, 2, 0.0),
        (2, "age", 9, 2, approx(expected_psi)),
    ]


def test_counterfactual_priors(spark):
    # The margin is priors + 2 * [priors > 3] - age / 10 + 0.5.
    model = make_unscaled_model(0.5, priors_count14=1, high_prior_count=2, age=-0.1)
    df = make_model_input_df(spark, [(9, 0, "a", 50), (2, 0, "a", 50), (3, 0, "a", 4)])
    df = df.withColumns(
        {"priors_count14": col("id"), "high_prior_count": expr("int(id > 3)")}
    )
    result = index_by_key(sensitivity.counterfactual_priors(df, model, most=50), "id")
    assert {case_id: row[-2:] for case_id, row in result.items()} == {
        9: (3, approx(1 / (1 + math.exp(1.5)))),
        3: (None, None),
    }


def test_partial_dependence(spark):
    # With 4 priors, the density is 2 at age 20 and 1 at age 22, so the odds are 3 and 1.
    model = make_unscaled_model(-math.log(3), prior_crime_density=math.log(3))
    df = make_model_input_df(spark, [(1, 0, "a", 20), (2, 1, "a", 20), (3, 0, "a", 22)])
    result = index_by_key(
        sensitivity.partial_dependence(df, model, {"priors_count14": (0, 4)}),
        "grid_value",
    )
    assert result[0][2:] == (approx(1 / 4), 0)
    assert result[4][2:] == (approx((3 / 4 + 3 / 4 + 1 / 2) / 3), 3)


def test_top_reasons_ranks_extreme_contributions_by_magnitude(spark):
    model = make_unscaled_model(0.0, age=-0.03, priors_count14=0.1)
    df = make_model_input_df(spark, [(1, 0, "a", 1e303)]).withColumn(
        "priors_count14", lit(1e308)
    )
    reasons = to_sorted_tuples(
        explanation.top_reasons(df, model, count=2).select("rank_no", "feature")
    )
    assert reasons == [(1, "priors_count14"), (2, "age")]
