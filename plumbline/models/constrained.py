"""Training with a constraint on the false positive rate (FPR) gap between groups.

The loss penalises differences in the mean margin of each group's negatives (Bechavod and Ligett,
2017). Models are fitted along a path of penalty strengths, and each limit is then enforced on
observed error counts by selecting a model and threshold.

All groups are included, however small, as is the null group. Rates from small groups are noisy, so
the constraint allows for binomial uncertainty: `sure_gap` is a lower bound on the gap, measured as
the distance between the groups' Wilson intervals. It approaches the raw gap as the groups grow.

Group membership affects only the loss. It is never a feature and all groups share one threshold,
so identical records get identical decisions.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, min_by, struct

from plumbline.functions.columns import sql_double
from plumbline.models.linear import LinearModel, score_with_models
from plumbline.models.logistic import Variant, fit_variants
from plumbline.operators.fairness import threshold_sweep
from plumbline.operators.features import to_cells
from plumbline.operators.splitting import IS_TEST, IS_TRAIN, SPLIT, stratified_split
from plumbline.schema import FEATURES, GROUP, RUN, SEED
from plumbline.sources.workspace import materialize

# A gap cannot exceed 1, so the first limit is the unconstrained baseline.
GAP_LIMITS = (1.0, 0.15, 0.1, 0.05, 0.02)
PENALTY_STRENGTHS = (0.0, *(2 ** (step / 2) for step in range(23)))
VALIDATION_FRACTION = Fraction(1, 4)
SPLIT_NAMES = ("fit", "validation", "test")


class TradeOff(NamedTuple):
    """A report with one row per limit and group, and the candidate models keyed by run id."""

    report: DataFrame
    models: dict[str, LinearModel]


def train_within_gap_limits(
    split_df: DataFrame,
    limits: Sequence[float] = GAP_LIMITS,
    strengths: Sequence[float] = PENALTY_STRENGTHS,
) -> TradeOff:
    """Select the most accurate candidate within each `sure_gap` limit and report metrics by group.

    The training set is split into fit and validation sets. A candidate must satisfy the limit on
    both, and the one with the best validation balanced accuracy is selected. `held_on_test` records
    whether the limit also held on the test set. Probabilities above `threshold` are predicted
    positive; predicting no positives gives a zero gap, so every limit is feasible.
    """
    cells = materialize(to_cells(with_validation_split(split_df), [SPLIT, GROUP]))
    fit_cells = cells.filter(f"{SPLIT} = 'fit'")
    n_rows, n_groups = fit_cells.selectExpr(
        "sum(positives + negatives)", f"count(DISTINCT struct({GROUP}))"
    ).first()
    gap_penalty = (n_rows or 0) * _negative_means_covariance(fit_cells)
    variants = {
        f"gap_penalty_{s:07.2f}": Variant(extra_penalty=s * gap_penalty)
        for s in strengths
    }
    models = fit_variants(fit_cells, SPLIT, variants).get("fit", {})

    sweep = threshold_sweep(score_with_models(cells, models), [RUN, SPLIT, GROUP])
    sweep = materialize(sweep.withColumn("threshold", col("threshold_pct") / 100))
    candidates = sweep.groupBy(RUN, "threshold").agg(
        *[
            metric
            for split in SPLIT_NAMES
            for metric in _candidate_metrics(split, extreme_z_score(n_groups))
        ]
    )
    sort_key = expr(
        f"struct(-coalesce(validation_balanced_accuracy, 0), fit_sure_gap, {RUN}, threshold)"
    )
    selected = (
        candidates.withColumn(
            "gap_limit", explode(lit([float(limit) for limit in limits]))
        )
        .filter("greatest(fit_sure_gap, validation_sure_gap) <= gap_limit")
        .groupBy("gap_limit")
        .agg(min_by(struct(*candidates.columns), sort_key).alias("best"))
        .select(
            "gap_limit",
            "best.*",
            expr("best.test_sure_gap <= gap_limit AS held_on_test"),
        )
    )
    by_group = sweep.join(broadcast(selected), [RUN, "threshold"]).groupBy(
        *selected.columns, GROUP
    )
    report = by_group.agg(
        *[metric for split in SPLIT_NAMES for metric in _group_metrics(split)]
    )
    return TradeOff(report, models)


def with_validation_split(split_df: DataFrame) -> DataFrame:
    """Hold out validation rows from the training set, so `split` is 'fit', 'validation' or 'test'."""
    train_df = split_df.filter(IS_TRAIN).drop(SPLIT)
    resplit_df = stratified_split(train_df, VALIDATION_FRACTION, SEED + 1)
    relabelled_df = resplit_df.withColumn(
        SPLIT, expr(f"if({IS_TEST}, 'validation', 'fit')")
    )
    return relabelled_df.unionByName(split_df.filter(IS_TEST))


def extreme_z_score(n_groups: int) -> float:
    """Approximate the largest z-score expected by chance among `n_groups` rates."""
    return math.sqrt(2 * math.log(max(n_groups, 1)))


def _negative_means_covariance(cells: DataFrame) -> np.ndarray:
    """Return the covariance of per-group negative-class means, weighted by sqrt(negatives)."""
    means = [
        expr(f"sum(negatives * {name}) / sum(negatives) AS {name}") for name in FEATURES
    ]
    weight = expr("sqrt(sum(negatives)) AS weight")
    group_means = materialize(
        cells.filter("negatives > 0").groupBy(GROUP).agg(weight, *means)
    )
    overall_means = group_means.selectExpr(
        *[f"sum(weight * {name}) / sum(weight)" for name in FEATURES]
    ).first()
    deviations = ", ".join(
        f"{name} - {sql_double(mean or 0)}"
        for name, mean in zip(FEATURES, overall_means)
    )
    covariance_df = (
        group_means.selectExpr("weight", f"array({deviations}) AS distances")
        .selectExpr("*", "posexplode(distances) AS (i, x)")
        .selectExpr("*", "posexplode(distances) AS (j, y)")
        .groupBy("i", "j")
        .agg(expr("sum(weight * x * y) / sum(weight)"))
    )
    covariance_matrix = np.zeros((len(FEATURES), len(FEATURES)))
    for i, j, covariance in covariance_df.collect():
        covariance_matrix[i, j] = covariance
    return covariance_matrix


def _candidate_metrics(split: str, z: float) -> list[Column]:
    """Build one split's FPR gap and balanced accuracy aggregates over a candidate's groups."""
    split_filter = f"FILTER (WHERE {SPLIT} = '{split}')"
    fpr_filter = f"FILTER (WHERE {SPLIT} = '{split}' AND negatives > 0)"
    z, z_squared = sql_double(z), sql_double(z * z)
    error_term = f"{z} * sqrt(fp * (1 - fpr) + {z_squared} / 4)"
    lower, upper = (
        f"(fp + {z_squared} / 2 {sign} {error_term}) / (negatives + {z_squared})"
        for sign in "-+"
    )
    fpr = f"try_divide(sum(fp) {split_filter}, sum(negatives) {split_filter})"
    fnr = f"try_divide(sum(fn) {split_filter}, sum(positives) {split_filter})"
    return [
        expr(
            f"coalesce(max(fpr) {fpr_filter} - min(fpr) {fpr_filter}, 0) AS {split}_fpr_gap"
        ),
        expr(
            f"greatest(max({lower}) {fpr_filter} - min({upper}) {fpr_filter}, 0) AS {split}_sure_gap"
        ),
        expr(f"1 - ({fpr} + {fnr}) / 2 AS {split}_balanced_accuracy"),
    ]


def _group_metrics(split: str) -> list[Column]:
    split_filter = f"FILTER (WHERE {SPLIT} = '{split}')"
    return [
        expr(f"coalesce(sum(negatives + positives) {split_filter}, 0) AS {split}_n"),
        expr(f"coalesce(sum(negatives) {split_filter}, 0) AS {split}_negatives"),
        expr(
            f"try_divide(sum(fp) {split_filter}, sum(negatives) {split_filter}) AS {split}_fpr"
        ),
    ]
