"""Distributed logistic regression that can fit many models in the same passes over the data.

The objective is sum(weight * log_loss) + sum(coef^2) / (2c), minimised with Newton's method. In
each pass, every task sums gradients and Hessians over its partition and Spark aggregates the
results. Only the Newton step, a system of about ten equations, is solved on the driver. This
converges in about six passes. MLlib's L-BFGS needs 20 to 70 per model, fits models sequentially,
and may stop before reaching the optimum when a feature has outliers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, posexplode

from plumbline.kernels.moments import Moments
from plumbline.kernels.newton import (
    NewtonSolver,
    design_matrix,
    fit_balanced,
    log_loss_sums,
)
from plumbline.kernels.samples import Parts, as_matrix, earlier_cells, own_cells
from plumbline.models.linear import LinearModel
from plumbline.models.preparation import Scaler, TrainingSummary, sample_moments
from plumbline.schema import CLASS_COUNT_COLUMNS, FEATURES
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import materialize

DEFAULT_C = 1.0
MASSES = ("positive_mass", "negative_mass")

# Groups with more cells than this use a distributed fit instead of a single task.
MAX_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class Variant:
    """Hyperparameters for one fit on a sample.

    `c` is the inverse regularisation strength and `without` lists features to exclude.
    `extra_penalty` is a matrix M that adds 0.5 * w^T M w to the loss, where w holds the
    coefficients of the unscaled features.
    """

    c: float = DEFAULT_C
    without: tuple[str, ...] = ()
    extra_penalty: np.ndarray | float = 0.0

    def start_search(self, scaler: Scaler) -> NewtonSolver:
        """Create a Newton solver for this variant on features scaled by `scaler`."""
        penalty = np.eye(len(scaler.features)) / self.c
        penalty += self.extra_penalty / np.outer(scaler.scales, scaler.scales)
        return NewtonSolver(
            penalty, np.array([f not in self.without for f in scaler.features])
        )


DEFAULT_VARIANTS = {"plain": Variant()}


class _Trial(NamedTuple):
    """Candidate parameters to evaluate on one sample, with its scaler and class weights."""

    sample: object
    scaler: Scaler
    class_weights: tuple[float, float]
    point: np.ndarray


def fit_logistic(
    cells: DataFrame, features: Sequence[str] = FEATURES, c: float = DEFAULT_C
) -> LinearModel | None:
    """Fit a class-balanced model on standardised features, or return None if a class is missing.

    `cells` must be materialised counts from `to_cells`.
    """
    cells = cells.withColumn("_all", lit(0))
    moments = sample_moments(cells, "_all", features)
    models = _fit(cells, "_all", moments, {"only": Variant(c)}, features)
    return models[0]["only"] if models else None


def fit_variants(
    cells: DataFrame,
    sample_col: str,
    variants: Mapping[str, Variant] = DEFAULT_VARIANTS,
    features: Sequence[str] = FEATURES,
) -> dict[object, dict[str, LinearModel]]:
    """Fit each variant on each sample with both classes; return models by sample and variant.

    `cells` holds counts in the `to_cells` format and a non-null sample key in `sample_col`. Samples
    can be any size, but the key must have low cardinality. Each sample gets its own scaler, and
    balanced class weights unless `positive_mass` and `negative_mass` supply the weights.
    """
    aggs = [
        F.sum(name).alias(name)
        for name in (*CLASS_COUNT_COLUMNS, *MASSES)
        if name in cells.columns
    ]
    agg_df = materialize(cells.groupBy(sample_col, *features).agg(*aggs))
    return _fit(
        agg_df,
        sample_col,
        sample_moments(agg_df, sample_col, features),
        variants,
        features,
    )


def fit_expanding_window(
    cells: DataFrame, period_col: str, features: Sequence[str] = FEATURES
) -> dict[int, dict[str, LinearModel]]:
    """Like `fit_variants`, but fit each period's model on all preceding periods.

    Each task accumulates its cells period by period, so the materialised cells are not duplicated.
    """
    moments = sample_moments(cells, period_col, features)
    periods = sorted(moments)
    cumulative = accumulate((moments[key] for key in periods), Moments.merged)
    return _fit(
        cells,
        period_col,
        dict(zip(periods[1:], cumulative)),
        DEFAULT_VARIANTS,
        features,
        earlier_cells,
    )


def fit_per_group(
    cells: DataFrame,
    group_col: str,
    min_per_label: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit a class-balanced model per non-null group with at least `min_per_label` rows per class.

    Returns one row per model. `parameters` holds the coefficients of the features, scaled within
    the group, followed by the intercept. The number of groups is unbounded: those with at most
    `MAX_CELLS_PER_TASK` cells are each fitted in a single task, and the few larger ones are
    distributed across the cluster by `fit_variants`.
    """
    key_type = dict(cells.dtypes)[group_col]
    schema = (
        f"{group_col} {key_type}, n bigint, positives bigint, parameters array<double>"
    )
    cells = cells.filter(isnotnull(group_col))
    sizes_df = cells.groupBy(group_col).agg(
        count("*").alias("cells"), *map(F.sum, CLASS_COUNT_COLUMNS)
    )
    large_groups = {
        key: (positives, negatives)
        for key, _, positives, negatives in sizes_df.filter(
            f"cells > {MAX_CELLS_PER_TASK}"
        ).collect()
    }

    def fit_small_group(table: pa.Table) -> pa.Table:
        positives = table["positives"].to_numpy()
        negatives = table["negatives"].to_numpy()
        if min(positives.sum(), negatives.sum()) < min_per_label:
            return pa.table({})
        feature_matrix = as_matrix(table, features)
        return pa.table(
            {
                group_col: table[group_col].slice(0, 1),
                "n": [positives.sum() + negatives.sum()],
                "positives": [positives.sum()],
                "parameters": [
                    fit_balanced(feature_matrix, positives, negatives, DEFAULT_C)
                ],
            }
        )

    small_groups_df = cells.filter(~col(group_col).isin(list(large_groups)))
    models_df = small_groups_df.groupBy(group_col).applyInArrow(fit_small_group, schema)
    eligible_keys = [
        key for key, counts in large_groups.items() if min(counts) >= min_per_label
    ]
    if not eligible_keys:
        return models_df
    models = fit_variants(
        cells.filter(col(group_col).isin(eligible_keys)),
        group_col,
        DEFAULT_VARIANTS,
        features,
    )
    rows = [
        (
            key,
            sum(large_groups[key]),
            large_groups[key][0],
            [*model.coefs, model.intercept],
        )
        for key, models_by_variant in models.items()
        for model in models_by_variant.values()
    ]
    return models_df.unionByName(create_local_df(cells.sparkSession, rows, schema))


def _fit(
    cells: DataFrame,
    sample_col: str,
    moments_by_sample: Mapping[object, Moments],
    variants: Mapping[str, Variant],
    features: Sequence[str],
    select_cells: Callable[..., Parts] = own_cells,
) -> dict[object, dict[str, LinearModel]]:
    has_weights = set(MASSES) <= set(cells.columns)
    summaries = {
        key: TrainingSummary.of(moments, features)
        for key, moments in moments_by_sample.items()
    }
    solvers = {
        (key, name): variant.start_search(summary.scaler)
        for key, summary in summaries.items()
        if summary.has_both_labels
        for name, variant in variants.items()
    }

    def build_trial(key: object, solver: NewtonSolver) -> _Trial:
        weights = (1, 1) if has_weights else summaries[key].balanced_weights
        return _Trial(key, summaries[key].scaler, weights, solver.point)

    while active_solvers := [
        (key, solver) for (key, _), solver in solvers.items() if not solver.done
    ]:
        trials = [build_trial(key, solver) for key, solver in active_solvers]
        totals = _sum_losses(
            cells,
            sample_col,
            MASSES if has_weights else CLASS_COUNT_COLUMNS,
            trials,
            select_cells,
        )
        for (_, solver), sums in zip(active_solvers, totals, strict=True):
            solver.advance(sums)

    models = defaultdict(dict)
    for (key, name), solver in solvers.items():
        models[key][name] = LinearModel.from_fit(summaries[key].scaler, solver.point)
    return dict(models)


def _sum_losses(
    cells: DataFrame,
    sample_col: str,
    class_cols: Sequence[str],
    trials: Sequence[_Trial],
    select_cells: Callable[..., Parts],
) -> np.ndarray:
    """Compute `log_loss_sums` for every trial in a single pass.

    `class_cols` names the count or weight columns of the two classes.
    """
    columns = [*class_cols, *trials[0].scaler.features]
    sample_stats = {
        t.sample: (t.scaler.means, t.scaler.scales, t.class_weights) for t in trials
    }
    params_by_sample = defaultdict(list)
    for trial_idx, trial in enumerate(trials):
        params_by_sample[trial.sample].append((trial_idx, trial.point))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, matrix in select_cells(
                batch[sample_col], as_matrix(batch, columns), sample_stats
            ):
                means, scales, class_weights = sample_stats[key]
                design = design_matrix(matrix[:, 2:], means, scales)
                weights = (matrix[:, :2] * class_weights).T
                for trial_idx, params in params_by_sample[key]:
                    sums[trial_idx] = sums.get(trial_idx, 0) + log_loss_sums(
                        design, *weights, params
                    )
        if sums:
            yield pa.record_batch({"number": list(sums), "sums": list(sums.values())})

    totals = (
        cells.select(sample_col, *columns)
        .mapInArrow(compute_partial_sums, "number bigint, sums array<double>")
        .select("number", posexplode("sums"))
        .groupBy("number", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by([("number", "ascending"), ("pos", "ascending")])
    )
    return totals["total"].to_numpy().reshape(len(trials), -1)
