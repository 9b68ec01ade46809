"""Logistic regression with an intercept offset (effect) for every group except a reference group.

Effects are stored in a DataFrame, so any number of groups is supported. Each effect applies only to
its own group's rows, so each task eliminates its groups' effects from the Newton system. Only the
reduced system, with one equation per shared parameter, is collected and solved on the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    expr,
    when,
    zip_with,
)

from plumbline.functions.columns import typed_literal
from plumbline.kernels.newton import (
    MAX_STEPS,
    STEP_TOLERANCE,
    unpack_derivatives,
    design_matrix,
    eliminate_effects,
    log_loss_sums,
)
from plumbline.kernels.samples import as_matrix, own_cells
from plumbline.models.logistic import DEFAULT_C
from plumbline.models.preparation import Scaler, summarize_cells
from plumbline.operators.joins import lookup_join
from plumbline.schema import CLASS_COUNT_COLUMNS, FEATURES
from plumbline.sources.workspace import materialize, scratch_area


def fit_group_effects(
    cells: DataFrame,
    group_col: str,
    reference: object,
    unscaled: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    c: float = DEFAULT_C,
) -> DataFrame | None:
    """Fit each group's `effect`, its log-odds relative to the reference group.

    The model is unweighted and also uses the standardised `features` and the `unscaled` columns.
    `cells` must be materialised counts from `to_cells`, with no null group. Returns None unless
    both labels are present.
    """
    summary = summarize_cells(cells, features)
    if not summary.has_both_labels:
        return None
    scaler = summary.scaler.with_unscaled(unscaled)
    n_params = len(scaler.features) + 1
    penalty = np.diag([1 / c] * (n_params - 1) + [0])
    best_params = np.zeros(n_params)
    step = np.zeros(n_params)
    step_size = 1.0
    best_loss = np.inf
    effect_steps = (
        cells.select(group_col)
        .distinct()
        .selectExpr(group_col, "0D AS effect", "0D AS step")
    )

    with scratch_area(cells.sparkSession) as area:
        for _ in range(MAX_STEPS):
            params, effects = best_params - step_size * step, _apply_effect_steps(
                effect_steps, group_col, step_size
            )
            joined_df = lookup_join(cells, effects, [group_col], area=area)
            group_sums = materialize(
                _sums_by_group(joined_df, group_col, reference, scaler, params), area
            )
            reduced = _reduced_sums(group_sums, n_params, c)
            if (loss := reduced[0] + params @ penalty @ params / 2) > best_loss * (
                1 + 1e-12
            ):
                step_size /= 2
                continue
            gradient, hessian = unpack_derivatives(reduced, n_params)
            step = np.linalg.solve(hessian + penalty, gradient + penalty @ params)
            best_params, step_size, best_loss, effect_steps = (
                params,
                1.0,
                loss,
                _with_newton_steps(group_sums, step, c),
            )
            unconverged = effect_steps.filter(F.abs("step") >= STEP_TOLERANCE)
            if np.abs(step).max() < STEP_TOLERANCE and unconverged.isEmpty():
                return materialize(
                    _apply_effect_steps(effect_steps, group_col, step_size)
                )
    raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps")


def _apply_effect_steps(
    effect_steps: DataFrame, group_col: str, step_size: float
) -> DataFrame:
    return effect_steps.select(
        group_col, (col("effect") - step_size * col("step")).alias("effect")
    )


def _sums_by_group(
    cells: DataFrame,
    group_col: str,
    reference: object,
    scaler: Scaler,
    params: np.ndarray,
) -> DataFrame:
    """Return each group's `log_loss_sums`, `effect` and `is_free` (false for the reference)."""
    columns = ["effect", *CLASS_COUNT_COLUMNS, *scaler.features]
    means = scaler.means
    scales = scaler.scales

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, effects, sums = [], [], []
            for key, group_cells in own_cells(
                batch[group_col], as_matrix(batch, columns)
            ):
                group_params = np.append(params[:-1], params[-1] + group_cells[0, 0])
                design = design_matrix(group_cells[:, 3:], means, scales)
                keys.append(key)
                effects.append(group_cells[0, 0])
                sums.append(
                    log_loss_sums(
                        design, group_cells[:, 1], group_cells[:, 2], group_params
                    )
                )
            keys = pa.array(keys, batch[group_col].type)
            yield pa.record_batch({group_col: keys, "effect": effects, "sums": sums})

    schema = (
        f"{cells.select(group_col).schema.toDDL()}, effect double, sums array<double>"
    )
    add_arrays = "(a, b) -> zip_with(a, b, (x, y) -> x + y)"
    total = expr(
        f"reduce(slice(parts, 2, size(parts)), parts[0], {add_arrays}) AS sums"
    )
    return (
        cells.select(group_col, *columns)
        .sortWithinPartitions(group_col)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy(group_col, "effect")
        .agg(collect_list("sums").alias("parts"))
        .select(
            group_col, "effect", (col(group_col) != reference).alias("is_free"), total
        )
    )


def _reduced_sums(group_sums: DataFrame, n_params: int, c: float) -> np.ndarray:
    def eliminate_batch_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            is_free = batch["is_free"].to_numpy(zero_copy_only=False)
            reduced = eliminate_effects(
                matrix, batch["effect"].to_numpy(), is_free, n_params, c
            )
            yield pa.record_batch({"place": np.arange(len(reduced)), "term": reduced})

    terms = group_sums.mapInArrow(eliminate_batch_effects, "place long, term double")
    return np.array(
        [total for _, total in sorted(terms.groupBy("place").sum("term").collect())]
    )


def _with_newton_steps(
    group_sums: DataFrame, shared_step: np.ndarray, c: float
) -> DataFrame:
    """Add each effect's Newton `step`, using the intercept's derivatives within its group."""
    n_params = len(shared_step)
    hessian_row = F.slice("sums", -n_params, n_params)
    products = zip_with(
        hessian_row,
        typed_literal(shared_step.tolist(), "array<double>"),
        lambda a, b: a * b,
    )
    gradient = col("sums")[n_params] + col("effect") / c
    adjusted_gradient = aggregate(
        products, gradient, lambda acc, product: acc - product
    )
    step = adjusted_gradient / (element_at("sums", -1) + 1 / c)
    return group_sums.withColumn("step", when(col("is_free"), step).otherwise(0.0))
