"""Studies that refit the logistic model with different rows, features, weights or targets.

Each study aggregates its input to cells once, then fits and scores all of its models as a batch.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    exp,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    map_from_arrays,
)

from plumbline.functions.columns import typed_literal
from plumbline.models.group_effects import fit_group_effects
from plumbline.models.linear import MARGIN, score_by_sample
from plumbline.models.logistic import (
    Variant,
    fit_expanding_window,
    fit_per_group,
    fit_variants,
)
from plumbline.operators.fairness import score_profile
from plumbline.operators.features import to_cells
from plumbline.operators.joins import lookup_join
from plumbline.operators.metrics import roc_auc
from plumbline.operators.splitting import IS_TEST, IS_TRAIN, SPLIT, stratified_folds
from plumbline.schema import FEATURES, GROUP, LABEL
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import materialize

# Features grouped by the information they encode, including derived features.
FEATURE_FAMILIES = {
    "age": ("age", "prior_crime_density"),
    "priors": ("priors_count14", "prior_crime_density", "high_prior_count"),
    "juvenile": ("juv_fel_count", "juv_misd_count", "is_juvenile_offender"),
    "charge": ("charge_severity_score",),
    "sex": ("sex_binary",),
}

# SQL expressions for the row count of one cell and of all cells in a group.
_CELL_SIZE_SQL = "(positives + negatives)"
_ROW_COUNT_SQL = f"sum({_CELL_SIZE_SQL})"


def cross_validate(
    train_df: DataFrame, c_exponents: Sequence[int] = (-4, -2, 0, 2), num_folds: int = 5
) -> DataFrame:
    """Compute AUC and log loss on each stratified fold for each C = 10^exponent.

    `chosen` marks the exponent with the highest mean AUC. Ties go to the smallest exponent.
    """
    cells = materialize(to_cells(stratified_folds(train_df, num_folds), ["fold"]))
    other_folds = expr(f"explode(array_remove(sequence(0, {num_folds - 1}), fold))")
    variants = {str(exponent): Variant(c=10.0**exponent) for exponent in c_exponents}
    models = fit_variants(
        cells.withColumn("held_out", other_folds), "held_out", variants
    )

    keys = ["c_exponent", "fold"]
    scored_df = score_by_sample(cells, models, "fold", "c_exponent")
    scored_df = scored_df.withColumn("c_exponent", expr("int(c_exponent)"))
    softplus = f"(greatest({MARGIN}, 0) + log1p(exp(-abs({MARGIN}))))"
    loss_df = scored_df.groupBy(*keys).agg(
        expr(
            f"sum({_CELL_SIZE_SQL} * {softplus} - positives * {MARGIN}) / sum({_CELL_SIZE_SQL}) AS log_loss"
        )
    )
    metrics_df = (
        roc_auc(scored_df, keys).filter(isnotnull("roc_auc")).join(loss_df, keys)
    )

    fold_sizes = dict(cells.groupBy("fold").agg(expr(_ROW_COUNT_SQL)).collect())
    grid = [
        (c, fold, fold_sizes.get(fold, 0))
        for c in c_exponents
        for fold in range(num_folds)
    ]
    ranking_window = Window.orderBy(desc_nulls_last("mean_auc"), "c_exponent")
    all_folds_window = (
        Window.partitionBy("c_exponent")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        create_local_df(cells.sparkSession, grid, "c_exponent int, fold int, n bigint")
        .join(metrics_df, keys, "left")
        .withColumn("mean_auc", avg("roc_auc").over(all_folds_window))
        .withColumn(
            "chosen", col("c_exponent") == first("c_exponent").over(ranking_window)
        )
        .select(*keys, "n", "roc_auc", "log_loss", "chosen")
    )


def backtest_by_quarter(df: DataFrame, date_col: str) -> DataFrame:
    """Score each calendar quarter of `date_col` with a model fitted on all earlier rows."""
    dated_df = df.filter(isnotnull(date_col))
    indexed_df = dated_df.withColumn(
        "quarter", expr(f"year({date_col}) * 4 + quarter({date_col}) - 1")
    )
    cells = materialize(to_cells(indexed_df, ["quarter"]))
    scored_df = score_by_sample(
        cells, fit_expanding_window(cells, "quarter"), "quarter", "variant"
    )
    preceding_window = Window.orderBy("quarter").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_sizes_df = (
        cells.groupBy("quarter")
        .agg(expr(f"{_ROW_COUNT_SQL} AS n"))
        .select("quarter", F.sum("n").over(preceding_window).alias("train_rows"))
    )
    return (
        score_profile(scored_df, ["quarter"])
        .join(roc_auc(scored_df, ["quarter"]).select("quarter", "roc_auc"), "quarter")
        .join(train_sizes_df, "quarter")
        .selectExpr(
            "make_date(floor(quarter / 4), pmod(quarter, 4) * 3 + 1, 1) AS quarter_start",
            "train_rows",
            "n AS test_rows",
            "positives",
            "mean_probability",
            "roc_auc",
        )
    )


def ablate_features(
    split_df: DataFrame, families: Mapping[str, Sequence[str]] = FEATURE_FAMILIES
) -> DataFrame:
    """Compute hold-out AUC and per-group FPR with all features ('none') and without each family."""
    cells = materialize(to_cells(split_df, [SPLIT, GROUP]))
    variants = {"none": Variant()}
    variants.update(
        {name: Variant(without=tuple(family)) for name, family in families.items()}
    )
    models = fit_variants(cells.filter(IS_TRAIN), SPLIT, variants)

    scored_df = score_by_sample(
        cells, {"test": models.get("train", {})}, SPLIT, "dropped"
    )
    return (
        score_profile(scored_df, ["dropped", GROUP])
        .filter("negatives > 0")
        .join(roc_auc(scored_df, ["dropped"]).select("dropped", "roc_auc"), "dropped")
        .selectExpr(
            "dropped",
            GROUP,
            "negatives",
            "negatives_mean AS mean_probability",
            "fpr",
            "roc_auc",
        )
    )


def odds_ratios_by_site(
    df: DataFrame, site_col: str, min_per_label: int = 10
) -> DataFrame:
    """Fit a model per site with enough rows of both classes and return each term's odds ratio."""
    models_df = fit_per_group(
        materialize(to_cells(df, [site_col])), site_col, min_per_label
    )
    coefs_by_term = map_from_arrays(lit([*FEATURES, "intercept"]), "parameters")
    return models_df.select(
        "*", explode(coefs_by_term).alias("term", "coef")
    ).selectExpr(site_col, "term", "n", "positives", "exp(coef) AS odds_ratio")


def compute_group_proxy_auc(
    split_df: DataFrame, min_share: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Compute the hold-out AUC for predicting membership of each large group from the features.

    A group is large if it has at least `min_share` of the training rows, which bounds their number.
    """
    cells = materialize(to_cells(split_df, [SPLIT, GROUP]))
    sizes_df = (
        cells.filter(IS_TRAIN)
        .groupBy(GROUP)
        .agg(expr(f"{_ROW_COUNT_SQL} AS train_members"))
    )
    total = sizes_df.agg(F.sum("train_members")).first()[0] or 0
    numerator, denominator = Fraction(str(min_share)).as_integer_ratio()
    is_large = f"train_members * {denominator} >= {total * numerator} AND train_members < {total}"
    large_groups = dict(sizes_df.filter(isnotnull(GROUP)).filter(is_large).collect())

    member_count = f"if({GROUP} <=> target, {_CELL_SIZE_SQL}, 0)"
    membership_df = cells.withColumn(
        "target", explode(typed_literal(list(large_groups), "array<string>"))
    )
    membership_df = membership_df.withColumns(
        {
            "positives": expr(member_count),
            "negatives": expr(f"{_CELL_SIZE_SQL} - {member_count}"),
        }
    )
    models = fit_variants(membership_df.filter(IS_TRAIN), "target")
    scored_df = score_by_sample(
        membership_df.filter(IS_TEST), models, "target", "variant"
    )
    return roc_auc(scored_df, ["target"]).select(
        col("target").alias(GROUP),
        typed_literal(large_groups, "map<string, bigint>")[col("target")].alias(
            "train_members"
        ),
        col("positives").alias("test_members"),
        "roc_auc",
    )


def compare_weightings(split_df: DataFrame) -> DataFrame:
    """Compare hold-out error rates by group under two class weighting schemes.

    Classes are balanced either globally ('class') or within each group ('group').
    """
    cells = materialize(to_cells(split_df, [SPLIT, GROUP]))
    # Classes are balanced within each `pool`: all rows for 'class', the row's group for 'group'.
    stack_expr = f"stack(2, 'class', NULL, 'group', {GROUP}) AS (weighting, pool)"
    stacked_df = cells.selectExpr("*", stack_expr)
    train_df = stacked_df.filter(IS_TRAIN)
    pool_keys = ["weighting", "pool"]
    weights_df = train_df.groupBy(*pool_keys).agg(
        expr(
            f"coalesce(try_divide({_ROW_COUNT_SQL}, 2 * sum(positives)), 0) AS positive_weight"
        ),
        expr(
            f"coalesce(try_divide({_ROW_COUNT_SQL}, 2 * sum(negatives)), 0) AS negative_weight"
        ),
    )
    weighted_df = lookup_join(train_df, weights_df, pool_keys).selectExpr(
        "*",
        "positives * positive_weight AS positive_mass",
        "negatives * negative_weight AS negative_mass",
    )
    models = fit_variants(weighted_df, "weighting")
    scored_df = score_by_sample(
        stacked_df.filter(IS_TEST), models, "weighting", "variant"
    )
    return score_profile(scored_df, ["weighting", GROUP]).select(
        "weighting", GROUP, "n", "positives", "mean_probability", "fpr", "fnr"
    )


def fit_adjusted_odds_ratios(
    df: DataFrame, target_col: str, group_col: str = GROUP
) -> DataFrame:
    """Estimate each non-null group's adjusted odds ratio for the 0/1 column `target_col`.

    The largest group is the reference. The model controls for the features and the label, and has
    one parameter per group.
    """
    cells = materialize(
        to_cells(df.filter(isnotnull(group_col)), [group_col, LABEL], label=target_col)
    )
    sizes_df = cells.groupBy(group_col).agg(
        expr(f"{_ROW_COUNT_SQL} AS n"), F.sum("positives").alias("flagged")
    )
    largest_group = sizes_df.orderBy(desc("n"), group_col).first()
    reference_group = largest_group[group_col] if largest_group else None
    report_df = sizes_df.withColumn("is_reference", col(group_col) == reference_group)
    effects_df = fit_group_effects(cells, group_col, reference_group, unscaled=[LABEL])
    if effects_df is None:
        return report_df.withColumn("odds_ratio", lit(None).cast("double"))
    return report_df.join(effects_df, group_col).select(
        *report_df.columns, exp("effect").alias("odds_ratio")
    )
