"""Fairness metrics: error rates by group and analysis of the disparities between them.

Every audit first aggregates to per-group counts. Spark does this map-side before the shuffle, so
uneven group sizes do not cause skew. Rates are always reported with their underlying counts,
because some groups have very small samples.
"""

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    lit,
    pandas_udf,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    xxhash64,
)

from plumbline.functions.columns import as_column, concat_matching_names
from plumbline.functions.decisions import predicted_class
from plumbline.functions.numbers import safe_divide, rounded_rate
from plumbline.kernels.resampling import bootstrap_rate_interval
from plumbline.operators.joins import lookup_join
from plumbline.operators.metrics import (
    class_sums,
    confusion_counts,
    ranked_scores,
    with_class_counts,
)
from plumbline.operators.ordering import rank_report
from plumbline.schema import GROUP, LABEL, PROBABILITY, SEED
from plumbline.sources.workspace import materialize

CONFUSION_COLUMNS = ("n", "tn", "fp", "fn", "tp")


def with_error_rates(confusion_df: DataFrame) -> DataFrame:
    """Add `fpr` and `fnr` to confusion counts, rounded to 3 decimals, or 0 if a class is absent."""
    return confusion_df.withColumns(
        {
            "fpr": rounded_rate("fp", expr("fp + tn")),
            "fnr": rounded_rate("fn", expr("fn + tp")),
        }
    )


def group_error_rates(
    df: DataFrame,
    keys: Sequence[str] = (),
    flag: Column | None = None,
    label: str = LABEL,
    group: str = GROUP,
) -> DataFrame:
    """Rank groups (including null) by FPR within `keys`, with confusion counts and error rates."""
    report_df = with_error_rates(confusion_counts(df, [*keys, group], flag, label))
    return rank_report(report_df, "fpr", group, keys)


def rank_groups_by_fpr(
    df: DataFrame,
    flag: Column,
    label: str = LABEL,
    group: str = GROUP,
    weight: str = "1",
) -> DataFrame:
    """Rank non-null groups by unrounded FPR. Groups with no negatives are kept with an FPR of 0."""
    counts_df = confusion_counts(
        df.where(isnotnull(group)), [group], flag, label, weight
    )
    report_df = counts_df.selectExpr(group, "fp + tn AS negatives", "fp").withColumn(
        "fpr", rounded_rate("fp", "negatives")
    )
    return rank_report(report_df, safe_divide("fp", "negatives"), group)


def intersectional_error_rates(
    df: DataFrame, attributes: Sequence[str], flag: Column, label: str = LABEL
) -> DataFrame:
    """Compute error rates for every combination of `attributes`, including all subtotals.

    The cube is built from pre-aggregated counts to avoid expanding the input rows.
    """
    grouping_set = concat_matching_names(
        {name: grouping(name) == 0 for name in attributes}
    )
    cube_df = (
        confusion_counts(df, attributes, flag, label)
        .cube(*attributes)
        .agg(
            grouping_set.alias("subset"),
            *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS],
        )
        .selectExpr(
            "if(subset = '', 'all', subset) AS grouped_by",
            *attributes,
            *CONFUSION_COLUMNS,
        )
    )
    return with_error_rates(cube_df)


def disparity_ratios(
    df: DataFrame, keys: Sequence[str], group: str = GROUP
) -> DataFrame:
    """Compute pairwise rate ratios between non-null groups within `keys`.

    The self-join runs on one aggregated row per group, never on the input rows.
    """
    rates = {
        "base_rate": "try_divide(tp + fn, n)",
        "flag_rate": "try_divide(tp + fp, n)",
        "fpr": "try_divide(fp, fp + tn)",
        "fnr": "try_divide(fn, fn + tp)",
        "precision": "try_divide(tp, tp + fp)",
    }
    counts_df = confusion_counts(df.where(isnotnull(group)), [*keys, group])
    rates_df = materialize(
        counts_df.selectExpr(
            *keys, group, "n", *[f"{sql} AS {name}" for name, sql in rates.items()]
        )
    )
    other_df = rates_df.withColumnsRenamed(
        {name: f"other_{name}" for name in (group, "n", *rates)}
    )
    ratios = [
        try_divide(name, f"other_{name}").alias(f"{name}_ratio") for name in rates
    ]
    repartitioned_df = rates_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *keys, group
    )
    return (
        lookup_join(repartitioned_df, other_df, keys)
        .where(f"{group} <> other_{group}")
        .select(*keys, group, f"other_{group}", "n", "other_n", *ratios)
    )


def implied_fpr(df: DataFrame, keys: Sequence[str], group: str = GROUP) -> DataFrame:
    """Return each group's FPR and the FPR implied by the overall precision and FNR within `keys`.

    FPR = base rate odds * (1 - precision) / precision * (1 - FNR), so groups with different base
    rates cannot match on all three metrics (Chouldechova, 2017). Undefined rates are null.
    """
    tp, fp, fn = (
        F.sum(name).over(Window.partitionBy(*keys)) for name in ("tp", "fp", "fn")
    )
    implied = (
        expr("try_divide(tp + fn, fp + tn)")
        * try_divide(fp, tp)
        * safe_divide(tp, tp + fn)
    )
    return confusion_counts(df, [*keys, group]).select(
        *keys,
        group,
        "n",
        expr("(tp + fn) / n AS base_rate"),
        expr("try_divide(fp, fp + tn) AS fpr"),
        implied.alias("forced_fpr"),
    )


def compare_with_baseline(
    df: DataFrame, keys: Sequence[str], baseline_flag: Column, group: str = GROUP
) -> DataFrame:
    """Compare model and baseline error rates on the same rows, and count their disagreements."""
    error_rates = [
        rounded_rate(
            expr(f"count_if({LABEL} = {true_label} AND {scorer} <> {true_label})"),
            expr(f"count_if({LABEL} = {true_label})"),
        ).alias(f"{scorer}_{metric}")
        for scorer in ("model", "baseline")
        for metric, true_label in (("fpr", 0), ("fnr", 1))
    ]
    return (
        df.withColumns({"model": predicted_class(), "baseline": baseline_flag})
        .groupBy(*keys, group)
        .agg(
            count("*").alias("n"),
            *error_rates,
            expr("count_if(model > baseline) AS only_model"),
            expr("count_if(baseline > model) AS only_baseline"),
        )
    )


def threshold_sweep(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute FPR and FNR within `keys` at each threshold from 0% to 100%, flagging higher scores.

    Each row is counted once, at the lowest threshold where it is predicted negative. The sweep is
    a cumulative sum over those 101 buckets.
    """
    # Multiplying by 100 can round across a whole percent, so compare the score to the nearest one.
    nearest_pct = f"int(rint({PROBABILITY} * 100))"
    bucket = expr(
        f"{nearest_pct} + int({PROBABILITY} > {nearest_pct} / 100) AS cleared_at"
    )
    thresholds_df = (
        with_class_counts(df)
        .groupBy(*keys, bucket)
        .agg(*class_sums())
        .groupBy(*keys)
        .agg(
            *class_sums(),
            expr(
                "map_from_entries(collect_list((cleared_at, (positives, negatives)))) AS cleared"
            ),
        )
        .withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
        .withColumn("cleared", try_element_at("cleared", "threshold_pct"))
    )

    def count_unflagged(class_name: str) -> Column:
        cumulative_window = Window.partitionBy(*keys).orderBy("threshold_pct")
        return F.sum(coalesce(f"cleared.{class_name}", lit(0))).over(cumulative_window)

    errors_df = thresholds_df.select(
        *keys,
        "negatives",
        "positives",
        "threshold_pct",
        (col("negatives") - count_unflagged("negatives")).alias("fp"),
        count_unflagged("positives").alias("fn"),
    )
    return _with_unrounded_rates(errors_df)


def equal_fpr_thresholds(
    df: DataFrame, keys: Sequence[str], max_fpr: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find the lowest threshold with FPR <= `max_fpr` among negative-class scores within `keys`."""
    numerator, denominator = Fraction(str(max_fpr)).as_integer_ratio()
    errors_df = (
        ranked_scores(df, keys)
        .withColumn("fp", expr("negatives_total - negatives_upto"))
        .where(f"negatives > 0 AND fp * {denominator} <= negatives_total * {numerator}")
        .groupBy(*keys)
        .agg(
            F.max("negatives_total").alias("negatives"),
            F.max("positives_total").alias("positives"),
            F.min("score").alias("threshold"),
            F.max("fp").alias("fp"),
            F.min("positives_upto").alias("fn"),
        )
    )
    return _with_unrounded_rates(errors_df)


def bootstrap_fpr_intervals(
    df: DataFrame,
    keys: Sequence[str],
    num_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for the FPR within `keys`.

    The false positives in a resample of n negatives follow Binomial(n, FPR), so resamples are drawn
    from the counts instead of the rows. Each group has its own seed, derived from its keys.
    """

    @pandas_udf("fpr_low double, fpr_high double")
    def compute_interval(
        fp: pd.Series, negatives: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        bounds = [
            bootstrap_rate_interval(
                successes, trials, num_resamples, confidence, group_seed
            )
            for successes, trials, group_seed in zip(fp, negatives, seeds, strict=True)
        ]
        return pd.DataFrame(bounds, columns=["fpr_low", "fpr_high"])

    group_seed = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    return (
        _count_false_positives(df, keys, predicted_class(), LABEL)
        .withColumn("ends", compute_interval("fp", "negatives", group_seed))
        .selectExpr(*keys, "negatives", "fp", "fp / negatives AS fpr", "ends.*")
    )


def standardized_fpr(
    df: DataFrame,
    strata: Sequence[str],
    flag: Column,
    label: str = LABEL,
    group: str = GROUP,
) -> DataFrame:
    """Return each group's observed and expected FPR, using indirect standardization by `strata`."""
    stratum_window = Window.partitionBy(*strata)
    stratum_fpr = F.sum("fp").over(stratum_window) / F.sum("negatives").over(
        stratum_window
    )
    return (
        _count_false_positives(df, [*strata, group], flag, label)
        .withColumn("expected_fp", col("negatives") * stratum_fpr)
        .groupBy(group)
        .agg(
            F.sum("negatives").alias("negatives"),
            expr("sum(fp) / sum(negatives) AS fpr"),
            expr("sum(expected_fp) / sum(negatives) AS expected_fpr"),
        )
        .withColumn("fpr_ratio", try_divide("fpr", "expected_fpr"))
    )


def fpr_z_test_vs_rest(
    df: DataFrame, site: str, flag: Column, label: str = LABEL, group: str = GROUP
) -> DataFrame:
    """Run a two-proportion z-test of each group's FPR against the rest of its site."""
    site_window = Window.partitionBy(site)
    variance_sql = (
        "site_fpr * (1 - site_fpr) * (1 / negatives + try_divide(1, rest_negatives))"
    )
    return (
        _count_false_positives(df, [site, group], flag, label)
        .select(
            "*",
            (F.sum("negatives").over(site_window) - col("negatives")).alias(
                "rest_negatives"
            ),
            (F.sum("fp").over(site_window) - col("fp")).alias("rest_fp"),
        )
        .selectExpr(
            site,
            group,
            "negatives",
            "fp / negatives AS fpr",
            "rest_negatives",
            "try_divide(rest_fp, rest_negatives) AS rest_fpr",
            "(fp + rest_fp) / (negatives + rest_negatives) AS site_fpr",
        )
        .withColumn("z", expr(f"try_divide(fpr - rest_fpr, sqrt({variance_sql}))"))
        .drop("site_fpr")
    )


def score_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows or cells by `keys`: class sizes, mean probabilities, unrounded error rates."""
    errors_df = (
        with_class_counts(df)
        .withColumns({"n": expr("positives + negatives"), "flagged": predicted_class()})
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            *class_sums(),
            expr(f"sum(n * {PROBABILITY}) / sum(n) AS mean_probability"),
            expr(
                f"try_divide(sum(negatives * {PROBABILITY}), sum(negatives)) AS negatives_mean"
            ),
            expr("sum(negatives * flagged) AS fp"),
            expr("sum(positives * (1 - flagged)) AS fn"),
        )
    )
    return _with_unrounded_rates(errors_df)


def _count_false_positives(
    df: DataFrame, keys: Sequence[str], flag: Column, label: str
) -> DataFrame:
    negatives_df = df.where(as_column(label) == 0)
    return negatives_df.groupBy(*keys).agg(
        count("*").alias("negatives"), F.sum(flag).alias("fp")
    )


def _with_unrounded_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"fpr": safe_divide("fp", "negatives"), "fnr": safe_divide("fn", "positives")}
    )
