"""Exact binary classification metrics, computed for many runs at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    lit,
    struct,
)

from plumbline.functions.columns import ColumnOrName, as_column, explode_records
from plumbline.functions.decisions import predicted_class
from plumbline.functions.numbers import safe_divide
from plumbline.operators.joins import lookup_join
from plumbline.operators.ordering import rank_report, running_totals
from plumbline.schema import (
    CLASS_COUNT_COLUMNS,
    DECISION_THRESHOLD,
    ID,
    LABEL,
    PROBABILITY,
    RUN,
)
from plumbline.sources.workspace import materialize

# Concordant positive-negative pairs, with ties counted as half. The count can overflow a bigint.
_CONCORDANT_PAIRS_SQL = "sum(positives * (negatives_below + negatives / 2))"


def usable_predictions(log_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return valid, deduplicated predictions with run, id, `extra_cols`, label and probability."""
    return (
        log_df.filter("y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1")
        .selectExpr(
            RUN, ID, *extra_cols, f"y_true AS {LABEL}", f"y_prob AS {PROBABILITY}"
        )
        .distinct()
    )


def with_class_counts(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Add `positives` and `negatives` as 0/1 indicators, unless both columns already exist."""
    if set(CLASS_COUNT_COLUMNS) <= set(rows.columns):
        return rows
    return rows.selectExpr(
        "*", f"int({label} = 1) AS positives", f"int({label} = 0) AS negatives"
    )


def class_sums() -> list[Column]:
    """Return aggregate expressions that sum `positives` and `negatives`."""
    return [F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS]


def score_counts(
    rows: DataFrame, keys: Sequence[str], score: ColumnOrName = PROBABILITY
) -> DataFrame:
    """Count positives and negatives per group and distinct `score`, and materialise the result."""
    grouped = with_class_counts(rows).groupBy(*keys, as_column(score).alias("score"))
    return materialize(grouped.agg(*class_sums()))


def ranked_scores(
    rows: DataFrame, keys: Sequence[str], score: ColumnOrName = PROBABILITY
) -> DataFrame:
    """Return `score_counts` with the per-class running totals used by all rank statistics."""
    return running_totals(
        score_counts(rows, keys, score), keys, "score", CLASS_COUNT_COLUMNS
    )


def auc() -> Column:
    """Return the ROC AUC as an aggregate over `ranked_scores`; null if either class is absent."""
    return expr(
        f"try_divide({_CONCORDANT_PAIRS_SQL}, double(sum(positives)) * sum(negatives))"
    )


def roc_auc(
    rows: DataFrame, keys: Sequence[str] = (), score: ColumnOrName = PROBABILITY
) -> DataFrame:
    """Compute class counts and the exact ROC AUC, grouped by `keys`."""
    ranked_df = ranked_scores(rows, keys, score)
    return ranked_df.groupBy(*keys).agg(*class_sums(), auc().alias("roc_auc"))


def roc_auc_by_scope(rows: DataFrame, keys: Sequence[str], group_col: str) -> DataFrame:
    """Compute `roc_auc` overall (scope 'all') and per group in a single pass."""
    null_group = lit(None).cast(rows.schema[group_col].dataType)
    scopes = [
        {"scope": "all", group_col: null_group},
        {"scope": group_col, group_col: as_column(group_col)},
    ]
    scoped_df = rows.select(*keys, LABEL, PROBABILITY, explode_records(scopes))
    return roc_auc(scoped_df, [*keys, "scope", group_col])


def headline_metrics(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, ROC AUC and positive-class F1, grouped by `keys`."""
    row_count = expr("positives + negatives")
    prediction = predicted_class("score")
    f1 = safe_divide(
        2 * F.sum(prediction * col("positives")),
        F.sum(prediction * row_count) + F.sum("positives"),
    )
    return (
        ranked_scores(rows, keys)
        .groupBy(*keys)
        .agg(F.sum(row_count).alias("n"), auc().alias("roc_auc"), f1.alias("f1"))
    )


def leaderboard(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return every logged run with its parameters and headline metrics, ranked by AUC."""
    report_df = (
        runs_df.select(RUN, "model_type", "params")
        .join(headline_metrics(predictions_df, [RUN]), RUN, "left")
        .fillna({"n": 0})
    )
    return rank_report(report_df, "roc_auc", RUN)


def confusion_counts(
    rows: DataFrame,
    keys: Sequence[str],
    flag: Column | None = None,
    label: str = LABEL,
    weight: str = "1",
) -> DataFrame:
    """Compute `n`, `tn`, `fp`, `fn` and `tp` by `keys`, for the predicted class or a 0/1 `flag`.

    For pre-aggregated input, `weight` may name a column of row counts.
    """
    outcomes = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    count_exprs = [
        expr(
            f"sum(if({label} = {actual} AND _flag = {predicted}, {weight}, 0)) AS {name}"
        )
        for name, (actual, predicted) in outcomes.items()
    ]
    predictions_df = rows.withColumn(
        "_flag", predicted_class() if flag is None else flag
    )
    return predictions_df.groupBy(*keys).agg(expr(f"sum({weight}) AS n"), *count_exprs)


def binary_f1(
    rows: DataFrame, keys: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the positive-class F1 with its `tp`, `fp` and `fn` counts, grouped by `keys`."""
    counts_df = confusion_counts(rows, keys, predicted_class(threshold=threshold))
    f1 = safe_divide(expr("2 * tp"), expr("2 * tp + fp + fn"))
    return counts_df.select(*keys, "tp", "fp", "fn", f1.alias("f1"))


def classification_report(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus accuracy and averages."""
    metric_cols = ("precision_score", "recall_score", "f1_score")
    per_class_df = (
        confusion_counts(rows, keys)
        .selectExpr(
            *keys,
            """stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn)
                AS (entry, correct, predicted, support)""",
        )
        .filter("predicted + support > 0")
        .withColumns(
            {
                "precision_score": safe_divide("correct", "predicted"),
                "recall_score": safe_divide("correct", "support"),
                "f1_score": safe_divide(
                    expr("2 * correct"), expr("predicted + support")
                ),
            }
        )
    )

    def build_summary(entry: str, metric_exprs: Sequence[str]) -> Column:
        fields_sql = ", ".join(
            f"{sql} AS {name}"
            for sql, name in zip(metric_exprs, metric_cols, strict=True)
        )
        return expr(
            f"struct('{entry}' AS entry, {fields_sql}, sum(support) AS support)"
        )

    summaries = array(
        build_summary(
            "accuracy", ["double(NULL)", "double(NULL)", "sum(correct) / sum(support)"]
        ),
        build_summary("macro avg", [f"avg({name})" for name in metric_cols]),
        build_summary(
            "weighted avg",
            [f"sum({name} * support) / sum(support)" for name in metric_cols],
        ),
    )
    class_entries = collect_list(struct("entry", *metric_cols, "support"))
    entries_df = per_class_df.groupBy(*keys).agg(
        concat(class_entries, summaries).alias("entries")
    )
    return entries_df.select(*keys, inline("entries"))


def operating_points(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a threshold."""
    return _with_threshold_counts(rows, keys).select(
        *keys,
        col("score").alias("threshold"),
        "tp",
        "fp",
        safe_divide("tp", "positives_total").alias("tpr"),
        safe_divide("fp", "negatives_total").alias("fpr"),
        expr("tp / (tp + fp) AS precision_score"),
    )


def precision_recall_summary(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute average precision and the highest F1-optimal threshold for groups with positives."""
    return (
        _with_threshold_counts(rows, keys)
        .filter("positives > 0")
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            expr(
                "sum(tp / (tp + fp) * positives) / sum(positives) AS average_precision"
            ),
            expr("""max(struct(
                    2 * tp / (tp + fp + positives_total) AS best_f1,
                    score AS best_threshold,
                    tp + fp AS flagged)) AS best"""),
        )
        .select(*keys, "positives", "average_precision", "best.*")
    )


def approx_roc_auc(
    rows: DataFrame, keys: Sequence[str], tolerance: float = 0.002, num_bins: int = 4096
) -> DataFrame:
    """Estimate the ROC AUC within `tolerance`, with bounds guaranteed to contain the exact value.

    Probabilities are counted in equal-width bins, which resolves every pair except those in a bin
    with multiple distinct scores. Only groups whose error bound exceeds `tolerance` fall back to
    the exact computation.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("bin_no")
    bounds_df = materialize(
        with_class_counts(rows)
        .groupBy(*keys, floor(col(PROBABILITY) * num_bins).alias("bin_no"))
        .agg(*class_sums(), (F.min(PROBABILITY) < F.max(PROBABILITY)).alias("mixed"))
        .withColumn(
            "negatives_below",
            F.sum("negatives").over(cumulative_window) - col("negatives"),
        )
        .groupBy(*keys)
        .agg(
            *class_sums(),
            auc().alias("roc_auc"),
            expr("sum(if(mixed, positives * (negatives / 2), 0)) AS open_pairs"),
        )
        .filter("positives > 0 AND negatives > 0")
        .selectExpr(
            *keys,
            *CLASS_COUNT_COLUMNS,
            "roc_auc",
            "open_pairs / positives / negatives AS slack",
        )
    )
    exceeds_tolerance = col("slack") > tolerance
    fallback_keys_df = bounds_df.filter(exceeds_tolerance).select(*keys)
    if not fallback_keys_df.isEmpty():
        exact_df = roc_auc(lookup_join(rows, fallback_keys_df, keys), keys).withColumn(
            "slack", lit(0.0)
        )
        bounds_df = bounds_df.filter(~exceeds_tolerance).unionByName(exact_df)
    return bounds_df.selectExpr(
        *keys,
        *CLASS_COUNT_COLUMNS,
        "roc_auc AS approx_auc",
        "greatest(roc_auc - slack, 0) AS auc_low",
        "least(roc_auc + slack, 1) AS auc_high",
    )


def paired_auc_test(
    rows: DataFrame, keys: Sequence[str], baseline_col: str
) -> DataFrame:
    """Compare the model's AUC with that of a low-cardinality baseline score on the same rows.

    Implements the test of DeLong, DeLong and Clarke-Pearson (Biometrics, 1988). A row's placement
    value is the fraction of the opposite class it is ranked correctly against. Placements are
    derived from running totals, which avoids a pairwise join.
    """
    counts_df = score_counts(rows, [*keys, baseline_col])
    baseline_df = ranked_scores(counts_df.drop("score"), keys, baseline_col).select(
        *keys, col("score").alias(baseline_col), *_placements("baseline")
    )
    model_df = running_totals(
        counts_df, keys, "score", CLASS_COUNT_COLUMNS, ties=True
    ).select(*keys, baseline_col, *CLASS_COUNT_COLUMNS, *_placements("model"))

    def compute_diff_variance(count_col: str) -> Column:
        """Return the sample variance of a class's placement differences; exactly 0 if constant."""
        diff = f"if({count_col} > 0, model_{count_col} - baseline_{count_col}, NULL)"
        total = f"sum({count_col} * {diff})"
        sum_squares = f"sum({count_col} * pow({diff}, 2)) - try_divide(pow({total}, 2), sum({count_col}))"
        return expr(
            f"if(min({diff}) = max({diff}), 0, try_divide(greatest({sum_squares}, 0), sum({count_col}) - 1))"
        )

    num_pairs = "(double(positives) * negatives)"
    return (
        lookup_join(model_df, baseline_df, [*keys, baseline_col])
        .groupBy(*keys)
        .agg(
            *class_sums(),
            expr("sum(positives * model_positives) AS model_wins"),
            expr("sum(positives * baseline_positives) AS baseline_wins"),
            *[
                compute_diff_variance(name).alias(f"{name}_variance")
                for name in CLASS_COUNT_COLUMNS
            ],
        )
        .filter("positives >= 2 AND negatives >= 2")
        .selectExpr(
            *keys,
            *CLASS_COUNT_COLUMNS,
            f"model_wins / {num_pairs} AS model_auc",
            f"baseline_wins / {num_pairs} AS baseline_auc",
            f"sqrt(positives * positives_variance + negatives * negatives_variance) / {num_pairs}"
            " AS std_error",
        )
        .withColumn("z", expr("try_divide(model_auc - baseline_auc, std_error)"))
    )


def _placements(prefix: str) -> list[Column]:
    """Return placement counts: negatives below and positives above a score, with ties as half."""
    return [
        expr(f"(negatives_below + negatives_upto) / 2 AS {prefix}_positives"),
        expr(
            f"positives_total - (positives_below + positives_upto) / 2 AS {prefix}_negatives"
        ),
    ]


def _with_threshold_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ranked_scores(rows, keys).selectExpr(
        "*",
        "positives_total - positives_below AS tp",
        "negatives_total - negatives_below AS fp",
    )
