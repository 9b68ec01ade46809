"""Jobs that evaluate the holdout predictions logged by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.numbers import TIE_DIGITS, round_half_even
from plumbline.models.linear import MARGIN
from plumbline.models.registry import Registry
from plumbline.operators import calibration, metrics
from plumbline.plans import inputs
from plumbline.schema import BASELINE, COURT, GROUP, ID, PROBABILITY, RUN
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table
from plumbline.sources.workspace import exists, materialize


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, overall and per group."""
    return metrics.roc_auc_by_scope(
        inputs.load_group_predictions(spark, data_dir), [RUN], GROUP
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC within 0.002 from binned scores, with bounds on the exact value."""
    return metrics.approx_roc_auc(inputs.predictions(spark, data_dir), [RUN])


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's F1 score for the positive class."""
    return metrics.binary_f1(inputs.predictions(spark, data_dir), [RUN])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and support by class, with accuracy and averages."""
    return metrics.classification_report(inputs.predictions(spark, data_dir), [RUN])


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a leaderboard of all logged runs with their parameters, AUC and F1, ranked by AUC.

    Runs in the model registry under `out_dir` are included.
    """
    store = Store(spark, out_dir)
    runs = read_table(spark, data_dir, "model_runs").select(RUN, "model_type", "params")
    predictions = read_table(spark, data_dir, "run_predictions")
    if exists(spark, store.path("runs")):
        registry = Registry(store)
        runs = runs.union(registry.runs().select(runs.columns))
        predictions = predictions.union(registry.logged_predictions())
    leaderboard = metrics.leaderboard(runs, metrics.usable_predictions(predictions))
    return store.table("leaderboard").replace(leaderboard)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every point of each run's ROC and precision-recall curves."""
    return metrics.operating_points(inputs.predictions(spark, data_dir), [RUN])


def precision_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision and the threshold that maximizes its F1."""
    return metrics.precision_recall_summary(inputs.predictions(spark, data_dir), [RUN])


def auc_vs_baseline_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's AUC with the baseline's on the cleaned cases, using a paired test."""
    paired_df = inputs.with_baseline(
        spark, data_dir, inputs.predictions(spark, data_dir)
    )
    return metrics.paired_auc_test(paired_df, [RUN], BASELINE)


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk in ten bins to check calibration across groups."""
    return calibration.reliability_bins(
        inputs.load_group_predictions(spark, data_dir), [RUN, GROUP]
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's scores to observed outcome rates with isotonic regression."""
    calibrated_df = calibration.fit_isotonic(inputs.predictions(spark, data_dir), [RUN])
    return calibrated_df.withColumnRenamed("score", "y_prob")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven score percentiles per run and group."""
    return calibration.score_quantiles(
        inputs.load_group_predictions(spark, data_dir), [RUN, GROUP]
    )


def court_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the served model's scores to deciles (1 to 10), overall and per court."""
    model = inputs.load_saved_model(spark, data_dir)
    margin = round_half_even(model.margin(), TIE_DIGITS).alias(MARGIN)
    scored_df = model.score(inputs.load_model_rows_with_min(spark, data_dir, COURT))
    df = materialize(scored_df.select(ID, COURT, BASELINE, PROBABILITY, margin))
    df = calibration.with_deciles(df, MARGIN, "overall_decile")
    return calibration.with_deciles(df, MARGIN, "court_decile", [COURT]).drop(MARGIN)
