"""Jobs that evaluate the logistic model's robustness and fairness by fitting variants of it."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.decisions import baseline_flag
from plumbline.models import studies
from plumbline.models.constrained import train_within_gap_limits
from plumbline.models.linear import models_to_frame
from plumbline.operators.splitting import IS_TRAIN
from plumbline.plans import inputs
from plumbline.schema import BASELINE, COURT
from plumbline.sources.store import Store


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among four penalties by five-fold stratified cross-validation on the training set."""
    return studies.cross_validate(
        inputs.load_split_rows(spark, data_dir).filter(IS_TRAIN)
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's cases with a model trained only on the cases screened before it."""
    input_df = inputs.load_model_rows_with_min(spark, data_dir, "screening_date")
    return studies.backtest_by_quarter(input_df, "screening_date")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each feature family in turn, and measure the effect on AUC and per-group FPR."""
    return studies.ablate_features(inputs.load_split_rows(spark, data_dir))


def per_court_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per court and return the odds ratios, to compare risk factors across courts."""
    return studies.odds_ratios_by_site(
        inputs.load_model_rows_with_min(spark, data_dir, COURT), COURT
    )


def group_proxy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the features predict the protected group, which is not itself a feature."""
    return studies.compute_group_proxy_auc(inputs.load_split_rows(spark, data_dir))


def reweighed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-group holdout errors when classes are balanced overall and within groups."""
    return studies.compare_weightings(inputs.load_split_rows(spark, data_dir))


def fairness_constrained_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the accuracy trade-off under increasingly tight limits on the FPR gap between groups.

    There is one row per limit and group, with the limit's metrics and the group's size and FPR.
    The classifiers are written to a table of saved models, keyed by the run ids in the report.
    """
    report, models = train_within_gap_limits(inputs.load_split_rows(spark, data_dir))
    tables = {
        "reports/fairness_trade_off": report,
        "gap_models": models_to_frame(spark, models),
    }
    return Store(spark, out_dir).replace_all(tables)["reports/fairness_trade_off"]


def adjusted_flag_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's odds of a baseline flag, controlling for features and true outcome."""
    input_df = inputs.load_model_rows(spark, data_dir, [BASELINE]).withColumn(
        "flag", baseline_flag()
    )
    return studies.fit_adjusted_odds_ratios(input_df, "flag")
