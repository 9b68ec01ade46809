"""Fairness audit jobs: per-group error rates of the baseline score and the logged runs."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.decisions import baseline_flag
from plumbline.operators import fairness
from plumbline.operators.cleaning import clean_with_min
from plumbline.operators.metrics import confusion_counts
from plumbline.plans import inputs
from plumbline.schema import BASELINE, COURT, GROUP, OUTCOME, PRIORS, RUN

_AUDIT_COLUMNS = (OUTCOME, BASELINE, GROUP)


def baseline_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by the baseline's false positive rate (FPR) on the raw records."""
    raw_df = inputs.read_screenings(spark, data_dir)
    return fairness.rank_groups_by_fpr(raw_df, baseline_flag(), OUTCOME)


def baseline_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion counts and error rates per group on the cleaned cases."""
    cases = inputs.silver(spark, data_dir, _AUDIT_COLUMNS)
    return fairness.group_error_rates(cases, flag=baseline_flag(), label=OUTCOME)


def intersectional_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error rates for every combination of group, sex and age band."""
    cases = inputs.silver(spark, data_dir, [*_AUDIT_COLUMNS, "sex", "age_cat"])
    attributes = [GROUP, "sex", "age_cat"]
    return fairness.intersectional_error_rates(
        cases, attributes, baseline_flag(), OUTCOME
    )


def priors_adjusted_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's baseline FPR with its expected FPR given prior charges and age bands."""
    strata = [PRIORS, "age_cat"]
    cases = inputs.silver(spark, data_dir, [*_AUDIT_COLUMNS, *strata])
    return fairness.standardized_fpr(cases, strata, baseline_flag(), OUTCOME)


def court_baseline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test of each group's baseline FPR against the other cases in the same court."""
    cases = clean_with_min(
        inputs.read_screenings(spark, data_dir), COURT, _AUDIT_COLUMNS
    )
    return fairness.fpr_z_test_vs_rest(cases, COURT, baseline_flag(), OUTCOME)


def group_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per run and group."""
    return confusion_counts(
        inputs.load_group_predictions(spark, data_dir), [RUN, GROUP]
    )


def group_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false positive and false negative rates per run and group, ranked by FPR."""
    return fairness.group_error_rates(
        inputs.load_group_predictions(spark, data_dir), [RUN]
    )


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's per-group error rates with the baseline's on the same cases."""
    paired_df = inputs.with_baseline(
        spark, data_dir, inputs.load_group_predictions(spark, data_dir)
    )
    return fairness.compare_with_baseline(paired_df, [RUN], baseline_flag())


def disparity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disparity ratios between group rates for each run."""
    return fairness.disparity_ratios(
        inputs.load_group_predictions(spark, data_dir), [RUN]
    )


def base_rate_forced_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FPR gaps implied by base rates alone, given otherwise equal group performance."""
    return fairness.implied_fpr(inputs.load_group_predictions(spark, data_dir), [RUN])


def group_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's FPR and FNR at thresholds from 0% to 100%."""
    sweep = fairness.threshold_sweep(
        inputs.load_group_predictions(spark, data_dir), [RUN, GROUP]
    )
    return sweep.drop("negatives", "positives")


def equal_fpr_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that caps each group's FPR at 20%, and the resulting false negatives."""
    return fairness.equal_fpr_thresholds(
        inputs.load_group_predictions(spark, data_dir), [RUN, GROUP]
    )


def bootstrap_fpr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap intervals for each group's FPR, to show uncertainty in small groups."""
    return fairness.bootstrap_fpr_intervals(
        inputs.load_group_predictions(spark, data_dir), [RUN, GROUP]
    )
