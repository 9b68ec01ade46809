"""Shared loaders for the datasets that jobs derive from the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.models.linear import LinearModel, load_model, load_models
from plumbline.operators.cleaning import clean, clean_with_min
from plumbline.operators.features import to_gold, to_model_rows
from plumbline.operators.metrics import usable_predictions
from plumbline.operators.splitting import stratified_split
from plumbline.operators.validation import validate_forms, validate_requests
from plumbline.schema import BASELINE, GROUP, ID, SILVER_VALUE_COLUMNS
from plumbline.sources.csv_files import restore_files
from plumbline.sources.tables import read_table
from plumbline.sources.workspace import scratch_folder

SERVED_RUN = "linear_live"


def read_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw case records, in the form stored in Bronze."""
    return read_table(spark, data_dir, "screenings")


def outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the follow-up outcome reports used to update case labels."""
    return read_table(spark, data_dir, "outcome_reports")


def restore_source_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the source CSV files from archived lines into a new directory and return its path."""
    csv_dir = f"{scratch_folder(spark)}/csv"
    restore_files(read_table(spark, data_dir, "export_lines"), csv_dir)
    return csv_dir


def silver(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SILVER_VALUE_COLUMNS
) -> DataFrame:
    """Return the id and `columns` of every cleaned case."""
    return clean(read_screenings(spark, data_dir), columns)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned case with its features."""
    return to_gold(silver(spark, data_dir))


def load_model_rows(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the cases that are usable as model input."""
    return to_model_rows(gold(spark, data_dir), extra_cols)


def load_model_rows_with_min(
    spark: SparkSession, data_dir: str, min_col: str
) -> DataFrame:
    """Load model rows with the baseline score and the minimum `min_col` over each case's duplicates."""
    cases = clean_with_min(read_screenings(spark, data_dir), min_col)
    return to_model_rows(to_gold(cases, [min_col]), [BASELINE, min_col])


def load_split_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the materialized model rows with a stratified train/test `split` column."""
    return stratified_split(load_model_rows(spark, data_dir).select(*columns))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid logged predictions, deduplicated."""
    return usable_predictions(read_table(spark, data_dir, "run_predictions"))


def load_group_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `predictions` with the audit group logged by the run."""
    return usable_predictions(read_table(spark, data_dir, "run_predictions"), [GROUP])


def with_baseline(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Inner join `df` with Silver on the case id to add the baseline score."""
    # Use a sort-merge join: cleaning leaves Silver sorted by id, and its size is easily underestimated.
    return df.join(silver(spark, data_dir, [BASELINE]).hint("merge"), ID)


def load_saved_model(
    spark: SparkSession, data_dir: str, run_id: str = SERVED_RUN
) -> LinearModel:
    """Load a saved model with its scaler. Defaults to the served model."""
    return load_model(read_table(spark, data_dir, "saved_models"), run_id)


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, LinearModel]:
    """Load all saved models, keyed by run id."""
    return load_models(read_table(spark, data_dir, "saved_models"))


def load_requests(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the id, `extra_cols` and body of the scoring requests, deduplicated."""
    requests = read_table(spark, data_dir, "score_requests")
    return requests.select("request_id", *extra_cols, "body").distinct()


def load_requests_with_validation(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Load deduplicated requests with their type validation results and submitted features."""
    return validate_requests(load_requests(spark, data_dir, extra_cols))


def load_valid_requests(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the requests that pass type validation."""
    return load_requests_with_validation(spark, data_dir, extra_cols).filter("is_valid")


def load_forms_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated intake forms with their validation results."""
    return validate_forms(read_table(spark, data_dir, "intake_forms").distinct())


def load_valid_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the intake forms that pass validation."""
    return load_forms_with_validation(spark, data_dir).filter("is_valid")
