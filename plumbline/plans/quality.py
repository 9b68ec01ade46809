"""Jobs that report on data quality and run individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import cleaning, profiling
from plumbline.operators.ordering import preview
from plumbline.plans import inputs
from plumbline.plans.refresh import union_by_layer, compare_null_counts
from plumbline.schema import ID, OUTCOME, SILVER_TYPES, SILVER_VALUE_COLUMNS


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts: kept in Silver, unlabelled, score out of range, or duplicate."""
    return cleaning.reconcile_row_counts(inputs.read_screenings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key column null counts and the baseline score range for Bronze and Silver."""
    return compare_null_counts(
        inputs.read_screenings(spark, data_dir), inputs.silver(spark, data_dir)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the outcome in Bronze and Silver."""
    return union_by_layer(
        bronze=profiling.class_distribution(inputs.read_screenings(spark, data_dir)),
        silver=profiling.class_distribution(inputs.silver(spark, data_dir, [OUTCOME])),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases with conflicting valid duplicates that deduplication has to resolve."""
    valid_df = inputs.read_screenings(spark, data_dir).filter(
        cleaning.is_valid_record()
    )
    return cleaning.find_conflicting_duplicates(valid_df)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five Silver rows with the smallest ids as a deterministic preview."""
    return preview(inputs.silver(spark, data_dir), ID)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw records with a non-null label."""
    return cleaning.filter_not_null(inputs.read_screenings(spark, data_dir))


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw records whose baseline score is from 1 to 10."""
    return cleaning.filter_range(inputs.read_screenings(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the Silver columns from the raw records, in schema order."""
    return inputs.read_screenings(spark, data_dir).select(*SILVER_TYPES)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by case id, valid or not, ordering by the Silver value columns."""
    return cleaning.dedup_by_key(
        inputs.read_screenings(spark, data_dir), ID, SILVER_VALUE_COLUMNS
    )
