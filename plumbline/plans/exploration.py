"""Exploratory data analysis jobs. They use the uncleaned raw records unless stated otherwise."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.decisions import baseline_flag
from plumbline.functions.numbers import safe_divide
from plumbline.operators import ordering, profiling
from plumbline.operators.cleaning import enforce_types
from plumbline.operators.fairness import rank_groups_by_fpr
from plumbline.operators.joins import union_with_source
from plumbline.plans import inputs
from plumbline.plans.refresh import SUMMARY_COLUMNS
from plumbline.schema import BASELINE, EXPORT_TYPES, GROUP, OUTCOME, PRIORS
from plumbline.session import run_concurrently
from plumbline.sources.csv_files import read_text_columns
from plumbline.sources.store import Store
from plumbline.sources.tables import read_with_file_schema, create_local_df
from plumbline.sources.workspace import materialize

NUMERIC_COLUMNS = ("age", "juv_fel_count", "juv_misd_count", PRIORS, BASELINE)


def explore_raw_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all exploration reports and return their unrounded summary metrics by section."""
    return _write_exploration_reports(
        Store(spark, out_dir), read_with_file_schema(spark, data_dir, "screenings")
    )


def explore_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Profile the source CSV files, or those in `csv_dir`, before any layer exists.

    The 'unreadable' section counts non-null values that cannot be parsed as their column's type.
    """
    text_df = read_text_columns(
        spark, csv_dir or inputs.restore_source_files(spark, data_dir)
    )
    non_null_counts = Observation()
    observed_df = text_df.observe(
        non_null_counts, *[F.count(name).alias(name) for name in EXPORT_TYPES]
    )
    records = materialize(enforce_types(observed_df, EXPORT_TYPES, lenient=True))
    parsed_counts = records.agg(*map(F.count, EXPORT_TYPES)).first()
    failure_counts = [
        (name, non_null_counts.get[name] - count)
        for name, count in zip(EXPORT_TYPES, parsed_counts)
    ]
    failure_rows = [
        ("unreadable", name, count) for name, count in failure_counts if count
    ]
    summary_df = _write_exploration_reports(Store(spark, out_dir), records)
    return summary_df.union(
        create_local_df(
            spark, failure_rows, "section string, item string, figure double"
        )
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's dimensions and the name and stored type of each column."""
    return profiling.table_profile(read_with_file_schema(spark, data_dir, "screenings"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by their number of null or NaN values."""
    return profiling.missing_profile(
        read_with_file_schema(spark, data_dir, "screenings")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to identify keys, constants and unexpected codes."""
    return profiling.distinct_profile(
        read_with_file_schema(spark, data_dir, "screenings")
    )


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all raw records with a positive outcome."""
    return profiling.positive_rate(inputs.read_screenings(spark, data_dir))


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum raw baseline score to detect out-of-range values."""
    return profiling.value_range(inputs.read_screenings(spark, data_dir))


def outcome_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by outcome rate."""
    return profiling.outcome_by_group(inputs.read_screenings(spark, data_dir))


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by raw record count to identify those too small to audit."""
    group_counts = (
        inputs.read_screenings(spark, data_dir).groupBy(GROUP).count().toDF(GROUP, "n")
    )
    return ordering.rank_report(group_counts, "n", GROUP)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each of the five numeric columns."""
    return profiling.histogram(inputs.read_screenings(spark, data_dir), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric columns and the label."""
    raw_df = inputs.read_screenings(spark, data_dir)
    return profiling.correlation_matrix(raw_df, [*NUMERIC_COLUMNS, OUTCOME])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold summary statistics for age, prior charges, their density and charge severity."""
    return profiling.describe_numeric(inputs.gold(spark, data_dir), SUMMARY_COLUMNS)


def _write_exploration_reports(store: Store, records: DataFrame) -> DataFrame:
    """Write the exploration reports and return their summary metrics.

    One scan counts missing values; another builds the grouped counts that the other reports use.
    """
    correlation_cols = [*NUMERIC_COLUMNS, OUTCOME]
    weight_col = profiling.WEIGHT

    def write_profile_reports() -> dict[str, DataFrame]:
        return store.report(
            table_profile=profiling.table_profile(records),
            missing_values=profiling.missing_profile(records),
        )

    def write_aggregate_reports() -> dict[str, DataFrame]:
        counts_df = profiling.count_by_columns(records, [*correlation_cols, GROUP])
        return store.report(
            class_distribution=profiling.class_distribution(
                counts_df, weight=weight_col
            ),
            outcome_by_group=profiling.outcome_by_group(counts_df, weight=weight_col),
            baseline_fpr=rank_groups_by_fpr(
                counts_df, baseline_flag(), OUTCOME, weight=weight_col
            ),
            histograms=profiling.histogram(
                counts_df, NUMERIC_COLUMNS, weight=weight_col
            ),
            correlations=profiling.correlation_matrix(
                counts_df, correlation_cols, weight_col
            ),
        )

    profile_reports, aggregate_reports = run_concurrently(
        store.spark, write_profile_reports, write_aggregate_reports
    )
    return _summary_metrics(store.spark, profile_reports | aggregate_reports)


def _summary_metrics(
    spark: SparkSession, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Derive summary metrics from the stored reports' exact counts without rescanning the records."""
    profile_row = reports["table_profile"].first()
    shape = [("rows", profile_row.n_rows), ("columns", profile_row.n_columns)]
    positive_pct = (
        f"try_divide(100 * coalesce(sum(if(label = 1, n, 0)), 0), {profile_row.n_rows})"
    )
    label_correlations = reports["correlations"].filter(
        f"column_b = '{OUTCOME}' AND column_a <> column_b"
    )
    sections = {
        "shape": create_local_df(spark, shape, "item string, figure bigint"),
        "label": reports["class_distribution"].selectExpr(
            "'positive_pct'", positive_pct
        ),
        "missing": reports["missing_values"].select("column_name", "missing_count"),
        "outcome_rate": reports["outcome_by_group"].selectExpr(
            GROUP, "try_divide(total_reoffended, n)"
        ),
        "baseline_fpr": reports["baseline_fpr"].select(
            GROUP, safe_divide("fp", "negatives")
        ),
        "label_correlation": label_correlations.select("column_a", "r"),
    }
    metrics_by_section = {
        name: df.toDF("item", "figure") for name, df in sections.items()
    }
    return union_with_source("section", metrics_by_section)
