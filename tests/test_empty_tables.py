"""Tests that every job handles empty input tables without failing or emitting spurious rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.plans.catalog import all_jobs

# Jobs that return a fixed number of rows regardless of input.
FIXED_ROW_COUNTS = {
    "approx_distinct_profile": 20,
    "correlation_matrix": 36,
    "cross_validate_logistic": 20,
    "describe_numeric": 4,
    "explore_csv_files": 8,
    "explore_raw_data": 8,
    "layer_write": 1,
    "load_history": 9,
    "log_and_compare_runs": 4,
    "model_comparison": 4,
    "null_counts": 2,
    "partial_dependence": 104,
    "positive_rate": 1,
    "promote_best_model": 3,
    "row_reconciliation": 1,
    "shap_base_value": 3,
    "table_profile": 20,
    "value_range": 1,
    "csv_schema_inference": 20,
}


@pytest.fixture(scope="module")
def row_counts(spark, empty_dir):
    def count_output_rows(job):
        return len(job(spark, empty_dir).collect())

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(count_output_rows, job) for name, job in all_jobs().items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_tables(row_counts, name):
    assert row_counts[name].result() == FIXED_ROW_COUNTS.get(name, 0)
