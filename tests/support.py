"""Test helpers for comparing results against DuckDB and against each other."""

from functools import cache
from operator import itemgetter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.plans.sql import build_sql
from plumbline.schema import FEATURES
from plumbline.sources.tables import SCHEMAS, create_local_df


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


@cache
def stated(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(build_sql(name), data_dir)


def get_reference_pandas_df(name: str, data_dir: str) -> pd.DataFrame:
    return stated(name, data_dir).to_pandas()


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    sql_utils = rows.sparkSession.sparkContext._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def index_by_key(rows: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    collected = rows.collect()
    row_by_key = {itemgetter(*keys)(row): row for row in collected}
    assert len(row_by_key) == len(collected)
    return row_by_key


def group_rows_by(rows: pd.DataFrame, column: str) -> dict:
    """Group rows by column value, with nulls grouped under None."""
    groups = rows.groupby(column, dropna=False)
    return {None if pd.isna(value) else value: group for value, group in groups}


def to_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual, expected = (_to_sorted_table(rows) for rows in (actual, expected))
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((name, a, b) for a, b in pairs if a[name] != b[name])
            )


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def make_model_input_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build model input from (id, label, race, age) tuples, with all other features set to 0."""
    df = create_local_df(spark, rows, "id bigint, label int, race string, age double")
    return df.selectExpr("*", *[f"0D AS {name}" for name in FEATURES[1:]])
