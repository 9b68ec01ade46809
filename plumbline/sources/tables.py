"""Schemas and readers for input tables, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "screenings": """
        id bigint, court_id bigint, screening_date date, sex string, age int, age_cat string,
        race string, juv_fel_count int, juv_misd_count int, c_case_number string,
        c_charge_degree string, c_charge_desc string, score_text string, v_decile_score int,
        priors_count14 int, r_days_from_arrest double, r_jail_out date, violent_recid string,
        is_violent_recid int, received_at timestamp_ntz""",
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "score_requests": "request_id bigint, court_id bigint, sent_at timestamp_ntz, body string",
    "intake_forms": """
        form_id bigint, court_id bigint, submitted_at timestamp_ntz, age int, priors_count14 int,
        juv_fel int, juv_mis int, charge string, sex string""",
    "run_predictions": "run_id string, id bigint, race string, y_true int, y_prob double",
    "outcome_reports": """
        report_id bigint, id bigint, is_violent_recid int, reported_at timestamp_ntz""",
    "model_runs": "run_id string, model_type string, started_at timestamp_ntz, params string",
    "saved_models": """
        run_id string, features array<string>, means array<double>, scales array<double>,
        coefs array<double>, intercept double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema stored in its files, for profiling."""
    return spark.read.parquet(_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
