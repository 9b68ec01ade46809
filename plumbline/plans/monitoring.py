"""Jobs that monitor the served model's inputs for drift and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from plumbline.operators import monitoring
from plumbline.plans import inputs
from plumbline.schema import COURT


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request feature's monthly population stability index against the model input."""
    month = trunc(to_date("sent_at"), "month")
    requests = inputs.load_valid_requests(spark, data_dir, ["sent_at"]).withColumn(
        "month_start", month
    )
    drift = monitoring.population_stability(
        requests, inputs.load_model_rows(spark, data_dir), "month_start"
    )
    return drift.withColumnRenamed("n", "requests")


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by age, the score skew caused by capping density in training but not on forms."""
    forms = inputs.load_valid_forms(spark, data_dir)
    return monitoring.form_density_skew(forms, inputs.load_saved_model(spark, data_dir))


def request_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the courts that derive features incorrectly, and count the decisions this changes."""
    requests = inputs.load_valid_requests(spark, data_dir, [COURT])
    return monitoring.count_feature_mismatches(
        requests, inputs.load_saved_model(spark, data_dir)
    )
