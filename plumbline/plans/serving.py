"""Jobs that validate and score requests and intake forms.

Accepted and rejected records are written in one pass, to the `status=accepted` and
`status=rejected` partitions of one table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plumbline.functions import decisions
from plumbline.functions.numbers import round_half_even
from plumbline.models.linear import MARGIN, score_with_models
from plumbline.models.registry import LOGISTIC, Model, Registry
from plumbline.operators import scoring
from plumbline.operators.scoring import IS_ACCEPTED, RESPONSE_COLUMNS, STATUS
from plumbline.plans import inputs, stages
from plumbline.schema import COURT, ID, PROBABILITY, RUN
from plumbline.sources.store import Store
from plumbline.sources.tables import create_local_df

_RESPONSES_SCHEMA = (
    "request_id bigint, risk_score double, prediction int, risk_label string"
)


def validate_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each request's JSON body and list the invalid fields.

    Requests are stored with typed columns. Rejected requests also keep their raw body.
    """
    validated_df = inputs.load_requests_with_validation(
        spark, data_dir, [COURT, "sent_at"]
    )
    validated_df = validated_df.withColumn("body", expr("if(is_valid, NULL, body)"))
    stored_df = _write_by_status(Store(spark, out_dir), "requests", validated_df)
    return stored_df.select("request_id", "is_valid", "bad_fields")


def validate_domain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each intake form against the allowed ranges and values, and list invalid fields."""
    stored_df = _write_by_status(
        Store(spark, out_dir),
        "forms",
        inputs.load_forms_with_validation(spark, data_dir),
    )
    return stored_df.select("form_id", "is_valid", "bad_fields")


def batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str = inputs.SERVED_RUN,
) -> DataFrame:
    """Return a saved model's risk score, prediction and risk label for each valid request.

    `run_id` is looked up in the registry in `out_dir`, falling back to the `saved_models` table.
    """
    store = Store(spark, out_dir)
    return _serve_requests(
        store,
        inputs.load_requests(spark, data_dir),
        _resolve_model(store, data_dir, run_id),
    )


def train_and_serve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the logistic model, load it by run id, and score the requests with it."""
    registry = Registry(Store(spark, out_dir))
    run = registry.train_on_split(inputs.load_split_rows(spark, data_dir), LOGISTIC)
    if run is None:
        return create_local_df(spark, [], _RESPONSES_SCHEMA)
    return _serve_requests(
        registry.store, inputs.load_requests(spark, data_dir), registry.load(run.run_id)
    )


def assess_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str = inputs.SERVED_RUN,
) -> DataFrame:
    """Compute the risk score, decision and feature contributions for each valid intake form.

    `run_id` must identify a linear model in the `out_dir` registry or, failing that, `saved_models`.
    """
    store = Store(spark, out_dir)
    return stages.assess_and_store_forms(
        store,
        inputs.load_forms_with_validation(spark, data_dir),
        _resolve_model(store, data_dir, run_id),
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the model input with every saved model, and write the scores partitioned by run id."""
    input_df = inputs.load_model_rows(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    columns = [RUN, ID, MARGIN, PROBABILITY, "prediction"]
    scores = score_with_models(input_df, models).withColumn(
        "prediction", decisions.risk_decision()
    )
    return Store(spark, out_dir).table("scores").replace(scores.select(columns), [RUN])


def risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the serving threshold to each logged prediction: 0.5 or above is high risk."""
    decision = decisions.risk_decision()
    return inputs.predictions(spark, data_dir).select(
        RUN,
        ID,
        PROBABILITY,
        decision.alias("prediction"),
        decisions.risk_label(decision).alias("risk_label"),
    )


def format_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged prediction for display, rounded to four decimals and as a percentage."""
    return inputs.predictions(spark, data_dir).select(
        RUN,
        ID,
        round_half_even(PROBABILITY, 4).alias("risk_score"),
        decisions.format_percent().alias("risk_percent"),
    )


def _write_by_status(store: Store, name: str, validated_df: DataFrame) -> DataFrame:
    return store.table(name).replace(
        validated_df.select("*", scoring.status_column()), [STATUS]
    )


def _resolve_model(store: Store, data_dir: str, run_id: str) -> Model:
    registry = Registry(store)
    if registry.has_model(run_id):
        return registry.load(run_id)
    return inputs.load_saved_model(store.spark, data_dir, run_id)


def _serve_requests(store: Store, requests: DataFrame, model: Model) -> DataFrame:
    responses = store.table("answers").replace(
        scoring.build_responses(requests, model), [STATUS]
    )
    return responses.filter(IS_ACCEPTED).select(*RESPONSE_COLUMNS)
