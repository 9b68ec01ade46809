"""Scoring of requests and intake forms. Linear model scoring is stateless and needs no shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from plumbline.functions.decisions import format_percent, risk_decision, risk_label
from plumbline.functions.numbers import round_half_even
from plumbline.models.linear import LinearModel
from plumbline.models.trees import TreeModel
from plumbline.operators.features import with_form_features
from plumbline.operators.validation import validate_requests
from plumbline.schema import FEATURES, PROBABILITY, RUN

STATUS = "status"
IS_ACCEPTED = f"{STATUS} = 'accepted'"
IS_REJECTED = f"{STATUS} = 'rejected'"
RESPONSE_COLUMNS = ("request_id", "risk_score", "prediction", "risk_label")
ASSESSMENT_SCHEMA = f"""
    form_id bigint, probability double, risk_percent string, prediction int, risk_label string,
    base_value double, {", ".join(f"phi_{name} double" for name in FEATURES)}"""


def status_column() -> Column:
    """Return 'accepted' or 'rejected' for a validated record. Used to partition stored tables."""
    return expr(f"if(is_valid, 'accepted', 'rejected') AS {STATUS}")


def response_columns() -> list[Column]:
    """Return the rounded score, prediction and risk label; all null if the probability is null."""
    decision = when(isnotnull(PROBABILITY), risk_decision())
    return [
        round_half_even(PROBABILITY, 4).alias("risk_score"),
        decision.alias("prediction"),
        when(decision.isNotNull(), risk_label(decision)).alias("risk_label"),
    ]


def score_requests(requests_df: DataFrame, model: LinearModel) -> DataFrame:
    """Validate requests and score their submitted values; `probability` is null if rejected."""
    return _score_validated(validate_requests(requests_df, model.features), model)


def build_responses(
    requests_df: DataFrame, model: LinearModel | TreeModel
) -> DataFrame:
    """Build one response per request: the prediction if accepted, else `bad_fields` and `body`."""
    return build_responses_from_validated(
        validate_requests(requests_df, model.features), model
    )


def build_responses_from_validated(
    validated_df: DataFrame, model: LinearModel | TreeModel
) -> DataFrame:
    """Build the same output as `build_responses` for requests that are already validated."""
    rejected_body = expr("if(is_valid, NULL, body) AS body")
    scored_df = _score_validated(validated_df, model)
    return scored_df.select(
        "request_id", *response_columns(), "bad_fields", rejected_body, status_column()
    )


def compare_decisions(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    reference_runs: Mapping[str, str | None],
) -> DataFrame:
    """Count each model's `high_risk` rows and decisions `flipped` from its reference, if any."""
    decision_cols = {run_id: f"decision_{i}" for i, run_id in enumerate(models)}
    decisions_df = df.select(
        *[
            risk_decision(model.probability()).alias(decision_cols[key])
            for key, model in models.items()
        ]
    )

    def count_decisions(run_id: str) -> Column:
        decision = col(decision_cols[run_id])
        reference_id = reference_runs[run_id]
        flipped = (
            lit(None)
            if reference_id is None
            else count_if(decision != col(decision_cols[reference_id]))
        )
        return struct(
            lit(run_id).alias(RUN),
            count_if(decision == 1).alias("high_risk"),
            flipped.cast("bigint").alias("flipped"),
        )

    return decisions_df.agg(
        array(*map(count_decisions, models)).alias("counts")
    ).select(inline("counts"))


def assess_forms(
    forms_df: DataFrame, model: LinearModel, density_cap: int | None = None
) -> DataFrame:
    """Score and classify valid forms, with feature contributions relative to the model's means."""
    contributions = [
        phi.alias(f"phi_{name}") for name, phi in model.contributions().items()
    ]
    return model.score(with_form_features(forms_df, density_cap)).select(
        "form_id",
        PROBABILITY,
        format_percent().alias("risk_percent"),
        risk_decision().alias("prediction"),
        upper(risk_label(risk_decision())).alias("risk_label"),
        lit(model.intercept).alias("base_value"),
        *contributions,
    )


def _score_validated(
    validated_df: DataFrame, model: LinearModel | TreeModel
) -> DataFrame:
    return model.score(validated_df).withColumn(
        PROBABILITY, expr(f"if(is_valid, {PROBABILITY}, NULL)")
    )
