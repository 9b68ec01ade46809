"""Streaming jobs that score and monitor incoming requests."""

from pyspark.sql import DataFrame

from plumbline.models.linear import LinearModel
from plumbline.operators.monitoring import daily_request_metrics
from plumbline.operators.scoring import STATUS, build_responses, score_requests
from plumbline.schema import COURT, PROBABILITY
from plumbline.sources.store import Store
from plumbline.sources.tables import SCHEMAS
from plumbline.streaming.running import (
    append_stream,
    dedup_stream,
    read_landing,
    upsert_into,
)


def answer_stream(store: Store, model: LinearModel, landing: str) -> DataFrame:
    """Append one response per request ID, partitioned by status to separate out rejections.

    Responses are built before the shuffle, so accepted request bodies never cross the network.
    """
    requests_df = read_landing(store.spark, landing, SCHEMAS["score_requests"])
    responses_df = dedup_stream(build_responses(requests_df, model), ["request_id"])
    return append_stream(responses_df, store, "answers_stream", [STATUS])


def monitor_stream(store: Store, model: LinearModel, landing: str) -> DataFrame:
    """Upsert daily request metrics per court. Late requests count toward the day they were sent."""
    requests_df = read_landing(store.spark, landing, SCHEMAS["score_requests"])
    scored_df = score_requests(requests_df, model).select(
        "request_id", COURT, "sent_at", PROBABILITY
    )
    metrics_df = daily_request_metrics(dedup_stream(scored_df, ["request_id"]))
    return upsert_into(metrics_df, store, "daily_requests", [COURT, "sent_date"])
