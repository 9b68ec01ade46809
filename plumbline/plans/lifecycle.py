"""End-to-end jobs that move records and models through the pipeline stages.

Each stage depends only on what earlier stages wrote to the output directory, so it can
also be run on its own, in a separate session, from the command line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnotnull

from plumbline.functions.decisions import risk_decision
from plumbline.models.linear import LinearModel, load_models
from plumbline.models.promotion import ModelVersions
from plumbline.models.registry import LOGISTIC, TRAINING_CONFIGS, Registry
from plumbline.operators import scoring
from plumbline.operators.joins import union_with_source
from plumbline.operators.splitting import IS_TEST
from plumbline.plans import inputs, refresh, stages
from plumbline.plans.layers import FIRST_MERGE_DAY
from plumbline.schema import GROUP, ID, PROBABILITY, RUN
from plumbline.session import run_concurrently
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table, create_local_df
from plumbline.sources.workspace import materialize

_RESPONSES_SCHEMA = """
    run_name string, source string, record_id bigint, risk_score double, prediction int,
    risk_label string"""


def csv_to_assessments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the layers from the source CSV files, train on Gold, and assess the intake forms."""
    lake = Lakehouse(spark, out_dir)
    refresh.build_bronze(
        lake, inputs.restore_source_files(spark, data_dir), lake.next_load()
    )
    stages.rebuild_silver(lake)
    stages.rebuild_gold(lake)
    run_ids = stages.train_from_gold(lake, [LOGISTIC])
    if not run_ids:
        return create_local_df(spark, [], scoring.ASSESSMENT_SCHEMA).drop(
            "risk_percent"
        )
    model = Registry(lake).load(run_ids[LOGISTIC.name])
    return stages.assess_and_store_forms(
        lake, inputs.load_forms_with_validation(spark, data_dir), model
    ).drop("risk_percent")


def serve_trained_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three models, then load each by run id and score the requests and the holdout set.

    The job fails if a loaded model does not reproduce the holdout scores logged during training.
    """
    registry = Registry(Store(spark, out_dir))
    split_df = inputs.load_split_rows(spark, data_dir)
    run_ids = stages.train_runs(registry, split_df, TRAINING_CONFIGS)
    if not run_ids:
        return create_local_df(spark, [], _RESPONSES_SCHEMA)
    requests = materialize(inputs.load_requests_with_validation(spark, data_dir))

    def serve_run(run_id: str) -> DataFrame:
        model = registry.load(run_id)
        holdout_scores = materialize(
            model.score(split_df.filter(IS_TEST)).select(ID, PROBABILITY)
        )
        registry.verify(run_id, holdout_scores)
        responses = registry.store.table(f"runs/{run_id}/answers").replace(
            scoring.build_responses_from_validated(requests, model), [scoring.STATUS]
        )
        responses_by_source = {
            "request": responses.filter(scoring.IS_ACCEPTED).select(
                *scoring.RESPONSE_COLUMNS
            ),
            "holdout": holdout_scores.select(
                col(ID).alias("request_id"), *scoring.response_columns()
            ),
        }
        return union_with_source("source", responses_by_source).withColumnRenamed(
            "request_id", "record_id"
        )

    run_responses = run_concurrently(
        spark, *[partial(serve_run, run_id) for run_id in run_ids.values()]
    )
    return union_with_source("run_name", dict(zip(run_ids, run_responses, strict=True)))


def log_and_compare_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the historical runs, train and log three new ones, and rank them all by AUC."""
    registry = Registry(Store(spark, out_dir))
    history_tables = [
        read_table(spark, data_dir, name) for name in ("model_runs", "run_predictions")
    ]
    run_concurrently(
        spark,
        lambda: registry.take_over(*history_tables),
        lambda: stages.train_runs(
            registry, inputs.load_split_rows(spark, data_dir), TRAINING_CONFIGS
        ),
    )
    return stages.compare_logged_runs(registry).drop(RUN, "params")


def promote_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Version the saved models, promote each that beats the champion, and serve the final champion.

    Each version's row also counts the requests it would flag as high risk, and those where its
    decision differs from that of the champion it challenged.
    """
    store = Store(spark, out_dir)
    versions = ModelVersions(store)
    test_df = inputs.load_split_rows(spark, data_dir).filter(IS_TEST)
    versions.register(_load_models_served_first(spark, data_dir), test_df)

    ((champion_id, champion),) = versions.champion().items()
    requests = materialize(inputs.load_requests_with_validation(spark, data_dir))
    store.table("answers").replace(
        scoring.build_responses_from_validated(requests, champion), [scoring.STATUS]
    )
    versions_df = versions.versions()
    rival_run_ids = dict(versions_df.select(RUN, "rival_run_id").collect())
    decision_counts = scoring.compare_decisions(
        requests.filter("is_valid"), load_models(versions_df), rival_run_ids
    )
    return versions_df.join(decision_counts, RUN).select(
        RUN,
        "version_no",
        "roc_auc",
        "promoted",
        "rival_run_id",
        (col(RUN) == champion_id).alias("is_champion"),
        "high_risk",
        "flipped",
    )


def rescore_corrected_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert later records into Silver and Gold, rescore the cases, and flag changed decisions."""
    lake = Lakehouse(spark, out_dir)
    model = inputs.load_saved_model(spark, data_dir)
    records = inputs.read_screenings(spark, data_dir)
    is_initial_load = refresh.received_before(FIRST_MERGE_DAY)
    stages.init_incremental_silver(lake, records.filter(is_initial_load))
    stages.rebuild_gold(lake)
    old_scores = stages.rescore_gold(lake, model)

    silver = stages.merge_into_silver(lake, records.filter(~is_initial_load))
    gold = stages.update_gold(lake)
    new_scores = stages.rescore_gold(lake, model).select(ID, PROBABILITY)
    has_both_scores = isnotnull("old_probability") & isnotnull(PROBABILITY)
    return (
        gold.select(ID, GROUP)
        .join(silver.select(ID, "change_kind"), ID)
        .join(
            old_scores.selectExpr(ID, f"{PROBABILITY} AS old_probability"), ID, "left"
        )
        .join(new_scores, ID, "left")
        .withColumn(
            "flipped",
            has_both_scores & (risk_decision("old_probability") != risk_decision()),
        )
    )


def _load_models_served_first(
    spark: SparkSession, data_dir: str
) -> dict[str, LinearModel]:
    start_times = read_table(spark, data_dir, "model_runs").select(RUN, "started_at")
    models_df = read_table(spark, data_dir, "saved_models").join(
        start_times, RUN, "left"
    )
    sort_keys = col(RUN) != inputs.SERVED_RUN, asc_nulls_last("started_at"), RUN
    return load_models(models_df.orderBy(*sort_keys))
