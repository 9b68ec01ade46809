"""Pipeline stages that read from an output directory and write their results back to it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, isnotnull, lit, row_number

from plumbline.functions.decisions import risk_decision
from plumbline.models.linear import MARGIN, LinearModel
from plumbline.models.registry import TRAINING_CONFIGS, TrainingConfig, Registry
from plumbline.operators import merging, metrics, scoring, splitting
from plumbline.operators.fairness import group_error_rates
from plumbline.operators.features import to_gold, to_model_rows
from plumbline.operators.joins import union_with_source
from plumbline.plans.refresh import build_gold, build_silver, read_bronze
from plumbline.schema import GOLD_COLUMNS, GROUP, ID, PROBABILITY, RUN
from plumbline.session import run_concurrently
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from plumbline.sources.workspace import materialize


def rebuild_silver(lake: Lakehouse) -> DataFrame:
    """Overwrite Silver from all batch and streaming records in Bronze."""
    if (bronze := read_bronze(lake)) is None:
        raise FileNotFoundError(f"No Bronze layer has been stored in {lake.root}")
    return build_silver(lake, bronze, lake.load_for("silver"))


def rebuild_gold(lake: Lakehouse) -> DataFrame:
    """Overwrite Gold from the Silver table."""
    return build_gold(lake, lake.read("silver"), lake.load_for("gold"))


def init_incremental_silver(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Overwrite Silver with each case's latest valid record, ready for `merge_into_silver`."""
    initial_df = merging.get_latest_valid_records(records).withColumn(
        "change_kind", lit("unchanged")
    )
    return lake.write("silver", initial_df, lake.next_load())


def merge_into_silver(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Upsert into Silver only the records that are new cases or newer than the stored ones."""
    return lake.merge(
        "silver",
        merging.get_rows_to_upsert(lake.read("silver"), records),
        lake.next_load(),
    )


def update_gold(lake: Lakehouse) -> DataFrame:
    """Upsert only the Gold rows that are missing or stale after a merge into Silver."""
    rebuilt_df = to_gold(lake.read("silver"))
    stored_df = lake.read("gold")
    if tuple(stored_df.columns) != GOLD_COLUMNS:
        raise ValueError(
            "Gold holds labels from follow-up reports, which an update would undo"
        )
    return lake.merge("gold", rebuilt_df.subtract(stored_df), lake.load_for("gold"))


def write_change_log(lake: Lakehouse, layer: str) -> DataFrame:
    """Write the row changes between consecutive readable versions to `<layer>_changes`."""
    snapshots_by_version = {
        version_no: lake.read(layer, version_no)
        for version_no in lake.table(layer).versions()
    }
    if not snapshots_by_version:
        raise FileNotFoundError(f"No {layer} layer has been stored in {lake.root}")
    snapshots = list(snapshots_by_version.values())
    changes = map(merging.changed_rows, [snapshots[0].limit(0), *snapshots], snapshots)
    change_log = union_with_source(
        "version_no", dict(zip(snapshots_by_version, changes)), fill_columns=True
    )
    return lake.table(f"{layer}_changes").replace(change_log)


def rescore_gold(lake: Lakehouse, model: LinearModel) -> DataFrame:
    """Score the Gold rows that are valid model input, and overwrite the stored scores."""
    scored_df = model.score(to_model_rows(lake.read("gold")))
    decision = risk_decision().alias("prediction")
    columns = ID, model.margin().alias(MARGIN), PROBABILITY, decision
    return lake.table("case_scores").replace(scored_df.select(*columns))


def train_from_gold(
    lake: Lakehouse, configs: Sequence[TrainingConfig] = TRAINING_CONFIGS
) -> dict[str, str]:
    """Call `train_runs` on a split of Gold, excluding the row that null-id records collapse into."""
    input_df = to_model_rows(lake.read("gold").filter(isnotnull(ID)))
    return train_runs(Registry(lake), splitting.stratified_split(input_df), configs)


def train_runs(
    registry: Registry, split_df: DataFrame, configs: Sequence[TrainingConfig]
) -> dict[str, str]:
    """Train, save and log a model for each config, and return the run ids by name.

    Returns an empty dict if either class is missing from the training set.
    """
    train_counts = splitting.train_cells(split_df)
    if not all(train_counts.agg(*metrics.class_sums()).first()):
        return {}
    train_model = partial(
        registry.train, train_counts, split_df.filter(splitting.IS_TEST)
    )
    runs = run_concurrently(
        registry.spark, *[partial(train_model, config) for config in configs]
    )
    return {run.name: run.run_id for run in runs}


def assess_and_store_forms(
    store: Store, validated_forms: DataFrame, model: LinearModel
) -> DataFrame:
    """Write the forms partitioned by status, then write assessments for the accepted ones."""
    if not isinstance(model, LinearModel):
        raise ValueError("Only a linear model can explain its assessments term by term")
    forms_with_status = validated_forms.select("*", scoring.status_column())
    accepted_forms = (
        store.table("forms")
        .replace(forms_with_status, [scoring.STATUS])
        .filter(scoring.IS_ACCEPTED)
    )
    return store.table("assessments").replace(
        scoring.assess_forms(accepted_forms, model)
    )


def compare_logged_runs(registry: Registry) -> DataFrame:
    """Write the leaderboard, classification reports and group error rates for all logged runs."""
    predictions = materialize(
        metrics.usable_predictions(registry.logged_predictions(), [GROUP])
    )
    rank_window = Window.orderBy(desc_nulls_last("roc_auc"), "run_name", "origin", RUN)
    leaderboard = (
        registry.logged_runs()
        .join(metrics.headline_metrics(predictions, [RUN]), RUN, "left")
        .fillna({"n": 0})
        .withColumn("rank_no", row_number().over(rank_window))
    )
    reports = registry.store.report(
        leaderboard=leaderboard,
        run_classification=metrics.classification_report(predictions, [RUN]),
        run_error_rates=group_error_rates(predictions, [RUN]),
    )
    return reports["leaderboard"]
