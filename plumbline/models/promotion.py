"""Versioning and promotion of linear models. The best version so far, the champion, is served."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, desc

from plumbline.functions.numbers import TIE_DIGITS, round_half_even
from plumbline.models.linear import (
    MARGIN,
    LinearModel,
    load_models,
    models_to_frame,
    score_with_models,
)
from plumbline.operators.features import to_cells
from plumbline.operators.metrics import roc_auc
from plumbline.schema import RUN
from plumbline.sources.store import Store
from plumbline.sources.tables import SCHEMAS, create_local_df

_PROMOTION_SCHEMA = (
    "version_no int, roc_auc double, promoted boolean, rival_run_id string"
)


class ModelVersions:
    """A stored table with one row per version: its model, AUC and promotion result."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._table = store.table("model_versions")

    def versions(self) -> DataFrame:
        """Return all versions. The `promoted` rows, in version order, are the champion history."""
        if self._table.exists():
            return self._table.read()
        schema = (
            f"{SCHEMAS['saved_models']}, {_PROMOTION_SCHEMA}, registered_at timestamp"
        )
        return create_local_df(self._spark, [], schema)

    def champion(self) -> dict[str, LinearModel]:
        """Return the latest promoted model keyed by run id, or an empty dict if there is none."""
        return load_models(
            self.versions().filter("promoted").orderBy(desc("version_no")).limit(1)
        )

    def register(self, models: Mapping[str, LinearModel], test_df: DataFrame) -> None:
        """Register unversioned runs in order, promoting each whose AUC exceeds the champion's.

        The first version is always promoted. The champion is re-evaluated on `test_df` so that all
        models are compared on the same rows.
        """
        registered_ids = {row[RUN] for row in self.versions().select(RUN).collect()}
        challengers = {
            run_id: model
            for run_id, model in models.items()
            if run_id not in registered_ids
        }
        if not challengers:
            return
        current_champion = self.champion()
        scored_df = score_with_models(
            to_cells(test_df), {**current_champion, **challengers}
        )
        auc_df = roc_auc(scored_df, [RUN], round_half_even(MARGIN, TIE_DIGITS))
        auc_by_run = dict(auc_df.select(RUN, "roc_auc").collect())

        champion_id = next(iter(current_champion), None)
        results = []
        for version_no, run_id in enumerate(challengers, len(registered_ids) + 1):
            auc = auc_by_run.get(run_id)
            promoted = champion_id is None or (
                auc is not None and auc > auc_by_run[champion_id]
            )
            results.append((run_id, version_no, auc, promoted, champion_id))
            champion_id = run_id if promoted else champion_id
        results_df = create_local_df(
            self._spark, results, f"{RUN} string, {_PROMOTION_SCHEMA}"
        )
        new_versions_df = models_to_frame(self._spark, challengers).join(
            results_df, RUN
        )
        timestamped_df = new_versions_df.withColumn(
            "registered_at", current_timestamp()
        )
        self._table.replace(self.versions().unionByName(timestamped_df))
