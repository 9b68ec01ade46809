"""Registry of training runs with their parameters, hold-out metrics and saved models."""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from plumbline.functions.decisions import predicted_class
from plumbline.kernels.newton import MAX_STEPS
from plumbline.models.boosting import fit_boosting
from plumbline.models.forest import fit_forest
from plumbline.models.linear import LinearModel, load_model, models_to_frame
from plumbline.models.logistic import DEFAULT_C, fit_logistic
from plumbline.models.trees import TreeModel
from plumbline.operators.metrics import headline_metrics
from plumbline.operators.splitting import IS_TEST, train_cells
from plumbline.schema import GROUP, ID, LABEL, PROBABILITY, RUN, SEED
from plumbline.session import run_concurrently
from plumbline.sources.store import Store, StoredTable
from plumbline.sources.tables import SCHEMAS, create_local_df
from plumbline.sources.workspace import exists, list_subfolders

Model = LinearModel | TreeModel

_EARLIER_RUNS = "earlier_runs/entries"
_EARLIER_PREDICTIONS = "earlier_runs/predictions"
_RELOAD_TOLERANCE = 1e-12
_RUN_ENTRY_SCHEMA = """
    run_id string, run_name string, model_type string, params string, roc_auc double, f1 double"""


@dataclass(frozen=True)
class TrainingConfig:
    """A named configuration for `fit(cells, **settings)`. `notes` are logged with the settings."""

    name: str
    model_type: str
    fit: Callable[..., Model | None]
    settings: Mapping[str, object]
    notes: Mapping[str, object]

    def train(self, cells: DataFrame) -> Model | None:
        """Fit a model on `cells`, or return None if the data is insufficient."""
        return self.fit(cells, **self.settings)


LOGISTIC = TrainingConfig(
    "logistic_regression_v1",
    "LogisticRegression",
    fit_logistic,
    settings={"c": DEFAULT_C},
    notes={"class_weight": "balanced", "max_iter": MAX_STEPS},
)
FOREST = TrainingConfig(
    "random_forest_v1",
    "RandomForest",
    fit_forest,
    settings={"n_estimators": 200, "max_depth": 10, "seed": SEED},
    notes={"class_weight": "balanced"},
)
BOOSTING = TrainingConfig(
    "gradient_boosting_v1",
    "GradientBoosting",
    fit_boosting,
    settings={"n_estimators": 200, "learning_rate": 0.1, "max_depth": 4},
    notes={"seed": SEED},
)
TRAINING_CONFIGS = (LOGISTIC, FOREST, BOOSTING)


@dataclass(frozen=True)
class Run:
    """A completed training run with its stored hold-out predictions."""

    run_id: str
    name: str
    model: Model
    predictions: DataFrame
    roc_auc: float | None
    f1: float


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Return the id, group, label, predicted probability and predicted class for each row."""
    prediction = predicted_class().alias("prediction")
    return model.score(df).select(ID, GROUP, LABEL, PROBABILITY, prediction)


class Registry:
    """Stores each run's model, predictions and log entry under `runs/<run id>/`."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark

    def train_on_split(self, split_df: DataFrame, config: TrainingConfig) -> Run | None:
        """Call `train` with the train and test sets of a stratified split."""
        return self.train(train_cells(split_df), split_df.filter(IS_TEST), config)

    def train(
        self, cells: DataFrame, test_df: DataFrame, config: TrainingConfig
    ) -> Run | None:
        """Fit and save a model, evaluate it on the hold-out set and log the run.

        Returns None if no model can be fitted. The log entry is written last, so a logged run is
        always complete.
        """
        model = config.train(cells)
        if model is None:
            return None
        run_id = uuid.uuid4().hex
        _, run = run_concurrently(
            self.spark,
            lambda: self.save(run_id, model),
            lambda: self._evaluate(run_id, config.name, model, test_df),
        )
        params = json.dumps(
            {**config.settings, **config.notes, "features": model.features}
        )
        entry = (run_id, config.name, config.model_type, params, run.roc_auc, run.f1)
        (
            create_local_df(self.spark, [entry], _RUN_ENTRY_SCHEMA)
            .withColumn("logged_at", current_timestamp())
            .write.parquet(self._path(run_id, "entry"))
        )
        return run

    def runs(self) -> DataFrame:
        """Return the run log: one row per run with its parameters as JSON, hold-out AUC and F1."""
        run_ids = list_subfolders(self.spark, self.store.path("runs"))
        entry_paths = [self._path(run_id, "entry") for run_id in run_ids]
        existing_paths = [path for path in entry_paths if exists(self.spark, path)]
        return self.spark.read.schema(
            f"{_RUN_ENTRY_SCHEMA}, logged_at timestamp"
        ).parquet(*existing_paths)

    def take_over(self, runs_df: DataFrame, predictions_df: DataFrame) -> None:
        """Import external runs that follow the `model_runs` and `run_predictions` schemas."""
        self.store.replace_all(
            {_EARLIER_RUNS: runs_df, _EARLIER_PREDICTIONS: predictions_df}
        )

    def logged_runs(self) -> DataFrame:
        """Return runs trained by this registry (`origin` 'new') and imported runs ('earlier')."""
        metadata_cols = "model_type", "params"
        new_df = self.runs().selectExpr(
            RUN, "'new' AS origin", "run_name", *metadata_cols
        )
        imported_df = self._taken_over(_EARLIER_RUNS, "model_runs")
        return new_df.union(
            imported_df.selectExpr(
                RUN, "'earlier'", f"{RUN} AS run_name", *metadata_cols
            )
        )

    def logged_predictions(self) -> DataFrame:
        """Return the hold-out predictions of all `logged_runs` in the `run_predictions` schema."""
        prediction_dfs = [
            self._predictions(run_id)
            .read()
            .select(lit(run_id), ID, GROUP, LABEL, PROBABILITY)
            for (run_id,) in self.runs().select(RUN).collect()
        ]
        return reduce(
            DataFrame.union,
            prediction_dfs,
            self._taken_over(_EARLIER_PREDICTIONS, "run_predictions"),
        )

    def verify(self, run_id: str, scored_df: DataFrame) -> None:
        """Raise ValueError unless ids and probabilities match the logged hold-out predictions."""
        logged_df = (
            self._predictions(run_id)
            .read()
            .select(ID, col(PROBABILITY).alias("logged"))
        )
        is_close = f"abs({PROBABILITY} - logged) <= {_RELOAD_TOLERANCE}"
        if (
            mismatches := scored_df.join(logged_df, ID, "full")
            .filter(f"({is_close}) IS NOT TRUE")
            .count()
        ):
            raise ValueError(
                f"Run {run_id!r} differs from its training on {mismatches} hold-out rows"
            )

    def has_model(self, run_id: str) -> bool:
        """Return whether a model is saved under `run_id`."""
        return any(
            exists(self.spark, self._path(run_id, kind)) for kind in ("trees", "linear")
        )

    def save(self, run_id: str, model: Model) -> None:
        """Save a model with its feature order and, if it has one, its scaler."""
        if isinstance(model, TreeModel):
            model.save(self.spark, self._path(run_id, "trees"))
        else:
            models_to_frame(self.spark, {run_id: model}).write.parquet(
                self._path(run_id, "linear")
            )

    def load(self, run_id: str) -> Model:
        """Load the model saved under `run_id`."""
        if exists(self.spark, trees_path := self._path(run_id, "trees")):
            return TreeModel.load(self.spark, trees_path)
        if exists(self.spark, linear_path := self._path(run_id, "linear")):
            return load_model(self.spark.read.parquet(linear_path), run_id)
        raise LookupError(f"No model is saved under run id {run_id!r}")

    def _evaluate(
        self, run_id: str, name: str, model: Model, test_df: DataFrame
    ) -> Run:
        predictions_df = self._predictions(run_id).replace(predict(model, test_df))
        metrics = headline_metrics(predictions_df).first()
        return Run(run_id, name, model, predictions_df, metrics.roc_auc, metrics.f1)

    def _predictions(self, run_id: str) -> StoredTable:
        return self.store.table(f"runs/{run_id}/predictions")

    def _taken_over(self, table_name: str, schema_name: str) -> DataFrame:
        table = self.store.table(table_name)
        return (
            table.read()
            if table.exists()
            else create_local_df(self.spark, [], SCHEMAS[schema_name])
        )

    def _path(self, run_id: str, artifact: str) -> str:
        return self.store.path(f"runs/{run_id}/{artifact}")
