"""Jobs that prepare the model input, and train, log and audit the three classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from plumbline.models.linear import coefficient_table
from plumbline.models.preparation import WEIGHT, fit_scaler, with_balanced_weights
from plumbline.models.registry import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    TrainingConfig,
    Registry,
    Run,
    predict,
)
from plumbline.operators import explanation, splitting
from plumbline.operators.fairness import group_error_rates
from plumbline.operators.features import count_excluded_rows, to_model_rows
from plumbline.operators.joins import union_with_source
from plumbline.operators.metrics import classification_report
from plumbline.operators.splitting import IS_TEST, IS_TRAIN, SPLIT
from plumbline.plans import inputs
from plumbline.plans.refresh import build_gold, build_silver
from plumbline.schema import GROUP, ID, LABEL
from plumbline.session import run_concurrently
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import materialize

_PREDICTIONS_SCHEMA = (
    "id bigint, race string, label int, probability double, prediction int"
)
_AUDIT_SCHEMA = """
    run_name string, race string, n bigint, positives bigint, fp bigint, fn bigint, fpr double,
    fnr double, roc_auc double, f1 double, chosen boolean"""


def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the nine-feature model input from Gold, and report how many rows were excluded."""
    gold = materialize(inputs.gold(spark, data_dir))
    Store(spark, out_dir).report(model_rows=count_excluded_rows(gold))
    return to_model_rows(gold)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the model input, stratified by label."""
    return inputs.load_split_rows(spark, data_dir, [ID, LABEL, GROUP])


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and positive rate of the training and test sets."""
    return splitting.split_summary(inputs.load_split_rows(spark, data_dir, [ID, LABEL]))


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a standard scaler on the training set only, save it, and apply it to both splits."""
    split_df = inputs.load_split_rows(spark, data_dir)
    scaler = fit_scaler(split_df.filter(IS_TRAIN))
    Store(spark, out_dir).table("scaler").replace(scaler.to_frame(spark))
    return split_df.select(
        ID,
        SPLIT,
        *[z_score.alias(name) for name, z_score in scaler.scaled("z_").items()]
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that both classes have the same total weight."""
    train_df = inputs.load_split_rows(spark, data_dir, [ID, LABEL]).filter(IS_TRAIN)
    return with_balanced_weights(train_df).select(ID, LABEL, WEIGHT)


def train_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, log and save the class-balanced logistic regression, and return its coefficients."""
    run = _train(spark, data_dir, out_dir, LOGISTIC)
    return coefficient_table(spark, run.model if run else None)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on the training set; predict test probabilities and classes."""
    split_df = inputs.load_split_rows(spark, data_dir)
    model = LOGISTIC.train(splitting.train_cells(split_df))
    return (
        predict(model, split_df.filter(IS_TEST))
        if model
        else create_local_df(spark, [], _PREDICTIONS_SCHEMA)
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, log and save the class-balanced, 200-tree random forest, and score the test set."""
    run = _train(spark, data_dir, out_dir, FOREST)
    return run.predictions if run else create_local_df(spark, [], _PREDICTIONS_SCHEMA)


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, log and save 200 unweighted gradient-boosted trees, and score the test set."""
    run = _train(spark, data_dir, out_dir, BOOSTING)
    return run.predictions if run else create_local_df(spark, [], _PREDICTIONS_SCHEMA)


def train_and_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train all three classifiers on the Gold table, and compare their holdout errors by group.

    Gold is built first if it does not exist. The logistic model is always chosen, regardless of
    rank, because its scores can be explained per feature. Those explanations are also written.
    """
    lake = Lakehouse(spark, out_dir)
    if not lake.table("gold").exists():
        load_no = lake.next_load()
        build_gold(
            lake,
            build_silver(lake, inputs.read_screenings(spark, data_dir), load_no),
            load_no,
        )
    split_df = splitting.stratified_split(
        to_model_rows(lake.read("gold").filter(isnotnull(ID)))
    )
    train_model = partial(
        Registry(lake).train, splitting.train_cells(split_df), split_df.filter(IS_TEST)
    )

    def train_and_explain() -> Run | None:
        run = train_model(LOGISTIC)
        explanation_reports = _explain_chosen_model(run, split_df) if run else {}
        lake.report(
            split_summary=splitting.split_summary(split_df), **explanation_reports
        )
        return run

    training_results = run_concurrently(
        spark,
        train_and_explain,
        partial(train_model, FOREST),
        partial(train_model, BOOSTING),
    )
    runs = {run.name: run for run in training_results if run}
    if not runs:
        return create_local_df(spark, [], _AUDIT_SCHEMA)

    predictions = union_with_source(
        "run_name", {name: run.predictions for name, run in runs.items()}
    )
    lake.report(classification=classification_report(predictions, ["run_name"]))
    return union_with_source(
        "run_name", {name: _audit_run(run) for name, run in runs.items()}
    )


def _train(
    spark: SparkSession, data_dir: str, out_dir: str | None, recipe: TrainingConfig
) -> Run | None:
    registry = Registry(Store(spark, out_dir))
    return registry.train_on_split(inputs.load_split_rows(spark, data_dir), recipe)


def _explain_chosen_model(run: Run, split_df: DataFrame) -> dict[str, DataFrame]:
    model = explanation.compute_background(split_df.filter(IS_TRAIN)).centre(run.model)
    test_df = split_df.filter(IS_TEST)
    return {
        "chosen_error_rates": group_error_rates(run.predictions),
        "chosen_contributions": explanation.contributions(test_df, model),
        "chosen_importance": explanation.feature_importance(
            test_df, {run.run_id: model}
        ),
        "chosen_waterfall": explanation.waterfall(test_df.orderBy(ID).limit(1), model),
    }


def _audit_run(run: Run) -> DataFrame:
    return group_error_rates(run.predictions).select(
        GROUP,
        "n",
        expr("fn + tp AS positives"),
        "fp",
        "fn",
        "fpr",
        "fnr",
        lit(run.roc_auc).cast("double").alias("roc_auc"),
        lit(run.f1).alias("f1"),
        lit(run.name == LOGISTIC.name).alias("chosen"),
    )
