"""Model explainability jobs. Holdout rows use the full training set as the SHAP background."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.models.registry import BOOSTING, FOREST, TrainingConfig
from plumbline.models.tree_explanation import compute_tree_shap
from plumbline.operators import explanation, sensitivity
from plumbline.operators.explanation import Background
from plumbline.operators.joins import union_with_source
from plumbline.operators.splitting import IS_TEST, IS_TRAIN, train_cells
from plumbline.operators.validation import FORM_RANGES
from plumbline.plans import inputs
from plumbline.schema import LABEL, PRIORS
from plumbline.session import run_concurrently
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import materialize

_TREE_CONTRIBUTIONS_SCHEMA = """
    id bigint, feature string, feature_value double, phi double, base_value double, unit string"""


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the served model's margin on each holdout row into per-feature SHAP values."""
    test_df, background = _load_holdout_and_background(spark, data_dir)
    return explanation.contributions(
        test_df, background.centre(inputs.load_saved_model(spark, data_dir))
    )


def shap_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's SHAP base value: its mean margin over the training set."""
    _, background = _load_holdout_and_background(spark, data_dir)
    return explanation.base_values(
        spark, inputs.saved_models(spark, data_dir), background
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean absolute SHAP value on the holdout set."""
    test_df, background = _load_holdout_and_background(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    centred_models = {
        run_id: background.centre(model) for run_id, model in models.items()
    }
    return explanation.feature_importance(test_df, centred_models)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdout SHAP values to one point per feature value, small enough to plot."""
    test_df, background = _load_holdout_and_background(spark, data_dir)
    model = background.centre(inputs.load_saved_model(spark, data_dir))
    return explanation.contribution_summary(test_df, model)


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate SHAP values from the base value to each holdout row's margin, largest first."""
    test_df, background = _load_holdout_and_background(spark, data_dir)
    return explanation.waterfall(
        test_df, background.centre(inputs.load_saved_model(spark, data_dir))
    )


def shap_group_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the score gaps between groups by feature, for cases with a negative label."""
    negatives = inputs.load_model_rows(spark, data_dir).filter(f"{LABEL} = 0")
    return explanation.decompose_group_gaps(
        negatives, inputs.load_saved_model(spark, data_dir)
    )


def request_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each valid request's score."""
    requests = inputs.load_valid_requests(spark, data_dir)
    return explanation.top_reasons(
        requests, inputs.load_saved_model(spark, data_dir), "request_id"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the served model's AUC when each feature is permuted across cases."""
    df = materialize(inputs.load_model_rows(spark, data_dir))
    return sensitivity.permutation_importance(
        df, inputs.load_saved_model(spark, data_dir)
    )


def counterfactual_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each high-risk case, find the maximum prior charge count that would score as low risk."""
    df = inputs.load_model_rows(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return sensitivity.counterfactual_priors(df, model, most=FORM_RANGES[PRIORS][1])


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of risk on age and on prior charges over the form's ranges."""
    df = inputs.load_model_rows(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    feature_ranges = {name: FORM_RANGES[name] for name in ("age", PRIORS)}
    return sensitivity.partial_dependence(df, model, feature_ranges)


def tree_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and boosted trees, and compute exact SHAP values per holdout row."""
    split_df = inputs.load_split_rows(spark, data_dir)
    cells = train_cells(split_df)

    def train_and_explain(config: TrainingConfig) -> DataFrame:
        if model := config.train(cells):
            return compute_tree_shap(split_df.filter(IS_TEST), model)
        return create_local_df(spark, [], _TREE_CONTRIBUTIONS_SCHEMA)

    forest_shap, boosting_shap = run_concurrently(
        spark, partial(train_and_explain, FOREST), partial(train_and_explain, BOOSTING)
    )
    return union_with_source(
        "run_name", {FOREST.name: forest_shap, BOOSTING.name: boosting_shap}
    )


def _load_holdout_and_background(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Background]:
    split_df = inputs.load_split_rows(spark, data_dir)
    return split_df.filter(IS_TEST), explanation.compute_background(
        split_df.filter(IS_TRAIN)
    )
