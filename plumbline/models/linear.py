"""Linear risk models, scored with column expressions on both batch and streaming DataFrames."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, inline, nanvl, try_element_at

from plumbline.functions.columns import typed_literal, sql_double
from plumbline.functions.numbers import sigmoid
from plumbline.models.preparation import Scaler
from plumbline.schema import FEATURES, PROBABILITY, RUN
from plumbline.sources.tables import SCHEMAS, create_local_df

MARGIN = "margin"

_PARAMETERS_SCHEMA = """array<struct<
    _name string, means array<double>, scales array<double>, coefs array<double>, intercept double
>>"""


@dataclass(frozen=True)
class LinearModel:
    """A model with log-odds = intercept + sum(coef * (value - mean) / scale) over its features."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefs: tuple[float, ...]
    intercept: float

    @classmethod
    def from_fit(cls, scaler: Scaler, parameters: Sequence[float]) -> "LinearModel":
        """Build a model from the scaled features' coefficients followed by the intercept."""
        *coefs, intercept = map(float, parameters)
        return cls(
            scaler.features, scaler.means, scaler.scales, tuple(coefs), intercept
        )

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Build a model from a row of the saved models table."""
        return cls(
            *map(tuple, (row.features, row.means, row.scales, row.coefs)), row.intercept
        )

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to the log-odds, normalising -0.0 to 0.0."""
        return {name: expr(f"{term} + 0D") for name, term in self._terms().items()}

    def margin(self) -> Column:
        """Return the log-odds of label 1."""
        return expr(" + ".join([sql_double(self.intercept), *self._terms().values()]))

    def probability(self) -> Column:
        """Return the probability of label 1, defined for any finite feature values."""
        # If extreme values overflow to both +inf and -inf, recompute the sum at a smaller scale.
        downscaled_sum = " + ".join(
            f"{name} * 1e-300D * {sql_double(coef)} / {sql_double(scale)}"
            for name, coef, scale in zip(
                self.features, self.coefs, self.scales, strict=True
            )
        )
        return sigmoid(nanvl(self.margin(), expr(f"({downscaled_sum}) * 1e300D")))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `probability` column."""
        return df.withColumn(PROBABILITY, self.probability())

    def centred_on(self, means: Sequence[float]) -> "LinearModel":
        """Return an equivalent, recentred model whose intercept is the margin at `means`."""
        shifts = zip(self.coefs, means, self.means, self.scales, strict=True)
        offset = math.fsum(
            coef * (new - old) / scale for coef, new, old, scale in shifts
        )
        return replace(self, means=tuple(means), intercept=self.intercept + offset)

    def _terms(self) -> dict[str, str]:
        parameters = zip(
            self.features, self.means, self.scales, self.coefs, strict=True
        )
        return {
            name: f"{sql_double(coef)} * ({name} - {sql_double(mean)}) / {sql_double(scale)}"
            for name, mean, scale, coef in parameters
        }


def load_model(saved_models: DataFrame, run_id: str) -> LinearModel:
    """Load the model saved under `run_id`, including its scaling parameters."""
    row = saved_models.filter(col(RUN) == run_id).first()
    if row is None:
        raise LookupError(f"No model is saved under run id {run_id!r}")
    return LinearModel.from_row(row)


def load_models(saved_models: DataFrame) -> dict[str, LinearModel]:
    """Collect all saved models, keyed by run id. Each model is only a few dozen numbers."""
    return {row[RUN]: LinearModel.from_row(row) for row in saved_models.collect()}


def models_to_frame(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Convert models keyed by run id to a DataFrame with the saved models schema."""
    rows = [(run_id, *astuple(model)) for run_id, model in models.items()]
    return create_local_df(spark, rows, SCHEMAS["saved_models"])


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per feature and one for the intercept, or no rows if `model` is None."""
    terms = []
    if model:
        terms += zip(
            model.features, model.coefs, model.means, model.scales, strict=True
        )
        terms.append(("intercept", model.intercept, None, None))
    schema = "term string, coef double, feature_mean double, feature_scale double"
    return create_local_df(spark, terms, schema).selectExpr(
        "term", "coef", "exp(coef) AS odds_ratio", "feature_mean", "feature_scale"
    )


def score_with_models(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    model_col: str = RUN,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score every row with every model in a single scan.

    Returns one row per input row and model, adding the model name in `model_col`, `margin` and
    `probability`.
    """
    return _apply_models(
        df,
        typed_literal(_models_to_records(models, features), _PARAMETERS_SCHEMA),
        model_col,
        features,
    )


def score_by_sample(
    df: DataFrame,
    models: Mapping[object, Mapping[str, LinearModel]],
    sample_col: str,
    model_col: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Like `score_with_models`, but look up models by `sample_col`, dropping rows that have none."""
    records = {
        str(key): _models_to_records(sample_models, features)
        for key, sample_models in models.items()
    }
    by_sample = typed_literal(records, f"map<string, {_PARAMETERS_SCHEMA}>")
    return _apply_models(
        df,
        try_element_at(by_sample, col(sample_col).cast("string")),
        model_col,
        features,
    )


def _models_to_records(
    models: Mapping[str, LinearModel], features: Sequence[str]
) -> list[dict]:
    if any(model.features != tuple(features) for model in models.values()):
        raise ValueError(
            f"Models that are applied together must all use {list(features)}"
        )
    return [{"_name": name, **asdict(model)} for name, model in models.items()]


def _apply_models(
    df: DataFrame, models: Column, model_col: str, features: Sequence[str]
) -> DataFrame:
    terms = [
        f"coefs[{i}] * ({f} - means[{i}]) / scales[{i}]" for i, f in enumerate(features)
    ]
    margin = expr(" + ".join(["intercept", *terms]))
    return (
        df.select("*", inline(models))
        .select(*df.columns, col("_name").alias(model_col), margin.alias(MARGIN))
        .withColumn(PROBABILITY, sigmoid(MARGIN))
    )
