"""Feature scaling and class weighting."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from plumbline.functions.columns import as_column, sql_double
from plumbline.kernels.moments import Moments
from plumbline.kernels.samples import as_matrix, own_cells
from plumbline.schema import CLASS_COUNT_COLUMNS, FEATURES, LABEL
from plumbline.sources.tables import create_local_df

WEIGHT = "weight"


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. Constant features get a scale of 1."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def scaled(self, prefix: str = "") -> dict[str, Column]:
        """Return a standardised column for each feature, keyed by `prefix` plus its name."""
        return {
            prefix + name: expr(f"({name} - {sql_double(mean)}) / {sql_double(scale)}")
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        }

    def with_unscaled(self, names: Sequence[str]) -> "Scaler":
        """Return a copy with additional features that pass through unscaled."""
        means = (0.0,) * len(names)
        scales = (1.0,) * len(names)
        return Scaler(
            (*self.features, *names), self.means + means, self.scales + scales
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the scaler to a DataFrame for storage, with one row per feature."""
        rows = zip(self.features, self.means, self.scales, strict=True)
        return create_local_df(
            spark, rows, "feature string, feature_mean double, feature_scale double"
        )


@dataclass(frozen=True)
class TrainingSummary:
    """Training set statistics needed before fitting: the class counts and the scaler."""

    positives: int
    negatives: int
    scaler: Scaler

    @classmethod
    def of(cls, moments: Moments, features: Sequence[str]) -> "TrainingSummary":
        """Build a summary from precomputed moments."""
        means = tuple(moments.means.tolist())
        scales = tuple(moments.scales.tolist())
        return cls(
            moments.positives, moments.negatives, Scaler(tuple(features), means, scales)
        )

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return self.positives + self.negatives

    @property
    def has_both_labels(self) -> bool:
        """Whether the training set contains both positive and negative rows."""
        return self.positives > 0 and self.negatives > 0

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """The (positive, negative) row weights that give both classes the same total weight."""
        class_counts = (self.positives, self.negatives)
        num_classes = sum(count > 0 for count in class_counts)
        return tuple(
            self.rows / (num_classes * count) if count else 0.0
            for count in class_counts
        )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler on `df`, ignoring labels."""
    cells = df.groupBy(*features).agg(
        F.count("*").alias("positives"), lit(0).alias("negatives")
    )
    return summarize_cells(cells, features).scaler


def with_balanced_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Add a `weight` column that has the same total for every class and sums to the row count."""
    class_counts = dict(df.groupBy(label_col).count().collect())
    class_total = sum(class_counts.values()) / max(len(class_counts), 1)
    weights = [
        when(as_column(label_col) == label, class_total / n)
        for label, n in class_counts.items()
    ]
    return df.withColumn(WEIGHT, coalesce(*weights, lit(None).cast("double")))


def summarize_cells(
    cells: DataFrame, features: Sequence[str] = FEATURES
) -> TrainingSummary:
    """Compute the training summary of the rows aggregated in `cells`."""
    moments = sample_moments(cells.withColumn("_all", lit(0)), "_all", features)
    empty_moments = Moments(0, 0, np.zeros(len(features)), np.zeros(len(features)))
    return TrainingSummary.of(moments.get(0, empty_moments), features)


def sample_moments(
    cells: DataFrame, sample_col: str, features: Sequence[str] = FEATURES
) -> dict[object, Moments]:
    """Compute each sample's moments in a single pass. `sample_col` must have low cardinality."""
    columns = [*CLASS_COUNT_COLUMNS, *features]

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = {}
        for batch in batches:
            key_type = batch[sample_col].type
            for key, matrix in own_cells(batch[sample_col], as_matrix(batch, columns)):
                moments = Moments.of(matrix[:, 2:], matrix[:, 0], matrix[:, 1])
                partials[key] = (
                    partials[key].merged(moments) if key in partials else moments
                )
        if partials:
            stats = dict(zip(Moments._fields, map(list, zip(*partials.values()))))
            yield pa.record_batch(
                {sample_col: pa.array(list(partials), key_type), **stats}
            )

    schema = f"""{sample_col} {dict(cells.dtypes)[sample_col]}, positives bigint, negatives bigint,
        means array<double>, squares array<double>"""
    totals = {}
    for key, *stats in (
        cells.select(sample_col, *columns)
        .mapInArrow(compute_partial_moments, schema)
        .collect()
    ):
        moments = Moments(*stats[:2], *map(np.array, stats[2:]))
        totals[key] = totals[key].merged(moments) if key in totals else moments
    return totals
