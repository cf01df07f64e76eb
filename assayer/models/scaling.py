"""Standard scaling using the population standard deviation, and PCA on standardized columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_pop, when

from assayer.functions.batches import create_small_dataframe
from assayer.functions.columns import named, nan_to_null, weighted_sum
from assayer.models.base import Learner, Step
from assayer.models.passes import compute_moments


@dataclass(eq=False)
class StandardScalerModel(Step):
    """Adds `scaled`, an array of standardized values. Missing values stay null and constant columns scale to 0."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled = []
        for name, mean, stddev in zip(
            self.columns, self.means, self.deviations, strict=True
        ):
            value = nan_to_null(named(name))
            scaled.append(
                (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)
            )
        return df.withColumn("scaled", array(*scaled))


@dataclass(eq=False)
class StandardScaler(Learner):
    """Computes each column's mean and population standard deviation, ignoring missing values per column."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        values = [nan_to_null(named(name)) for name in self.columns]
        stddevs = [
            when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
            for value in values
        ]
        return StandardScalerModel(
            self.columns, *df.agg(array(*map(avg, values)), array(*stddevs)).first()
        )


@dataclass(eq=False)
class PCAModel(Step):
    """Projects the standardized columns onto the principal `axes`, adding `pc_1`, `pc_2`, etc."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    axes: Sequence[Sequence[float]]
    variances: Sequence[float]

    @property
    def components(self) -> list[str]:
        """The output column names."""
        return [f"pc_{index}" for index in range(1, len(self.axes) + 1)]

    def _transform(self, df: DataFrame) -> DataFrame:
        weights = np.array(self.axes) * [
            1 / stddev if stddev else 0.0 for stddev in self.deviations
        ]
        projections = [
            weighted_sum(self.columns, row, -row @ self.means) for row in weights
        ]
        return df.withColumns(dict(zip(self.components, projections, strict=True)))

    def variance_table(self, spark: SparkSession, target: float = 0.9) -> DataFrame:
        """Return the explained variance ratios. `needed` flags the fewest components that together reach `target`."""
        total_variance = sum(self.variances)
        ratios = (
            [variance / total_variance for variance in self.variances]
            if total_variance
            else []
        )
        rows = [
            (
                component,
                ratio,
                sum(ratios[:component]),
                sum(ratios[: component - 1]) < target,
            )
            for component, ratio in enumerate(ratios, start=1)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "component int, variance_share double, cumulative_share double, needed boolean",
        )


@dataclass(eq=False)
class PCA(Learner):
    """Fits the top `k` principal components, each oriented so that its largest-magnitude loading is positive."""

    columns: Sequence[str]
    k: int

    def _fit(self, df: DataFrame) -> PCAModel:
        moments = compute_moments(df, self.columns)
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        axes = [
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
            for axis in eigenvectors.T[::-1][: self.k]
        ]
        scaling_stats = moments.means.tolist(), moments.deviations.tolist()
        return PCAModel(
            self.columns, *scaling_stats, axes, eigenvalues[::-1].clip(0).tolist()
        )
