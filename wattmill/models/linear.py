"""Ordinary least squares fitted in a single aggregation pass.

MLlib's solver falls back to an iterative approximation when features are collinear, which is the
normal case for trials with two settings. Solving the small system directly keeps fitted values exact.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative singular value cutoff below which the standardised features are treated as collinear.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per feature column."""

    intercept: float
    slopes: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], target: str) -> "LinearModel":
        """Regress ``target`` on ``features``, which must be finite. Constant features get slope 0."""
        columns = [*features, target]
        means, covariances, has_variance = df.agg(
            F.array(*map(F.avg, columns)),
            F.array(
                *(F.array(*(F.covar_pop(x, y) for y in columns)) for x in features)
            ),
            F.array(*(F.min(name) < F.max(name) for name in features)),
        ).first()
        if means[-1] is None:
            return cls(0.0, dict.fromkeys(features, 0.0))

        slopes = np.zeros(len(features))
        active_indices = np.flatnonzero(has_variance)
        if active_indices.size:
            moments = np.array(covariances)[active_indices]
            scale = np.sqrt(np.diag(moments[:, active_indices]))
            correlations = moments[:, active_indices] / np.outer(scale, scale)
            solution, *_ = np.linalg.lstsq(
                correlations, moments[:, -1] / scale, _RANK_TOLERANCE
            )
            slopes[active_indices] = solution / scale
        return cls(
            float(means[-1] - slopes @ means[:-1]), dict(zip(features, slopes.tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        coefficients = spark.read.parquet(path).first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients as a single-row Parquet table."""
        coefficients = {"intercept": self.intercept, **self.slopes}
        columns = [F.lit(value).alias(name) for name, value in coefficients.items()]
        spark.range(1, numPartitions=1).select(columns).write.parquet(path)

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))
