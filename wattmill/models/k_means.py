"""k-means clustering over an array column, with every full-data pass running in Spark.

Centres are initialised with k-means|| (Bahmani et al., 2012): a few passes sample candidates in
proportion to cost, each row adds its weight to its nearest candidate, and the weighted candidates
are reduced to k. The last step uses multiple restarts because a single run, as in MLlib's KMeans,
often ends about 25% above the minimum cost.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.stats import uniform_hash
from wattmill.session import materialize

SEEDING_PASSES = 3
CANDIDATES_PER_CLUSTER = 6
SEEDING_ATTEMPTS = 30
SEEDING_ITERATIONS = 10

# Convergence threshold: stop once no centre coordinate changes by more than this.
TOLERANCE = 1e-3

# Squared distances below this are treated as rounding error.
_EPSILON = 1e-20


class Clustering(NamedTuple):
    """Rows with their ``cluster`` and ``distance`` to its mean, plus each cluster's size and mean."""

    rows: DataFrame
    sizes: list[int]
    means: list[list[float]]


def k_means(df: DataFrame, features_col: str, k: int, seed: int) -> Clustering:
    """Assign rows to ``k`` clusters, or one per distinct point if there are fewer than ``k``."""
    if k < 1:
        raise ValueError(f"there must be at least one cluster, not {k}")
    point = F.col(features_col)
    points_df = materialize(
        df.groupBy(point.alias("point")).agg(F.count("*").alias("weight"))
    )
    candidates = _sample_points(points_df, F.lit(1.0), 1, seed)
    if not candidates:
        return Clustering(
            df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)}), [], []
        )
    for pass_no in range(1, SEEDING_PASSES + 1):
        candidates += _sample_points(
            points_df, _cost(candidates), CANDIDATES_PER_CLUSTER * k, seed + pass_no
        )

    centres = _reduce_candidates(
        *_cluster_means(points_df, candidates), k, seed
    ).tolist()
    while True:
        sizes, means = _cluster_means(points_df, centres)
        if len(means) == len(centres) and np.abs(means - centres).max() <= TOLERANCE:
            break
        centres = means.tolist()
        if len(centres) < k:
            centres += _sample_points(points_df, _cost(centres), k - len(centres), seed)

    assigned_df = df.withColumn("cluster", _nearest_centre(point, centres)["cluster"])
    distance = F.sqrt(
        _squared_distance(point, _centres_literal(means.tolist())[F.col("cluster")])
    )
    return Clustering(
        assigned_df.withColumn("distance", distance), sizes.tolist(), means.tolist()
    )


def sum_of_squares(vector: Column) -> Column:
    """Return the squared L2 norm of an array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _sample_points(
    points_df: DataFrame, cost: Column, n_samples: int, seed: int
) -> list[list[float]]:
    """Sample up to ``n_samples`` points without replacement, in proportion to weight times cost."""
    costs_df = points_df.withColumn("cost", cost)
    exponential_draw = -F.log(uniform_hash(F.lit(seed), F.col("point")))
    sampling_key = F.when(
        F.col("cost") > _EPSILON, exponential_draw / (F.col("weight") * F.col("cost"))
    )
    sampled_rows = (
        costs_df.withColumn("finish", sampling_key)
        .orderBy(F.asc_nulls_last("finish"))
        .take(n_samples)
    )
    return [row.point for row in sampled_rows if row.finish is not None]


def _cluster_means(
    points_df: DataFrame, centres: list[list[float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Assign points to the nearest centre and return each non-empty cluster's total weight and mean."""
    point, weight = F.col("point"), F.col("weight")
    mean = F.array(
        [F.sum(point[dim] * weight) / F.sum(weight) for dim in range(len(centres[0]))]
    )
    assigned_df = points_df.withColumn(
        "cluster", _nearest_centre(point, centres)["cluster"]
    )
    _, sizes, means = zip(
        *sorted(assigned_df.groupBy("cluster").agg(F.sum(weight), mean).collect())
    )
    return np.array(sizes), np.array(means)


def _cost(centres: list[list[float]]) -> Column:
    return _nearest_centre(F.col("point"), centres)["cost"]


def _nearest_centre(point: Column, centres: list[list[float]]) -> Column:
    def to_cost_struct(centre: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(point, centre).alias("cost"), index.alias("cluster")
        )

    return F.array_min(F.transform(_centres_literal(centres), to_cost_struct))


def _squared_distance(point: Column, centre: Column) -> Column:
    return sum_of_squares(F.zip_with(point, centre, lambda x, y: x - y))


def _centres_literal(centres: list[list[float]]) -> Column:
    return F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")


def _reduce_candidates(
    weights: np.ndarray, points: np.ndarray, k: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def weighted_costs(centres: np.ndarray) -> np.ndarray:
        return weights * squared_distances(centres).min(axis=1)

    def run_local_k_means() -> np.ndarray:
        centres = rng.choice(points, 1, p=weights / weights.sum())
        while len(centres) < k and (costs := weighted_costs(centres)).any():
            centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])
        for _ in range(SEEDING_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    return min(
        (run_local_k_means() for _ in range(SEEDING_ATTEMPTS)),
        key=lambda centres: weighted_costs(centres).sum(),
    )
