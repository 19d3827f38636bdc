"""Per-plug load distributions: summary statistics, outliers, robust means and power levels."""

from math import inf
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.stats import normal_cdf
from wattmill.operators.percentiles import describe_groups
from wattmill.operators.refinement import Refinement, refine
from wattmill.operators.scores import with_z_scores
from wattmill.plans.readings import loads
from wattmill.schemas import PLUG_KEYS
from wattmill.sources.tables import read_table


def describe_loads(readings: DataFrame) -> DataFrame:
    """Compute per-plug load count, mean, sample stddev, min, max and exact upper percentiles."""
    return describe_groups(loads(readings), PLUG_KEYS, "value").withColumnsRenamed(
        {
            "n": "n_loads",
            "mean": "mean_load",
            "sd": "sd_load",
            "least": "min_load",
            "greatest": "max_load",
        }
    )


def find_load_outliers(readings: DataFrame, probability: float = 0.99) -> DataFrame:
    """Return loads above the given quantile of a normal distribution fitted per plug.

    ``z`` is the load's z-score within its plug, and ``cdf`` is the standard normal CDF at ``z``.
    """
    z = F.col("z")
    scored = with_z_scores(loads(readings), PLUG_KEYS, "value")
    outliers = scored.filter(z > NormalDist().inv_cdf(probability))
    return outliers.select(
        *PLUG_KEYS, "id", "timestamp", "value", z, normal_cdf(z).alias("cdf")
    )


def clip_loads(
    readings: DataFrame, n_sigma: float = 3.0, max_iter: int = 10
) -> DataFrame:
    """Compute each plug's mean load after sigma clipping.

    Each iteration permanently drops loads more than ``n_sigma`` sample standard deviations from the
    mean of the remaining loads. Stops when nothing is dropped or after ``max_iter`` iterations.
    """

    def build_moment_terms(state: Column, value: Column) -> dict[str, Column]:
        mask = value.between(state["lower"], state["upper"]).cast("double")
        deviation = value - state["mean"]
        return {
            "n": mask,
            "total": mask * value,
            "squares": mask * deviation * deviation,
        }

    def update_bounds(state: Column, sums: Column) -> dict[str, Column]:
        n = sums["n"].cast("bigint")
        mean = F.try_divide(sums["total"], n)
        # The sum of squares is centered on the previous mean. If a spike skewed that mean too far,
        # the variance loses precision, so defer clipping to the next pass.
        bias = n * (mean - state["mean"]) ** 2
        can_clip = 2 * bias <= sums["squares"]
        margin = F.when(
            can_clip, F.sqrt(F.try_divide(sums["squares"] - bias, n - 1)) * n_sigma
        )
        n_iter = state["n_cuts"] + (n < state["n_kept"]).cast("int")
        return {
            "lower": F.greatest(state["lower"], mean - margin),
            "upper": F.least(state["upper"], mean + margin),
            "mean": mean,
            "n_loads": F.greatest(state["n_loads"], n),
            "n_kept": n,
            "n_cuts": n_iter,
            "has_cut": can_clip,
            "done": (state["has_cut"] & (n == state["n_kept"]))
            | (n <= 1)
            | (n_iter == max_iter),
        }

    initial_state = {
        "lower": F.lit(-inf),
        "upper": F.lit(inf),
        "mean": F.lit(0.0),
        "n_loads": F.lit(0).cast("bigint"),
        "n_kept": F.lit(0).cast("bigint"),
        "n_cuts": F.lit(0),
        "has_cut": F.lit(False),
        "done": F.lit(False),
    }
    clipping = Refinement(
        initial_state, build_moment_terms, update_bounds, max_passes=2 * max_iter + 1
    )
    return (
        refine(loads(readings), PLUG_KEYS, "value", clipping)
        .select(*PLUG_KEYS, "n_loads", "n_kept", "mean", "n_cuts")
        .withColumnsRenamed({"mean": "clipped_load", "n_cuts": "n_rounds"})
    )


def split_power_levels(readings: DataFrame, max_iter: int = 20) -> DataFrame:
    """Estimate standby and running levels by two-means thresholding for plugs with varying load.

    The threshold starts at the plug's mean load. Each iteration sets it to the midpoint of the two
    cluster means (loads at or below the threshold, and loads above it). Stops when the assignments
    converge or after ``max_iter`` iterations.
    """

    def build_cluster_terms(state: Column, value: Column) -> dict[str, Column]:
        is_low = (value <= state["threshold"]).cast("double")
        is_high = (value > state["threshold"]).cast("double")
        return {
            "n_low": is_low,
            "low": is_low * value,
            "n_high": is_high,
            "high": is_high * value,
        }

    def update_threshold(state: Column, sums: Column) -> dict[str, Column]:
        standby = F.try_divide(sums["low"], sums["n_low"])
        running = F.try_divide(sums["high"], sums["n_high"])
        done = (sums["n_high"] == state["n_high"]) | (state["n_moves"] == max_iter)
        # The initial threshold puts every load in the low cluster, so its mean is the plug's mean.
        midpoint = F.coalesce((standby + running) / 2, standby, running)
        return {
            "threshold": F.when(done, state["threshold"]).otherwise(midpoint),
            "standby_load": standby,
            "running_load": running,
            "running_share": sums["n_high"] / (sums["n_low"] + sums["n_high"]),
            "n_high": sums["n_high"],
            "n_moves": state["n_moves"] + 1,
            "done": done,
        }

    level_cols = ["standby_load", "running_load", "running_share"]
    initial_state = {
        "threshold": F.lit(inf),
        **dict.fromkeys(level_cols, F.lit(0.0)),
        "n_high": F.lit(-1.0),
        "n_moves": F.lit(-1),
        "done": F.lit(False),
    }
    two_means = Refinement(
        initial_state, build_cluster_terms, update_threshold, max_passes=max_iter + 2
    )
    power_levels = refine(loads(readings), PLUG_KEYS, "value", two_means).dropna(
        subset=level_cols
    )
    return power_levels.select(*PLUG_KEYS, "threshold", *level_cols)


def plug_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics for each plug's load."""
    return describe_loads(read_table(spark, data_dir, "readings"))


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loads above the 99th percentile of their plug's fitted normal distribution."""
    return find_load_outliers(read_table(spark, data_dir, "readings"))


def plug_clipped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plug's sigma-clipped mean load."""
    return clip_loads(read_table(spark, data_dir, "readings"))


def plug_power_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plug's standby load, running load and share of loads in the running state."""
    return split_power_levels(read_table(spark, data_dir, "readings"))
