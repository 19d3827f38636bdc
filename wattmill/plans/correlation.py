"""Pairwise load correlation between plugs in the same household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_DAY
from wattmill.plans.readings import hourly_loads
from wattmill.sources.tables import read_table

# Plugs with unset clocks all start at the Unix epoch, so their 1970 hours would match spuriously.
_START_OF_1971 = 365 * SECONDS_PER_DAY
_HOUSEHOLD_KEYS = ["house_id", "household_id"]


def correlate_plugs(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly mean loads for each pair of plugs in a household.

    Only the ``n_hours`` in which both plugs report a load are used. The correlation is null if
    either load is constant over those hours. The self-join is keyed on household and hour, so
    neither a long history nor a high-volume plug causes skew.
    """
    hourly = hourly_loads(readings.filter(F.col("timestamp") >= _START_OF_1971))
    left, right = (
        hourly.withColumnsRenamed({"plug_id": f"plug_{side}", "mean_load": side})
        for side in "ab"
    )
    pairs = left.join(right, [*_HOUSEHOLD_KEYS, "hour_start"]).filter(
        F.col("plug_a") < F.col("plug_b")
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    clamped = F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    return pairs.groupBy(*_HOUSEHOLD_KEYS, "plug_a", "plug_b").agg(
        F.count("*").alias("n_hours"), F.when(both_vary, clamped).alias("correlation")
    )


def household_plug_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly load correlation for each pair of plugs in a household."""
    return correlate_plugs(read_table(spark, data_dir, "readings"))
