"""Cluster plugs by their normalised daily load profile, independent of wattage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.clock import hour_of_day
from wattmill.models.k_means import k_means, sum_of_squares
from wattmill.plans.readings import loads
from wattmill.schemas import PLUG_KEYS
from wattmill.session import new_output_path, materialize
from wattmill.sources.tables import create_local_dataframe, read_table

DEFAULT_CLUSTERS = 6

# A meaningful profile needs at least MIN_LOADS load readings and a mean above MIN_MEAN_WATTS.
MIN_LOADS = 24
MIN_MEAN_WATTS = 1.0

_HOURS = 24
_CENTRES_SCHEMA = "cluster int, n_plugs bigint, mean_profile array<double>"


def daily_profiles(readings_df: DataFrame) -> DataFrame:
    """Compute each plug's ``profile``: the L2-normalised vector of mean load per UTC hour of day.

    Hours with no load readings are imputed with the plug's overall mean.
    """
    value = F.col("value")
    hour = F.col("hour")
    mean = F.avg("value")
    hourly_means = F.array(
        [F.coalesce(F.avg(F.when(hour == h, value)), mean) for h in range(_HOURS)]
    )
    return (
        loads(readings_df)
        .withColumn("hour", hour_of_day(F.col("timestamp")))
        .groupBy(PLUG_KEYS)
        .agg(
            F.count("*").alias("n_loads"),
            mean.alias("mean"),
            hourly_means.alias("watts"),
        )
        .filter((F.col("n_loads") >= MIN_LOADS) & (F.col("mean") > MIN_MEAN_WATTS))
        .withColumn("length", F.sqrt(sum_of_squares(F.col("watts"))))
        .select(
            *PLUG_KEYS,
            F.transform("watts", lambda load: load / F.col("length")).alias("profile")
        )
    )


def cluster_profiles(
    readings_df: DataFrame,
    centres_path: str,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Cluster the profiles with k-means and save each cluster's size and mean profile.

    Returns each plug's ``profile``, its ``cluster`` and its ``distance`` from that cluster's mean.
    """
    profiles_df = materialize(daily_profiles(readings_df))
    clustered_df, sizes, means = k_means(profiles_df, "profile", n_clusters, seed)
    centres = [
        (cluster, size, means[cluster]) for cluster, size in enumerate(sizes) if size
    ]
    create_local_dataframe(readings_df.sparkSession, centres, _CENTRES_SCHEMA).coalesce(
        1
    ).write.parquet(centres_path)
    return clustered_df


def plug_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plug's daily load profile and its assignment to one of six clusters."""
    readings_df = read_table(spark, data_dir, "readings")
    return cluster_profiles(readings_df, new_output_path(spark, "profile-centres"))
