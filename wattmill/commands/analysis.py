"""Commands that run a named query, a model or the word count."""

from typing import Literal

from pyspark.sql import SparkSession

from wattmill.catalog import QUERIES
from wattmill.jobs.words import write_word_counts
from wattmill.models.anomalies import DEFAULT_THRESHOLD, score_days
from wattmill.models.forecast import DEFAULT_TRAIN_BEFORE, forecast_hour, forecast_loads
from wattmill.models.linear import LinearModel
from wattmill.models.profiles import DEFAULT_CLUSTERS, cluster_profiles
from wattmill.sinks.console import print_rows
from wattmill.sources.tables import read_readings
from wattmill.sources.text import read_lines


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data_dir: str,
    output: str | None = None,
) -> None:
    """Run a named query on a data directory, and print the result or write it as Parquet."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        print_rows(result_df)


def forecast(
    spark: SparkSession,
    readings: str,
    output: str,
    train_before: int = DEFAULT_TRAIN_BEFORE,
) -> None:
    """Train an hour-ahead load model on data before a cutoff, and forecast the holdout period."""
    result = forecast_loads(
        read_readings(spark, readings), f"{output}/model", train_before
    )
    result.hours.write.parquet(f"{output}/forecasts")


def predict(
    spark: SparkSession, readings: str, model: str, hour: int, output: str
) -> None:
    """Use a saved model to forecast each plug's load for the hour starting at an epoch second."""
    linear_model = LinearModel.load(spark, model)
    forecast_hour(read_readings(spark, readings), linear_model, hour).write.parquet(
        output
    )


def anomalies(
    spark: SparkSession,
    readings: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Compute daily anomaly scores per plug, and flag the days above a threshold."""
    score_days(read_readings(spark, readings), threshold).write.parquet(output)


def cluster(
    spark: SparkSession, readings: str, output: str, n_clusters: int = DEFAULT_CLUSTERS
) -> None:
    """Cluster plugs by daily load profile, and write the centroids and cluster assignments."""
    plugs_df = cluster_profiles(
        read_readings(spark, readings), f"{output}/centres", n_clusters
    )
    plugs_df.write.parquet(f"{output}/plugs")


def word_count(spark: SparkSession, text_files: str, output: str) -> None:
    """Count the space-separated words in text files."""
    write_word_counts(read_lines(spark, text_files), output)


COMMANDS = [query, forecast, predict, anomalies, cluster, word_count]
