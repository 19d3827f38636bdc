"""Forecast each plug's mean load for the next hour.

The forecast is the plug's baseline load plus a learned linear combination of four features. Each
feature is a deviation from that baseline and is available before the hour begins. One linear model
is shared by all plugs, so those with little history benefit from the pooled data.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_HOUR, hour_of_day
from wattmill.models.linear import LinearModel
from wattmill.plans.readings import hour_start, loads
from wattmill.schemas import PLUG_KEYS
from wattmill.session import new_output_path, materialize
from wattmill.sources.tables import read_table

log = logging.getLogger(__name__)

# 2024-03-10 00:00 UTC.
DEFAULT_TRAIN_BEFORE = 1_710_028_800
MIN_TRAINING_HOURS = 24

FEATURE_COLUMNS = ["last_hour", "last_hour_low", "same_hour", "hours_around"]


class Forecast(NamedTuple):
    """Hourly forecasts for the holdout set, with the model and baseline RMSE."""

    hours: DataFrame
    model_error: float | None
    baseline_error: float | None


def build_hourly_features(readings_df: DataFrame, train_before: int) -> DataFrame:
    """Compute ``actual_load``, ``baseline_load`` (the training mean) and features per plug and hour.

    ``last_hour`` and ``last_hour_low`` are the mean and minimum load of the latest observed hour,
    decayed by its age. ``same_hour`` is the load at this hour on previous days; ``hours_around``
    also includes the adjacent hours. Plugs with too few training hours are dropped.
    """
    return _with_features(_observed_hours(readings_df), train_before)


def predict_loads(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_load`` for each hour and drop the feature columns."""
    predicted = F.col("baseline_load") + model.prediction()
    return features_df.withColumn("predicted_load", predicted).drop(*FEATURE_COLUMNS)


def forecast_loads(
    readings_df: DataFrame, model_path: str, train_before: int = DEFAULT_TRAIN_BEFORE
) -> Forecast:
    """Train on the hours before ``train_before``, save the model, and forecast all later hours."""
    actual = F.col("actual_load")
    is_training = F.col("hour_start") < train_before
    features_df = materialize(build_hourly_features(readings_df, train_before))
    train_df = features_df.filter(is_training).withColumn(
        "departure", actual - F.col("baseline_load")
    )
    model = LinearModel.fit(train_df, FEATURE_COLUMNS, "departure")
    model.save(readings_df.sparkSession, model_path)

    holdout_df = predict_loads(features_df.filter(~is_training), model)
    residuals = [actual - F.col("predicted_load"), actual - F.col("baseline_load")]
    rmse = holdout_df.agg(
        *(F.sqrt(F.avg(residual * residual)) for residual in residuals)
    ).first()
    log.info("held-out root mean squared error: model %s W, baseline %s W", *rmse)
    return Forecast(holdout_df, *rmse)


def forecast_hour(readings_df: DataFrame, model: LinearModel, hour: int) -> DataFrame:
    """Compute each plug's ``predicted_load`` for the hour starting at ``hour`` from earlier readings."""
    if hour % SECONDS_PER_HOUR:
        raise ValueError(f"{hour} is not the start of an hour")
    history_df = _observed_hours(readings_df.filter(F.col("timestamp") < hour))
    future_df = (
        history_df.select(PLUG_KEYS).distinct().withColumn("hour_start", F.lit(hour))
    )
    features_df = _with_features(
        history_df.unionByName(future_df, allowMissingColumns=True), train_before=hour
    )
    return predict_loads(features_df.filter(F.col("hour_start") == hour), model).drop(
        "actual_load"
    )


def _observed_hours(readings_df: DataFrame) -> DataFrame:
    grouped = loads(readings_df).groupBy(*PLUG_KEYS, hour_start())
    return grouped.agg(F.avg("value").alias("actual_load"), F.min("value").alias("low"))


def _with_features(hourly_df: DataFrame, train_before: int) -> DataFrame:
    hour = F.col("hour_start")
    actual = F.col("actual_load")
    baseline = F.col("baseline_load")
    plug_window = Window.partitionBy(*PLUG_KEYS)
    time_window = plug_window.orderBy(hour)

    def build_lag_feature(load: Column) -> Column:
        age_hours = (hour - F.lag(hour).over(time_window)) / SECONDS_PER_HOUR
        return (F.lag(load).over(time_window) - baseline) / age_hours

    def build_seasonal_feature(load: Column) -> Column:
        history_window = Window.partitionBy(*PLUG_KEYS, "hour_of_day").orderBy(hour)
        history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
        # Add 1 to the count to shrink estimates from a short history towards the baseline.
        return F.sum(load - baseline).over(history_window) / (
            F.count(load).over(history_window) + 1
        )

    features = {
        "last_hour": build_lag_feature(actual),
        "last_hour_low": build_lag_feature(F.col("low")),
        "same_hour": build_seasonal_feature(actual),
        "hours_around": build_seasonal_feature(F.col("smoothed")),
    }
    training_load = F.when(hour < train_before, actual)
    return (
        hourly_df.withColumns(
            {
                "baseline_load": F.avg(training_load).over(plug_window),
                "n_training": F.count(training_load).over(plug_window),
                "smoothed": F.avg(actual).over(
                    time_window.rangeBetween(-SECONDS_PER_HOUR, SECONDS_PER_HOUR)
                ),
                "hour_of_day": hour_of_day(hour),
            }
        )
        .filter(F.col("n_training") >= MIN_TRAINING_HOURS)
        .withColumns(features)
        .select(*PLUG_KEYS, hour, actual, baseline, *FEATURE_COLUMNS)
        .fillna(0.0, subset=FEATURE_COLUMNS)
    )


def plug_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-ahead load forecasts from 10 March 2024 on, using a model trained on earlier data."""
    readings_df = read_table(spark, data_dir, "readings")
    return forecast_loads(readings_df, new_output_path(spark, "load-forecast")).hours
