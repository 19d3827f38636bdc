"""Model the averaging job's runtime as a function of its map and reduce partition counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.models.linear import LinearModel
from wattmill.plans.trials import finished_trials
from wattmill.schemas import SETTING_KEYS
from wattmill.session import new_output_path
from wattmill.sources.tables import read_table


def fit_runtime(trials_df: DataFrame, model_path: str) -> DataFrame:
    """Fit time = a + b * mappers + c * reducers on all finished trials and save the coefficients.

    Returns the trial count, mean runtime and predicted runtime for each setting.
    """
    finished_df = finished_trials(trials_df)
    model = LinearModel.fit(finished_df, SETTING_KEYS, "time_elapsed")
    model.save(trials_df.sparkSession, model_path)
    return (
        finished_df.groupBy(SETTING_KEYS)
        .agg(F.count("*").alias("n_trials"), F.avg("time_elapsed").alias("mean_time"))
        .withColumn("predicted_time", model.prediction())
    )


def trial_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured and predicted runtime per setting, using a linear model of partition counts."""
    return fit_runtime(
        read_table(spark, data_dir, "trials"), new_output_path(spark, "runtime-model")
    )
