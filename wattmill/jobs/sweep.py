"""Benchmark the per-plug aggregation with different numbers of map and reduce partitions."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.stats import finite_or_null
from wattmill.plans.averages import average_per_plug
from wattmill.plans.decoding import validate_documents, valid_readings
from wattmill.plans.trials import TRIAL_LINE_FORMAT
from wattmill.schemas import MEASURES
from wattmill.session import new_output_path, stage_files
from wattmill.sinks.runs import save_run
from wattmill.sources.tables import create_local_dataframe, read_raw_table

log = logging.getLogger(__name__)

# (map partitions, reduce partitions), in execution order.
DEFAULT_SETTINGS = ((10, 2), (50, 5), (100, 10))
DEFAULT_TRIALS = 10

_TRIAL_SCHEMA = (
    "iteration int, num_mappers int, num_reducers int, time_elapsed double,"
    " n_plugs bigint, work_sum double, load_sum double"
)


def sweep_parallelism(
    documents: DataFrame,
    trial_store: str,
    result_store: str,
    settings: Sequence[tuple[int, int]] = DEFAULT_SETTINGS,
    n_trials: int = DEFAULT_TRIALS,
) -> DataFrame:
    """Run ``n_trials`` timed aggregations per setting, and return the table of trials.

    The documents are read and parsed once, before timing starts. Each trial records its duration
    and, as checksums that must match across settings, its plug count and sums of finite means. The
    trials and the last trial's averages are appended to their stores under the same run id.
    """
    if n_trials < 1 or not settings:
        raise ValueError("a sweep needs at least one setting and one trial")
    spark = documents.sparkSession
    staging_path = stage_files(
        valid_readings(validate_documents(documents)).drop("id", "timestamp")
    )

    trials = []
    for n_mappers, n_reducers in settings:
        with partitioned_readings(
            spark, staging_path, n_mappers, n_reducers
        ) as readings:
            for elapsed_seconds, checksums in _time_aggregations(readings, n_trials):
                log.info(TRIAL_LINE_FORMAT, n_mappers, n_reducers, elapsed_seconds)
                trials.append(
                    (
                        len(trials) + 1,
                        n_mappers,
                        n_reducers,
                        elapsed_seconds,
                        *checksums,
                    )
                )
            if len(trials) == len(settings) * n_trials:
                run_id, _ = save_run(average_per_plug(readings), result_store)
    return save_run(
        create_local_dataframe(spark, trials, _TRIAL_SCHEMA).coalesce(1),
        trial_store,
        run_id,
    ).rows


@contextmanager
def partitioned_readings(
    spark: SparkSession, path: str, n_mappers: int, n_reducers: int
) -> Iterator[DataFrame]:
    """Yield readings cached in ``n_mappers`` partitions, with exactly ``n_reducers`` per shuffle.

    Uses a separate session so the caller's configuration is unchanged.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", n_reducers)
    readings = session.read.parquet(path).repartition(n_mappers).persist()
    try:
        readings.count()
        yield readings
    finally:
        readings.unpersist()


def _time_aggregations(
    readings: DataFrame, n_trials: int
) -> Iterator[tuple[float, tuple[int, float, float]]]:
    checksums = average_per_plug(readings).agg(
        F.count("*"), *(F.sum(finite_or_null(F.col(measure))) for measure in MEASURES)
    )
    for _ in range(n_trials):
        start_time = perf_counter()
        # select() creates a new plan, so Spark cannot reuse the previous trial's shuffle files.
        [(n_plugs, work_sum, load_sum)] = checksums.select("*").collect()
        yield perf_counter() - start_time, (n_plugs, work_sum or 0.0, load_sum or 0.0)


def parallelism_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the aggregation of the reading documents ten times for each of three settings."""
    base_dir = new_output_path(spark, "sweep")
    documents = read_raw_table(spark, data_dir, "reading_docs")
    return sweep_parallelism(documents, f"{base_dir}/trials", f"{base_dir}/results")
