"""Store daily per-plug averages and backfill them from archived documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_DAY
from wattmill.functions.measures import (
    means_from_totals,
    measure_totals,
    sum_measure_totals,
)
from wattmill.operators.partitioning import repartition_by_keys, repartition_by_origin
from wattmill.plans.decoding import validate_documents, valid_readings
from wattmill.plans.readings import reading_day
from wattmill.schemas import PLUG_KEYS
from wattmill.session import new_output_path, materialize, stage
from wattmill.sinks.versioned import PartitionedTable
from wattmill.sources.tables import read_raw_table, read_table


def store_daily_averages(readings: DataFrame, store: str) -> None:
    """Write daily per-plug averages of finite values, partitioned by day."""
    _open(readings.sparkSession, store).commit(
        _compute_daily_averages(_compute_daily_totals(readings), rewritten=False)
    )


def backfill_daily_averages(
    readings: DataFrame, archive: DataFrame, store: str
) -> None:
    """Recompute the days for which ``archive`` contains ids missing from ``readings``.

    The affected partitions are rebuilt from these two sources alone and overwritten in one commit,
    so the backfill is idempotent. Pass the full archive each time. Other partitions are unchanged.
    """
    table = _open(readings.sparkSession, store)
    if not table.exists:
        raise FileNotFoundError(f"there are no daily averages to backfill at {store}")
    archived_df = stage(valid_readings(validate_documents(archive)))
    missing_totals_df = materialize(
        _merge_partial_totals(_aggregate_missing_readings(archived_df, readings))
    )
    affected_days = [
        day
        for (day,) in missing_totals_df.select(F.unix_date("day")).distinct().collect()
    ]
    if not affected_days:
        return
    totals_df = _merge_partial_totals(
        _compute_daily_totals(
            readings.filter(_build_day_filter(affected_days))
        ).unionByName(missing_totals_df)
    )
    table.commit(_compute_daily_averages(totals_df, rewritten=True))


def read_daily_averages(spark: SparkSession, store: str) -> DataFrame:
    """Read the daily averages table. The ``rewritten`` column flags backfilled days."""
    return _open(spark, store).read()


def _open(spark: SparkSession, store: str) -> PartitionedTable:
    return PartitionedTable(spark, store, F.col("day"))


def _compute_daily_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(reading_day(), *PLUG_KEYS).agg(
        *measure_totals(finite_only=True)
    )


def _aggregate_missing_readings(
    archived_df: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return partial totals by day and plug for archived rows whose ids are not in ``readings``."""
    n_archived, min_id, max_id = archived_df.agg(
        F.count("*"), F.min("id"), F.max("id")
    ).first()
    candidate_ids_df = readings.filter(F.col("id").between(min_id, max_id)).select("id")
    n_candidates = candidate_ids_df.count()

    # Pre-aggregate both sides so that heavily duplicated ids do not skew the join.
    with_day_df = repartition_by_origin(
        archived_df.select("*", reading_day()), ["id"], n_archived
    )
    totals_df = with_day_df.groupBy("id", "origin", "day", *PLUG_KEYS).agg(
        *measure_totals(finite_only=True)
    )
    ids_df = (
        repartition_by_origin(candidate_ids_df, ["id"], n_candidates)
        .distinct()
        .select("id")
    )

    n_rows = n_archived + n_candidates
    known_ids_df = (
        repartition_by_keys(ids_df, ["id"], n_rows)
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    return (
        repartition_by_keys(totals_df, ["id"], n_rows)
        .join(known_ids_df, "id", "left")
        .filter(F.isnull("is_known"))
    )


def _merge_partial_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("day", *PLUG_KEYS).agg(*sum_measure_totals())


def _compute_daily_averages(totals_df: DataFrame, rewritten: bool) -> DataFrame:
    rewritten_col = F.lit(rewritten).alias("rewritten")
    return totals_df.select(
        "day", *PLUG_KEYS, "n_readings", *means_from_totals(), rewritten_col
    )


def _build_day_filter(days: list[int]) -> Column:
    # The range predicate is logically redundant, but only it can be pushed down to skip row groups.
    in_range = F.col("timestamp").between(
        min(days) * SECONDS_PER_DAY, (max(days) + 1) * SECONDS_PER_DAY - 1
    )
    return in_range & F.floor(F.col("timestamp") / SECONDS_PER_DAY).isin(days)


def plug_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily averages of the readings table, and backfill them from the documents."""
    store = new_output_path(spark, "daily-averages")
    readings = read_table(spark, data_dir, "readings")
    store_daily_averages(readings, store)
    backfill_daily_averages(
        readings, read_raw_table(spark, data_dir, "reading_docs"), store
    )
    return read_daily_averages(spark, store)
