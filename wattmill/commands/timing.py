"""Commands that benchmark the averaging job and analyse the trial results."""

import re

from pyspark.sql import SparkSession

from wattmill.jobs import trials
from wattmill.jobs.sweep import DEFAULT_SETTINGS, DEFAULT_TRIALS, sweep_parallelism
from wattmill.models.runtime import fit_runtime
from wattmill.sinks.console import print_rows
from wattmill.sources.documents import read_documents
from wattmill.sources.text import read_numbered_lines


def sweep(
    spark: SparkSession,
    collection: str,
    trial_store: str,
    result_store: str,
    settings: str | None = None,
    n_trials: int = DEFAULT_TRIALS,
) -> None:
    """Benchmark the per-plug aggregation with different map and reduce partition counts.

    --settings lists the counts as MAPxREDUCE pairs; the default is 10x2,50x5,100x10.
    """
    partition_counts = DEFAULT_SETTINGS
    if settings:
        if not re.fullmatch(r"([1-9]\d*x[1-9]\d*,)+", f"{settings},"):
            raise SystemExit(f"expected settings such as 10x2,50x5, got {settings!r}")
        pairs = (setting.split("x") for setting in settings.split(","))
        partition_counts = [
            (int(mappers), int(reducers)) for mappers, reducers in pairs
        ]
    documents_df = read_documents(spark, collection)
    sweep_parallelism(
        documents_df, trial_store, result_store, partition_counts, n_trials
    )


def import_logs(spark: SparkSession, log_files: str, output: str) -> None:
    """Import trials from console logs into a table, using each file's path as its run id."""
    lines_df = read_numbered_lines(spark, log_files)
    trials.import_trial_logs(lines_df.withColumnRenamed("file_name", "run_id"), output)


def import_sheets(spark: SparkSession, csv_files: str, output: str) -> None:
    """Import trials from spreadsheet exports into a table, and print the skipped lines per file."""
    print_rows(
        trials.import_trial_sheets(
            read_numbered_lines(spark, csv_files), output
        ).skipped
    )


def trial_report(spark: SparkSession, trial_table: str, output: str) -> None:
    """Write the runtime mean, standard deviation and percentiles for each setting as CSV."""
    trials.write_trial_report(spark.read.parquet(trial_table), output)


def runtime_model(spark: SparkSession, trial_table: str, model: str) -> None:
    """Fit and save a linear model of trial runtimes, and print its fit for each setting."""
    print_rows(fit_runtime(spark.read.parquet(trial_table), model))


COMMANDS = [sweep, import_logs, import_sheets, trial_report, runtime_model]
