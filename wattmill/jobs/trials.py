"""Import benchmark trials from console logs and spreadsheets, and write a summary report."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.plans.trials import parse_trial_logs, parse_trial_sheets, summarise_trials
from wattmill.schemas import SETTING_KEYS
from wattmill.session import new_output_path
from wattmill.sinks.tables import write_table
from wattmill.sources.tables import read_raw_table, read_table


class SheetImportResult(NamedTuple):
    """The imported trials and the number of non-trial lines skipped per file."""

    trials: DataFrame
    skipped: DataFrame


def import_trial_logs(log_lines: DataFrame, output_path: str) -> DataFrame:
    """Parse trials from console logs and write them as a typed table."""
    return write_table(parse_trial_logs(log_lines), output_path)


def import_trial_sheets(sheet_lines: DataFrame, output_path: str) -> SheetImportResult:
    """Write trials to ``output_path/trials`` and skipped-line counts to ``output_path/skipped``."""
    trials = write_table(parse_trial_sheets(sheet_lines), f"{output_path}/trials")
    count_deltas = sheet_lines.select("file_name", F.lit(1).alias("n")).unionByName(
        trials.select("file_name", F.lit(-1).alias("n"))
    )
    skipped_counts = count_deltas.groupBy("file_name").agg(
        F.sum("n").alias("n_skipped")
    )
    return SheetImportResult(
        trials, write_table(skipped_counts, f"{output_path}/skipped")
    )


def write_trial_report(trials: DataFrame, output_path: str) -> DataFrame:
    """Write per-setting statistics as CSV with a header, and return the written report."""
    report = summarise_trials(trials)
    report.sortWithinPartitions(SETTING_KEYS).write.csv(output_path, header=True)
    return trials.sparkSession.read.schema(report.schema).csv(output_path, header=True)


def trial_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the runs' console logs into a new trials table."""
    log_lines = read_raw_table(spark, data_dir, "trial_log_lines")
    return import_trial_logs(log_lines, new_output_path(spark, "logged-trials"))


def trial_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the trial rows from the spreadsheet exports into a new table."""
    sheet_lines = read_raw_table(spark, data_dir, "trial_sheet_lines")
    return import_trial_sheets(
        sheet_lines, new_output_path(spark, "sheet-trials")
    ).trials


def trial_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean, standard deviation and upper percentiles of each setting's runtimes as CSV."""
    trials = read_table(spark, data_dir, "trials")
    return write_trial_report(trials, new_output_path(spark, "trial-report"))
