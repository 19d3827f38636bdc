"""Export the readings table as a deduplicated table, a cleaned table or sorted CSV files."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.files import glob_names
from wattmill.operators.numbering import number_rows, row_index_in_partition
from wattmill.plans.readings import deduplicate_by_id, reading_fault
from wattmill.schemas import PLUG_KEYS, READING_FIELDS, READINGS_SCHEMA
from wattmill.session import new_output_path
from wattmill.sinks.tables import ACCEPTED, outcome, write_table
from wattmill.sources.tables import read_table

ROWS_PER_FILE = 1_000_000

# Use one write task per file, up to this limit.
_MAX_WRITE_TASKS = 100_000


def write_deduplicated(readings: DataFrame, output_path: str) -> DataFrame:
    """Write one row per reading id, with its row count and a flag for conflicting duplicates."""
    return write_table(deduplicate_by_id(readings), output_path)


def write_cleaned(readings: DataFrame, output_path: str) -> DataFrame:
    """Write the distinct readings, quarantining invalid ones, and return the valid readings.

    Valid readings are written to ``output_path/outcome=accepted``. Invalid readings are written to
    ``output_path/outcome=quarantined`` with the reason in ``fault``.
    """
    validated = readings.distinct().withColumn("fault", reading_fault())
    stored = write_table(
        validated.select("*", outcome(F.isnull("fault"))), output_path, "outcome"
    )
    return stored.filter(F.col("outcome") == ACCEPTED).select(READING_FIELDS)


def export_sorted_csv(
    readings: DataFrame, output_path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the readings in timestamp order as headerless CSV, one file per ``file_no=N`` partition."""
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, not {rows_per_file}")
    sort_keys = ["timestamp", "id", *PLUG_KEYS, "property", F.asc_nulls_last("value")]
    n_files = max(1, ceil(readings.count() / rows_per_file))
    (
        number_rows(readings, sort_keys, "row_idx")
        .withColumn("file_no", F.expr(f"row_idx div {rows_per_file} + 1"))
        .repartitionById(min(n_files, _MAX_WRITE_TASKS), F.col("file_no").cast("int"))
        .sortWithinPartitions("file_no", "row_idx")
        .select("file_no", *READING_FIELDS)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_no")
        .csv(output_path)
    )


def read_sorted_csv(
    spark: SparkSession, export_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Read a CSV export as typed rows, deriving ``row_idx`` from file number and row position.

    No sort is needed. In multi-line mode a task reads whole files sequentially, so the row index in
    the partition gives the position as long as every file has ``rows_per_file`` rows. The last file
    may be shorter, so it is read separately.
    """
    reader = spark.read.schema(f"{READINGS_SCHEMA}, file_no bigint")
    df = reader.csv(export_path, mode="FAILFAST", multiLine=True)
    file_no = F.col("file_no")
    is_last_file = file_no == len(glob_names(spark, f"{export_path}/file_no=*"))
    row_idx = (file_no - 1) * rows_per_file + row_index_in_partition() % rows_per_file
    columns = [row_idx.alias("row_idx"), file_no, *READING_FIELDS]
    return (
        df.filter(~is_last_file)
        .select(columns)
        .unionByName(df.filter(is_last_file).select(columns))
    )


def readings_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the readings table deduplicated by id."""
    readings = read_table(spark, data_dir, "readings")
    return write_deduplicated(readings, new_output_path(spark, "unique-readings"))


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the readings table without exact duplicates, invalid values or unset-clock timestamps."""
    readings = read_table(spark, data_dir, "readings")
    return write_cleaned(readings, new_output_path(spark, "clean-readings"))


def readings_export_sorted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings table as sorted CSV files of a million rows, and read them back."""
    export_path = new_output_path(spark, "sorted-csv")
    export_sorted_csv(read_table(spark, data_dir, "readings"), export_path)
    return read_sorted_csv(spark, export_path)
