"""Save, export and compare per-plug results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.files import atomic_write_if_absent
from wattmill.functions.json_text import to_json_with_nulls
from wattmill.jobs.averaging import average_documents
from wattmill.operators.groups import collect_in_order
from wattmill.operators.numbering import number_rows
from wattmill.plans.averages import average_of_measure, average_per_plug
from wattmill.plans.decoding import validate_messages, is_valid, valid_readings
from wattmill.plans.result_documents import validate_result_documents
from wattmill.schemas import MEASURES, PLUG_KEYS
from wattmill.session import new_output_path
from wattmill.sinks.documents import numbered_members
from wattmill.sinks.runs import SavedRun, new_run_id, read_run, run_folder, save_run
from wattmill.sinks.tables import ACCEPTED, outcome, write_table
from wattmill.sources.documents import read_bodies
from wattmill.sources.tables import read_raw_table, read_table

ROWS_PER_CHUNK = 10_000

_RESULT_COLUMNS = [*PLUG_KEYS, *MEASURES]


def save_measure_averages(readings: DataFrame, measure: str, store: str) -> SavedRun:
    """Append the plug averages of one measure, ``work`` or ``load``, to that measure's store."""
    return save_run(average_of_measure(readings, measure), store)


def export_json(
    averages: DataFrame, store: str, rows_per_piece: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Index the plug averages and append them to ``store`` as JSON; return the indexed rows.

    The new run's ``form=document`` partition holds objects that map each ``idx`` to its row, and
    ``form=array`` holds arrays of the rows in index order. Each line is a chunk of at most
    ``rows_per_piece`` rows, so no task has to build a single string containing every plug.
    """
    indexed = number_rows(averages, PLUG_KEYS, "idx").select(
        "idx",
        *averages.columns,
        to_json_with_nulls(F.struct(*averages.columns)).alias("row_json"),
    )
    rows_json = F.array_join(collect_in_order("row_json", "idx"), ",")
    chunks = indexed.groupBy(F.expr(f"idx div {rows_per_piece}").alias("piece")).agg(
        F.format_string("{%s}", numbered_members("idx", F.col("row_json"))).alias(
            "document"
        ),
        F.format_string("[%s]", rows_json).alias("array"),
    )
    lines = chunks.unpivot("piece", ["document", "array"], "form", "text")
    writer = lines.orderBy("form", "piece").drop("piece").write.partitionBy("form")
    atomic_write_if_absent(
        averages.sparkSession, run_folder(store, new_run_id()), writer.text
    )
    return indexed


def export_run(
    spark: SparkSession,
    store: str,
    run_id: str,
    collection: str,
    rows_per_piece: int = ROWS_PER_CHUNK,
) -> None:
    """Export a saved run to a collection as an index-keyed document, unless already exported.

    The document is split into chunks of ``rows_per_piece`` rows, with indexes continuing across
    chunks. Each chunk's ``_id`` is ``<run_id>#<chunk number>``. Creates the collection if needed.
    """
    indexed = number_rows(
        read_run(spark, store, run_id).select(_RESULT_COLUMNS), PLUG_KEYS, "idx"
    )
    members = numbered_members(
        "idx", to_json_with_nulls(F.struct(_RESULT_COLUMNS))
    ).alias("members")
    chunks = indexed.groupBy(F.expr(f"idx div {rows_per_piece}").alias("piece")).agg(
        members
    )
    bodies = chunks.select(
        F.format_string('{"_id":"%s#%d",%s}', F.lit(run_id), "piece", "members")
    )
    atomic_write_if_absent(spark, run_folder(collection, run_id), bodies.write.text)


def read_result_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each entry of the index-keyed documents under ``path`` as a typed row with its ``idx``.

    Invalid data raises an error; use ``import_result_documents`` to quarantine it instead.
    """
    validated = validate_result_documents(read_bodies(spark, path))
    error = F.raise_error(
        F.concat(F.lit("invalid result: "), F.substring("text", 1, 200))
    )
    return validated.filter(F.when(is_valid(), True).otherwise(error)).select(
        "idx", *_RESULT_COLUMNS
    )


def import_result_documents(documents: DataFrame, output_path: str) -> DataFrame:
    """Write the valid entries of each ``body`` as typed plug averages, and return them.

    Valid entries are written to ``output_path/outcome=accepted``. Malformed bodies and invalid
    entries are written to ``output_path/outcome=quarantined`` with their text and rejection reason.
    """
    validated = validate_result_documents(documents)
    stored = write_table(
        validated.select("*", outcome(is_valid())), output_path, "outcome"
    )
    return stored.filter(F.col("outcome") == ACCEPTED).drop(
        "reason", "bad_field", "text", "outcome"
    )


def compare_runs(
    spark: SparkSession, store: str, before_id: str, after_id: str
) -> DataFrame:
    """Compare two runs, returning each plug's status (``new``, ``gone`` or ``both``) and loads.

    ``load_ratio`` is ``load_after / load_before``, or null unless ``load_before`` is positive.
    """

    def read_loads(run_id: str, label: str) -> DataFrame:
        df = read_run(spark, store, run_id)
        return df.select(
            *PLUG_KEYS, F.col("load").alias(f"load_{label}"), F.lit(True).alias(label)
        )

    status = (
        F.when(F.isnull("after"), "gone")
        .when(F.isnull("before"), "new")
        .otherwise("both")
    )
    ratio = F.when(F.col("load_before") > 0, F.col("load_after") / F.col("load_before"))
    joined = read_loads(before_id, "before").join(
        read_loads(after_id, "after"), PLUG_KEYS, "full"
    )
    return joined.select(
        *PLUG_KEYS,
        status.alias("status"),
        "load_before",
        "load_after",
        ratio.alias("load_ratio"),
    )


def plug_single_property_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save work averages and load averages to separate new stores, and return their union."""
    readings = read_table(spark, data_dir, "readings")
    base_dir = new_output_path(spark, "measures")
    work_averages, load_averages = (
        save_measure_averages(readings, measure, f"{base_dir}/{measure}").rows.select(
            F.lit(measure).alias("measure"), "*"
        )
        for measure in MEASURES
    )
    return work_averages.unionByName(load_averages)


def plug_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the plug averages as an index-keyed JSON document and as a JSON array."""
    averages = average_per_plug(read_table(spark, data_dir, "readings"))
    return export_json(averages, new_output_path(spark, "result-documents"))


def saved_run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a run of the averaging job, export it as a result document, and read it back."""
    base_dir = new_output_path(spark, "run-export")
    store = f"{base_dir}/results"
    collection = f"{base_dir}/documents"
    documents = read_raw_table(spark, data_dir, "reading_docs")
    saved_run = average_documents(documents, store, f"{base_dir}/quarantine")
    export_run(spark, store, saved_run.run_id, collection)
    return read_result_documents(spark, collection)


def result_docs_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored result documents into a new typed table and quarantine invalid entries."""
    documents = read_raw_table(spark, data_dir, "result_docs")
    return import_result_documents(
        documents, new_output_path(spark, "imported-results")
    )


def results_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one run from the readings table and one from the topic, and compare them."""
    store = new_output_path(spark, "plug-averages")
    stored = read_table(spark, data_dir, "readings")
    incoming = valid_readings(
        validate_messages(read_raw_table(spark, data_dir, "topic_messages"))
    )
    before = save_run(average_per_plug(stored, finite_only=True), store)
    after = save_run(average_per_plug(incoming, finite_only=True), store)
    return compare_runs(spark, store, before.run_id, after.run_id)
