"""Commands that average readings per plug and manage the saved results."""

from typing import Literal

from pyspark.sql import SparkSession

from wattmill.jobs import averaging, results
from wattmill.jobs.chain import await_ingest
from wattmill.jobs.repair import repair_quarantine
from wattmill.plans.averages import average_per_plug
from wattmill.plans.documents import cap_records
from wattmill.schemas import MEASURES
from wattmill.sinks.console import print_rows
from wattmill.sinks.runs import list_runs, new_run_id
from wattmill.sources.documents import (
    open_collection,
    read_bodies,
    read_documents,
    stream_documents,
)
from wattmill.sources.tables import read_readings
from wattmill.streaming.folding import start_incremental_aggregation


def average(
    spark: SparkSession,
    collection: str,
    store: str,
    quarantine: str | None = None,
    cap: int | None = None,
    strict: bool = False,
    run_id: str | None = None,
    wait: int | None = None,
) -> None:
    """Average work and load per plug over a collection, and save the result as a new run.

    Rejected input goes to --quarantine, which defaults to the store path plus "-quarantine".
    With --strict, any validation failure aborts the run before anything is saved.
    --cap limits the number of records read per document.
    --wait requires the collection to be marked complete, and sets the timeout in seconds.
    """
    if wait is not None:
        await_ingest(spark, collection, wait)
    documents = open_collection(spark, collection)
    if cap is not None:
        documents = cap_records(documents, cap)
    run_id = run_id or new_run_id()
    if strict:
        result = averaging.average_strictly(documents, store, run_id)
        if not result.saved:
            raise SystemExit(f"nothing was saved; {'; '.join(result.objections)}")
    else:
        quarantine = quarantine or f"{store.rstrip('/')}-quarantine"
        averaging.average_documents(documents, store, quarantine, run_id)
    print(f"saved run {run_id}")


def fold(
    spark: SparkSession, collection: str, store: str, follow: bool = False
) -> None:
    """Incrementally update per-plug averages from new documents; --follow runs continuously."""
    start_incremental_aggregation(
        stream_documents(spark, collection), store, drain=not follow
    ).awaitTermination()


def average_measure(
    spark: SparkSession, measure: Literal[*MEASURES], readings: str, store: str
) -> None:
    """Average one measure per plug over typed readings, and save the result as a new run."""
    results.save_measure_averages(read_readings(spark, readings), measure, store)


def flatten(spark: SparkSession, collection: str, output: str) -> None:
    """Write the valid records of a collection as typed readings."""
    averaging.flatten_documents(read_documents(spark, collection), output)


def rejects(spark: SparkSession, collection: str, quarantine: str) -> None:
    """Write invalid documents and records to a quarantine table."""
    averaging.quarantine_rejects(read_documents(spark, collection), quarantine)


def repair(spark: SparkSession, quarantine: str, store: str) -> None:
    """Repair quarantined records with only formatting errors, and store them as typed readings."""
    print(f"released {repair_quarantine(spark, quarantine, store).count()} records")


def runs(spark: SparkSession, store: str) -> None:
    """List the runs in a result store."""
    print(*list_runs(spark, store), sep="\n")


def compare(spark: SparkSession, store: str, before: str, after: str) -> None:
    """Print the differences in plugs and their loads between two runs in a result store."""
    print_rows(results.compare_runs(spark, store, before, after))


def export_json(spark: SparkSession, readings: str, store: str) -> None:
    """Append indexed per-plug averages to a store as a JSON document and a JSON array."""
    results.export_json(average_per_plug(read_readings(spark, readings)), store)


def export_run(spark: SparkSession, store: str, run: str, collection: str) -> None:
    """Export a saved run to a collection as an index-to-row document, without recomputing it."""
    results.export_run(spark, store, run, collection)


def import_results(spark: SparkSession, collection: str, output: str) -> None:
    """Parse index-to-row result documents into typed plug averages, quarantining invalid input."""
    results.import_result_documents(read_bodies(spark, collection), output)


COMMANDS = [
    average,
    fold,
    average_measure,
    flatten,
    rejects,
    repair,
    runs,
    compare,
    export_json,
    export_run,
    import_results,
]
