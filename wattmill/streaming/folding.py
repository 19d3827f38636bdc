"""Incrementally update stored per-plug averages as documents arrive in a collection."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattmill.jobs.incremental import IncrementalAveragesWriter
from wattmill.streaming.runner import start

log = logging.getLogger(__name__)


def start_incremental_aggregation(
    documents: DataFrame, store: str, drain: bool = False
) -> StreamingQuery:
    """Aggregate a document stream into ``store``, counting replayed or resent documents once."""
    averages_writer = IncrementalAveragesWriter(documents.sparkSession, store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log.info("batch %d: %d new documents", batch_id, averages_writer.fold(batch))

    return start(documents.writeStream.foreachBatch(process_batch), store, drain)
