"""Tables updated incrementally from a stream, with exact results however late data arrives.

A watermark would drop late messages depending on arrival order, and without one Spark could never
evict windows from its state store. The target table therefore serves as the state: each batch is
reduced to partial aggregates, and only the affected partitions are read and rewritten.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmill.files import atomic_write_if_absent
from wattmill.plans.decoding import validate_messages, drop_valid_payloads
from wattmill.schemas import MESSAGES_SCHEMA
from wattmill.session import new_output_path
from wattmill.sinks.versioned import PartitionedTable
from wattmill.sources.tables import create_local_dataframe
from wattmill.streaming.runner import start

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """Definition of an aggregate table maintained by a streaming query.

    Attributes:
        name: Table name used in directory names and on the command line.
        summarise: Reduces a batch of validated messages to partial aggregates.
        combine: Merges partial aggregates. Must be associative and commutative, and each output
            row must stay in the same partition as its input rows.
        partition: Returns the partition key expression for an aggregate row.
        present: Converts the stored aggregates to the final output at read time.
        side_outputs: Transforms of validated messages, keyed by the directory each is appended to.
        batches_per_slice: If set, batches are merged only within slices of this many consecutive
            batches, and slices are merged on read. Use for partitions that most batches update.
    """

    name: str
    summarise: Transform
    combine: Transform
    partition: Callable[[], Column]
    present: Transform = lambda aggregates: aggregates
    side_outputs: Mapping[str, Transform] = field(default_factory=dict)
    batches_per_slice: int | None = None

    def start(
        self, messages: DataFrame, store: str, drain: bool = False
    ) -> StreamingQuery:
        """Start the query that updates the table in ``store``. Writes are idempotent by batch ID."""
        spark = messages.sparkSession
        table = self._open(spark, store)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self.side_outputs:
                batch.persist()
            try:
                for name, transform in self.side_outputs.items():
                    output_path = f"{store}/{name}/batch_id={batch_id}"
                    atomic_write_if_absent(
                        spark, output_path, transform(batch).write.parquet
                    )
                self._merge(table, self.summarise(batch), batch_id)
            finally:
                batch.unpersist()

        return start(
            _validate_messages(messages).writeStream.foreachBatch(process_batch),
            store,
            drain,
        )

    def read(self, spark: SparkSession, store: str) -> DataFrame:
        """Read the table as of the last committed batch (empty if there is none)."""
        table = self._open(spark, store)
        if not table.exists:
            return self.present(
                self.summarise(
                    _validate_messages(
                        create_local_dataframe(spark, [], MESSAGES_SCHEMA)
                    )
                )
            )
        return self.present(
            self.combine(table.read()) if self.batches_per_slice else table.read()
        )

    def drain_into_new_store(self, messages: DataFrame) -> DataFrame:
        """Process the backlog into a new store in the shared directory and return the table."""
        store = new_output_path(messages.sparkSession, self.name)
        self.start(messages, store, drain=True).awaitTermination()
        return self.read(messages.sparkSession, store)

    def _open(self, spark: SparkSession, store: str) -> PartitionedTable:
        partition_key = self.partition()
        if self.batches_per_slice:
            partition_key = F.concat_ws("_", partition_key, "slice_no")
        return PartitionedTable(spark, f"{store}/table", partition_key)

    def _merge(
        self, table: PartitionedTable, aggregates: DataFrame, batch_id: int
    ) -> None:
        slice_size = self.batches_per_slice
        slice_columns = (
            {"slice_no": F.lit(batch_id // slice_size)} if slice_size else {}
        )

        def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return self.combine(existing.unionByName(updates)).withColumns(
                slice_columns
            )

        table.merge(aggregates.withColumns(slice_columns), merge_aggregates, batch_id)


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and add ``n_bytes``, dropping valid payloads to keep cached batches small."""
    with_size = messages.withColumn(
        "n_bytes", F.coalesce(F.octet_length("payload"), F.lit(0))
    )
    return drop_valid_payloads(validate_messages(with_size))
