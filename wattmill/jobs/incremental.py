"""Update per-plug averages incrementally, without reprocessing earlier documents.

Each batch has a sequence number (``fold_no``). It first records its new document ids under that
number, then commits the totals with that number as the table version. Ids count as processed only
once the totals reach their version, so after a failure between the two commits, the same documents
can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.measures import (
    means_from_totals,
    measure_totals,
    sum_measure_totals,
)
from wattmill.operators.lookups import Lookup, compute_lookup
from wattmill.plans.decoding import validate_documents, valid_readings
from wattmill.plans.readings import house_partition
from wattmill.schemas import PLUG_KEYS
from wattmill.sinks.versioned import PartitionedTable


class IncrementalAveragesWriter:
    """Writer for one store. Reuse it across batches, as it cleans up the old versions it wrote."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self._totals = PartitionedTable(spark, f"{store}/totals", house_partition())
        self._seen = PartitionedTable(spark, f"{store}/seen", F.col("tier"))

    def fold(self, documents: DataFrame) -> int:
        """Merge documents with a new ``doc_id`` into the totals and return how many were added."""
        batch_id = self._totals.version + 1
        new_ids = compute_lookup(
            documents.groupBy("doc_id").agg(F.count("*").alias("n_copies"))
        )
        if batch_id:
            new_ids = self._without_seen(new_ids)
            if not new_ids.n_rows:
                return 0
            documents = documents.join(new_ids.table, "doc_id", "left_semi")
        if not new_ids.rows.filter(F.col("n_copies") > 1).isEmpty():
            documents = documents.groupBy("doc_id").agg(
                F.max("results").alias("results")
            )

        self._note_seen(new_ids.rows, batch_id)
        totals = (
            valid_readings(validate_documents(documents))
            .groupBy(PLUG_KEYS)
            .agg(*measure_totals())
        )
        self._totals.merge(totals, _merge_totals, batch_id)
        return new_ids.n_rows

    def read(self) -> DataFrame:
        """Return each plug's mean work, mean load and reading counts over all processed documents."""
        return self._totals.read().select(
            *PLUG_KEYS, "n_work", "n_load", *means_from_totals()
        )

    def _without_seen(self, incoming_ids: Lookup) -> Lookup:
        # The id range prunes row groups; a semi join to the batch avoids shuffling the remaining ids.
        min_id, max_id = incoming_ids.rows.agg(F.min("doc_id"), F.max("doc_id")).first()
        seen_ids = self._counted(self._seen.read()).filter(
            F.col("doc_id").between(min_id, max_id)
        )
        duplicate_ids = seen_ids.join(incoming_ids.table, "doc_id", "left_semi")
        return compute_lookup(
            incoming_ids.rows.join(duplicate_ids, "doc_id", "left_anti")
        )

    def _note_seen(self, new_ids: DataFrame, batch_id: int) -> None:
        """Record new ids, compacting tiers like a binary counter so n batches leave O(log n) to read."""
        tier = (batch_id ^ (batch_id + 1)).bit_length()
        partitions_to_compact = [f"part={level}" for level in range(1, tier + 1)]
        ids = new_ids.select("doc_id", F.lit(batch_id).alias("fold_no"))
        if self._seen.exists:
            ids = ids.unionByName(
                self._counted(self._seen.read(partitions_to_compact)).drop("tier")
            )
        self._seen.commit(
            ids.withColumn("tier", F.lit(tier)), replacing=partitions_to_compact
        )

    def _counted(self, ids: DataFrame) -> DataFrame:
        return ids.filter(F.col("fold_no") <= self._totals.version)


def read_folded_averages(spark: SparkSession, store: str) -> DataFrame:
    """Read the current averages from a store. See ``IncrementalAveragesWriter.read``."""
    return IncrementalAveragesWriter(spark, store).read()


def _merge_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    return stored.unionByName(added).groupBy(PLUG_KEYS).agg(*sum_measure_totals())
