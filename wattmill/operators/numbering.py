"""Row numbers and running totals that never process a whole table or large group in one task.

Each function splits the ordered rows into blocks, processes the blocks in parallel, and adds an
offset from the preceding blocks. Computing the offsets needs only one summary row per block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.operators.groups import get_group_limit
from wattmill.operators.lookups import compute_lookup
from wattmill.session import materialize

_BLOCK_COLUMN = "_block"


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    # Mask out the upper 31 bits, which hold the partition ID.
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a gapless, zero-based row number sorted by ``order_by``. Ties get consecutive numbers."""
    # Break ties by source partition so that many equal rows can span several range partitions.
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        .withColumn(output_col, row_index_in_partition())
    )
    offsets = _compute_partition_offsets(partitioned, {output_col: F.lit(1)})
    return partitioned.withColumn(
        output_col, offsets[output_col] + F.col(output_col)
    ).drop(_BLOCK_COLUMN)


def running_totals(
    df: DataFrame,
    order_by: list[str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each integer amount.

    ``within`` and ``order_by`` together must uniquely identify a row. Without ``within``, the
    totals cover the whole table.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    if within:
        return _running_totals_by_block(partitioned, within, order_by, amounts)
    with_offsets = partitioned.withColumns(
        _compute_partition_offsets(partitioned, amounts)
    )
    return _add_totals_within_blocks(with_offsets, within, order_by, amounts)


def number_within(
    df: DataFrame, keys: list[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``position_col``.

    Positions must be integers that are unique within the group. ``df`` is read twice.
    """
    with_blocks = df.withColumn(
        _BLOCK_COLUMN, F.expr(f"{position_col} div {get_group_limit(df)}")
    )
    numbered = _running_totals_by_block(
        with_blocks, keys, [position_col], {output_col: F.lit(1)}
    )
    return numbered.withColumn(output_col, F.col(output_col) - 1)


def number_consecutive_blocks(
    df: DataFrame, keys: list[str], block_col: str, position_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, given consecutive positions within each block.

    The input rows are not sorted. ``df`` is read twice, so ``position_col`` must be deterministic.
    """
    block_stats = df.groupBy(*keys, block_col).agg(
        F.count("*").alias("_size"), F.min(position_col).alias("_first")
    )
    offset = _block_offset("_size", keys, block_col) - F.col("_first")
    offsets = compute_lookup(
        block_stats.select(*keys, block_col, offset.alias(output_col))
    ).table
    return df.join(offsets, [*keys, block_col]).withColumn(
        output_col, F.col(output_col) + F.col(position_col)
    )


def _running_totals_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: list[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    block_totals = df.groupBy(*keys, _BLOCK_COLUMN).agg(*_sums(amounts))
    offset_cols = {name: _block_offset(name, keys, _BLOCK_COLUMN) for name in amounts}
    # The rows are shuffled by block anyway, so a shuffle hash join avoids a broadcast and a sort.
    offsets = block_totals.withColumns(offset_cols).hint("shuffle_hash")
    return _add_totals_within_blocks(
        df.join(offsets, [*keys, _BLOCK_COLUMN]), keys, order_by, amounts
    )


def _add_totals_within_blocks(
    with_offsets: DataFrame,
    keys: Sequence[str],
    order_by: list[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: F.col(name) + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return with_offsets.withColumns(totals).drop(_BLOCK_COLUMN)


def _block_offset(total_col: str, keys: Sequence[str], block_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(total_col).over(window), F.lit(0))


def _compute_partition_offsets(
    df: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, Column]:
    """Collect per-partition sums and return offsets that index literal arrays of prefix sums."""
    sums = {
        row[_BLOCK_COLUMN]: row
        for row in df.groupBy(_BLOCK_COLUMN).agg(*_sums(amounts)).collect()
    }

    def build_offset(name: str) -> Column:
        totals = (
            sums[i][name] if i in sums else 0 for i in range(max(sums, default=0))
        )
        offsets_json = str(list(accumulate(totals, initial=0)))
        return F.from_json(F.lit(offsets_json), "array<bigint>")[F.col(_BLOCK_COLUMN)]

    return {name: build_offset(name) for name in amounts}


def _sums(amounts: Mapping[str, Column]) -> list[Column]:
    return [F.sum(amount).alias(name) for name, amount in amounts.items()]
