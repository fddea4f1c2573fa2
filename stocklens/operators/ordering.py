"""Consecutive positions in a total order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def with_positions(df: DataFrame, order_cols: list[str], name: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order_cols``, which must be a total order.

    A global ``row_number()`` would pull every row into one task. Instead the rows are range
    partitioned and sorted within partitions; each row's position is the number of rows in
    earlier partitions plus its index inside its own partition. The per-partition counts are
    one row per partition, so broadcasting them is bounded by the partition count.

    The numbered rows are stored before they are counted: a second range shuffle would draw its own
    partition bounds, and its counts wouldn't belong to these rows.
    """
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    ordered = ranged.sortWithinPartitions(*order_cols).withColumn("_rid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    ensure_checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = ordered.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_rid", "_part", "_local", "_offset")
