"""Ordering, top-k and global positions.

- :func:`top_n` - the first ``n`` rows in a total order.  Spark plans it as
  ``TakeOrderedAndProject``: every task keeps its own ``n`` best rows and only those
  are merged, so no full sort happens.
- :func:`top_n_per_group` - the first ``n`` rows of every group.  The row_number
  filter lets Spark insert a partial ``WindowGroupLimit`` before the shuffle, so even
  a group holding a third of all rows sends at most ``n`` rows per task.
- :func:`global_position` - position 1, 2, ... of every row in a total order without
  moving all rows into one task: rows are range partitioned on the order, sorted
  within each partition, counted per partition, and each row adds the counts of the
  partitions before its own.  The ranged rows are persisted so that both come from
  the same partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, with their position in ``rank_col``."""
    cols = _order_cols(order)
    head = df.orderBy(*cols).limit(n)
    if rank_col is None:
        return head
    # The window covers at most n rows: the limit has already run.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows by ``order`` within every group of ``group``."""
    w = Window.partitionBy(*group).orderBy(*_order_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


@contextmanager
def global_position(
    df: DataFrame,
    order: Sequence[str],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Yield ``df`` with the 1-based position of every row in the order of ``order``.

    ``order`` must be a total order (ending in a unique key); the positions are then
    exact and do not depend on how the input is partitioned.  ``num_partitions`` sets
    the number of ranges; by default the session's shuffle partition count.

    The range-partitioned, sorted rows are persisted (memory and disk) so that the
    per-range counts and the numbered rows come from one and the same partitioning;
    a lost block is recomputed from the same shuffle with the same range bounds.
    Use the yielded frame (write it, aggregate it) inside the ``with`` block.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        # Within a partition the ids count up in sorted order; the upper bits hold the
        # partition, the lower 33 bits the offset within it.
        .withColumn("_offset", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # One row per range: as many rows as ranges were asked for.
        counts = sorted((r["_range"], r["_n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).collect())
        starts, total = [], 0
        for rng, cnt in counts:
            starts.append((rng, total))
            total += cnt
        start_df = spark.createDataFrame(starts, "_range int, _start long")
        yield (
            ranged.join(F.broadcast(start_df), "_range")
            .withColumn(position_col, F.col("_start") + F.col("_offset") + F.lit(1))
            .drop("_range", "_offset", "_start")
        )
    finally:
        ranged.unpersist()
