"""Time-ordered, fixed-size chunks of history and replay slices.

Rows are numbered 1, 2, ... by (timestamp, reading_id) with
:func:`meterspark.operators.ordering.global_position`, which range partitions the
rows instead of sending them all to one task.  Chunk ``c`` holds positions
``(c - 1) · size + 1 .. c · size``; only the last chunk can be short and none is empty.
Writing sorts each task's rows by (chunk, timestamp, reading_id), so every chunk
folder holds its rows in time order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterspark.columns import FEED_TIME_PATTERN, ML_READY_COLUMNS
from meterspark.operators.ordering import global_position

TIME_ORDER = ("timestamp", "reading_id")


@contextmanager
def assign_chunks(df: DataFrame, size: int = 5000, order: Sequence[str] = TIME_ORDER, num_partitions: int | None = None) -> Iterator[DataFrame]:
    """Yield ``df`` with ``position`` and ``chunk`` (both from 1) in the order of ``order``."""
    with global_position(df, list(order), "position", num_partitions) as positioned:
        yield positioned.withColumn("chunk", (F.floor((F.col("position") - 1) / F.lit(size)) + 1).cast("int"))


def write_chunks(chunked: DataFrame, path: str, columns: Sequence[str] = ML_READY_COLUMNS, order: Sequence[str] = TIME_ORDER) -> None:
    """Replace the export at ``path``: one ``chunk=<n>`` folder of headered CSV per chunk."""
    (
        chunked.sortWithinPartitions("chunk", *order)
        .select("chunk", *columns)
        .write.mode("overwrite")
        .partitionBy("chunk")
        .option("header", True)
        .option("timestampFormat", FEED_TIME_PATTERN)
        .csv(path)
    )


def chunk_summary(chunked: DataFrame) -> DataFrame:
    """One row per chunk: n_rows and the least and greatest timestamp."""
    return chunked.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def first_rows(df: DataFrame, n: int, path: str, order: Sequence[str] = TIME_ORDER, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in time order, with their positions, stored at ``path``.

    Rows are first counted per day (one small aggregate over the timestamp column);
    only the days up to the one where the running count reaches ``n`` take part in
    the exact numbering, and that filter is pushed into the scan.
    """
    day = F.date_trunc("day", F.col(order[0]))
    per_day = df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per calendar day of data.
    running = per_day.withColumn("_cum", F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)))
    last_day = running.where(F.col("_cum") >= F.lit(n)).agg(F.min("_day")).scalar()
    candidates = df.where(last_day.isNull() | F.col(order[0]).isNull() | (F.col(order[0]) < last_day + F.expr("INTERVAL 1 DAY")))
    with global_position(candidates, list(order), position_col) as positioned:
        positioned.where(F.col(position_col) <= F.lit(n)).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def slice_except(df: DataFrame, path: str, start: int = 5000, size: int = 5000, order: Sequence[str] = TIME_ORDER, columns: Sequence[str] = ML_READY_COLUMNS) -> DataFrame:
    """Distinct rows among the first start+size (by ``order``) that are not among the first start.

    The numbered prefix is stored at ``path``.
    """
    head = first_rows(df, start + size, path, order)
    a = head.select(*columns)
    b = head.where(F.col("position") <= F.lit(start)).select(*columns)
    return a.subtract(b)
