"""Stream sinks: an exactly-once CSV folder and the console."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_csv_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append every row as headered CSV; the checkpoint and the sink log make it exactly-once."""
    writer = stream.writeStream.format("csv").outputMode("append").option("header", True).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start(path)


def start_console_sink(
    stream: DataFrame,
    checkpoint: str,
    rows: int = 20,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Print up to ``rows`` untruncated rows of every micro-batch; only these reach the driver."""

    def show(batch: DataFrame, number: int) -> None:
        print(f"Batch: {number}")
        batch.show(rows, truncate=False)

    writer = stream.writeStream.foreachBatch(show).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def await_all(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query; re-raise the first failure as soon as it happens.

    If the time is up first, all queries are stopped and a TimeoutError is raised.
    """
    end = None if timeout_s is None else time.monotonic() + timeout_s
    while active := [q for q in queries if q.isActive]:
        if failed := next((q.exception() for q in queries if q.exception() is not None), None):
            raise failed
        if end is not None and time.monotonic() > end:
            for q in active:
                q.stop()
            raise TimeoutError(f"{len(active)} stream queries still ran after {timeout_s} s")
        active[0].awaitTermination(1)
    for q in queries:
        if (failed := q.exception()) is not None:
            raise failed
