"""A feed file is scored whole or not at all."""

from __future__ import annotations

import os

import pytest

from meterspark.columns import FEED_SCHEMA
from meterspark.streaming.sinks import await_all, start_console_sink
from meterspark.streaming.source import feed_stream

HEADER = ",".join(FEED_SCHEMA.names)
LINE = "1,2024-11-01T00:00:00.000Z,1.5,0.1,240.0,6.2,0.0,0.0,17.0,0,6,11,0"


def _arrive(folder: str, name: str, header: str, lines: int = 3) -> None:
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join([header, *[LINE] * lines]) + "\n")


def _lines_by_file(spark, folder: str, scratch: str) -> dict[str, int]:
    out = os.path.join(scratch, "out")
    query = feed_stream(spark, folder).writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start(out)
    await_all([query])
    return {r["feed_file"]: r["count"] for r in spark.read.parquet(out).groupBy("feed_file").count().collect()}


def test_only_files_with_the_exact_header_are_read(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.mkdir(feed)
    _arrive(feed, "good.csv", HEADER)
    _arrive(feed, "case.csv", HEADER.replace("meter_id", "METER_ID"))
    _arrive(feed, "name.csv", HEADER.replace("meter_id", "foo"))
    _arrive(feed, "more.csv", HEADER + ",extra")
    _arrive(feed, "swapped.csv", HEADER.replace("hour,dayofweek", "dayofweek,hour"), 5000)
    _arrive(feed, "long.csv", HEADER, 5000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # many splits, if files could be split
    try:
        assert _lines_by_file(spark, feed, scratch_dir) == {"good.csv": 3, "long.csv": 5000}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_waiting_too_long_is_an_error(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.mkdir(feed)
    query = start_console_sink(feed_stream(spark, feed), os.path.join(scratch_dir, "ck"))
    with pytest.raises(TimeoutError):
        await_all([query], timeout_s=2)
    assert not query.isActive
