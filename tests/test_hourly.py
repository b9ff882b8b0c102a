"""The hourly load of a feed that brings late and repeated lines, in batches of any size."""

from __future__ import annotations

import os

import pytest

from meterspark.columns import FEED_HEADER
from meterspark.streaming.hourly import hourly_load, read_hourly_load, start_hourly_load
from meterspark.streaming.sinks import await_all
from meterspark.streaming.source import feed_stream


def _write(folder, name, rows, header=FEED_HEADER):
    os.makedirs(folder, exist_ok=True)
    lines = [f"{meter},2024-11-01T{time}.000Z,{power}" + ",1.0" * 6 + ",1" * 4 for meter, time, power in rows]
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([header, *lines, ""]))


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_late_lines_correct_an_hour_across_a_restart(spark, scratch_dir, files_per_batch):
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/load"

    def run():
        lines = feed_stream(spark, feed, max_files_per_trigger=files_per_batch)
        await_all([start_hourly_load(lines, out, f"{scratch_dir}/checkpoint", available_now=True)])
        return {(r["meter_id"], r["hour_start"].hour): tuple(r)[2:] for r in read_hourly_load(spark, out).collect()}

    _write(feed, "1.csv", [(1, "10:00:00", 2.0), (1, "10:30:00", 4.0), (1, "10:30:00", 4.0), (2, "10:00:00", -0.0), (2, "10:00:00", 0.0)])
    _write(feed, "2.csv", [(1, "10:00:00", 2.0), (1, "11:00:00", 1.0), (1, "11:00:00", ""), (1, "25:00:00", 1.0), (1, "11:10:00", "NaN")])
    first = run()
    assert first == {(1, 10): (2, 3.0, 4.0), (1, 11): (1, 1.0, 1.0), (2, 10): (1, 0.0, 0.0)}
    assert run() == first
    _write(feed, "3.csv", [(1, "10:45:00", 9.0), (1, "10:00:00", 5.0), (1, "10:30:00", 4.0)])
    _write(feed, "4.csv", [(1, "10:50:00", 99.0)], header=FEED_HEADER.upper())
    assert run() == first | {(1, 10): (4, 5.0, 9.0)}


def test_no_lines(spark):
    assert hourly_load(spark.createDataFrame([], "meter_id long, timestamp string, Global_active_power double")).count() == 0
