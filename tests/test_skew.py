"""Exact results when one key holds a third of the rows, checked by brute force on
rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from meterspark.operators import chunks as K
from meterspark.operators.continuity import reading_gaps
from meterspark.operators.ordering import global_position, top_n_per_group

BASE = dt.datetime(2024, 3, 1)


def _rows(n: int = 3000):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # a third of the rows: one meter at one instant
            rows.append((i, 1, BASE, rng.random()))
        else:
            rows.append((i, 2 + i % 17, BASE + dt.timedelta(minutes=rng.randrange(5000)), rng.random()))
    return rows


def test_positions_with_a_hot_timestamp(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, timestamp timestamp, p double")
    expected = {rid: pos + 1 for pos, (rid, *_) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    with global_position(df.repartition(7), ["timestamp", "reading_id"], num_partitions=6) as got:
        assert {r.reading_id: r.position for r in got.collect()} == expected
    with K.assign_chunks(df, 250, num_partitions=6) as chunked:
        sizes = sorted((r.chunk, r.n) for r in chunked.groupBy("chunk").agg(F.count("*").alias("n")).collect())
    assert sizes == [(c, 250) for c in range(1, 13)]


def test_top_k_of_a_hot_meter(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, timestamp timestamp, p double")
    got = top_n_per_group(df, ["meter_id"], [F.col("p").desc(), "timestamp", "reading_id"], 5).collect()
    by_meter = {}
    for r in rows:
        by_meter.setdefault(r[1], []).append(r)
    expected = {(m, rank + 1, r[0]) for m, rs in by_meter.items() for rank, r in enumerate(sorted(rs, key=lambda r: (-r[3], r[2], r[0]))[:5])}
    assert {(r.meter_id, r["rank"], r.reading_id) for r in got} == expected


def test_gaps_of_a_hot_meter_over_many_days(spark):
    # meter 1 reads every minute for 3 days with holes; meter 2 has 3 readings
    times = [BASE + dt.timedelta(minutes=m) for m in range(3 * 1440) if m % 500 not in (1, 2, 3)]
    rows = [(1, t) for t in times] + [(2, BASE), (2, BASE + dt.timedelta(minutes=1)), (2, BASE + dt.timedelta(minutes=3))]
    df = spark.createDataFrame(rows, "meter_id long, timestamp timestamp")
    got = sorted((r.meter_id, r.gap_start, r.gap_end, r.n_missing) for r in reading_gaps(df).collect())
    expected = []
    for m, ts in ((1, times), (2, [t for k, t in rows if k == 2])):
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 60:
                expected.append((m, a, b, int((b - a).total_seconds() // 60) - 1))
    assert got == sorted(expected)
