"""Chunk export and replay slices: SQL checks, completeness and partition independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterspark.operators import chunks as K
from meterspark.operators.ordering import global_position
from meterspark.plans import export as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.chunk_export_job, plans.CHUNK_EXPORT_JOB_SQL),
    (plans.slice_except, plans.SLICE_EXCEPT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def _rows(spark, n, ties=True):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(seconds=(i // 3 if ties else i))) for i in range(n)]
    return spark.createDataFrame(rows, "reading_id long, timestamp timestamp")


def test_positions_are_exact_and_independent_of_partitioning(spark):
    df = _rows(spark, 1000)
    for parts in (1, 3, 8):
        with global_position(df.repartition(parts), ["timestamp", "reading_id"], num_partitions=5) as got:
            pos = {r.reading_id: r.position for r in got.collect()}
        assert pos == {i: i + 1 for i in range(1000)}


def test_chunks_with_remainder_and_exact_multiple(spark, scratch_dir):
    df = _rows(spark, 10)
    with K.assign_chunks(df, 5) as chunked:
        summary = sorted(K.chunk_summary(chunked).collect())
    assert [(r.chunk, r.n_rows) for r in summary] == [(1, 5), (2, 5)]
    with K.assign_chunks(_rows(spark, 1600), 750) as chunked:
        summary = sorted(K.chunk_summary(chunked).collect())
    assert [(r.chunk, r.n_rows) for r in summary] == [(1, 750), (2, 750), (3, 100)]


def test_written_chunks_hold_every_row_once_in_order(spark, sf_small, scratch_dir):
    hist = spark.read.parquet(f"{sf_small}/power_history.parquet")
    path = f"{scratch_dir}/chunks"
    plans.export_chunks(spark, hist, path, size=750)
    back = plans.read_chunks(spark, path)
    assert back.count() == hist.count()
    counts = sorted((r.chunk, r.n) for r in back.groupBy("chunk").agg(F.count("*").alias("n")).collect())
    assert all(n == 750 for _, n in counts[:-1]) and 0 < counts[-1][1] <= 750
    bounds = sorted((r.chunk, r.lo, r.hi) for r in back.groupBy("chunk").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect())
    assert all(bounds[i][2] <= bounds[i + 1][1] for i in range(len(bounds) - 1))


def test_slice_keeps_distinct_rows_not_in_prefix(spark, scratch_dir):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base, 1.0), (2, base + dt.timedelta(seconds=1), 2.0), (3, base + dt.timedelta(seconds=2), 2.0), (4, base + dt.timedelta(seconds=3), 3.0), (5, base + dt.timedelta(seconds=3), 3.0)]
    df = spark.createDataFrame(rows, "reading_id long, timestamp timestamp, v double")
    # rows 4 and 5 are the same reading stored twice: they appear once
    out = K.slice_except(df, f"{scratch_dir}/a", 1, 4, columns=["timestamp", "v"]).collect()
    assert len(out) == 3
    out = K.slice_except(df.withColumn("timestamp", F.lit(base)), f"{scratch_dir}/b", 1, 2, columns=["timestamp", "v"]).collect()
    assert [r.v for r in out] == [2.0]
