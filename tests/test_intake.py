"""New readings from the feed, files delivered twice, and incidents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterspark.columns import CALENDAR, FEED_SCHEMA, HISTORY_COLUMNS, MEASURES
from meterspark.operators.incidents import incidents
from meterspark.operators.intake import new_readings, repeated_files
from meterspark.plans import intake as plans
from meterspark.plans import models
from tests.oracle import assert_same, duck

CASES = [
    (plans.feed_to_history_job, plans.FEED_TO_HISTORY_JOB_SQL),
    (plans.repeated_feed_files, plans.REPEATED_FEED_FILES_SQL),
    (models.alert_incidents, models.ALERT_INCIDENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d, sql))


def test_a_second_run_adds_nothing(spark, sf_mid, scratch_dir):
    added = plans.feed_to_history_job(spark, sf_mid, scratch_dir).count()
    stored = spark.read.parquet(f"{scratch_dir}/power_history")
    before = spark.read.parquet(f"{sf_mid}/power_history.parquet").select(*HISTORY_COLUMNS)
    assert added > 0 and stored.count() == before.count() + added
    assert before.exceptAll(stored).isEmpty()
    assert stored.select("reading_id").distinct().count() == stored.count()
    assert plans.feed_to_history_job(spark, sf_mid, scratch_dir).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/power_history").count() == stored.count()


def _lines(spark, rows):
    # feed_file, meter_id, timestamp and power; the other columns don't vary.
    schema = "feed_file string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
    return spark.createDataFrame([(f, m, t, p, *[1.0] * 6, *[1] * 4) for f, m, t, p in rows], schema)


def _files(spark, rows):
    return spark.createDataFrame([(f, dt.datetime(2024, 11, day), "h") for f, day in rows], "feed_file string, arrived_at timestamp, header string")


def test_the_last_arrival_counts(spark):
    time = "2024-11-01T00:00:00.000Z"
    rows = [("a", 1, time, 1.0), ("b", 1, time, 2.0), ("b", 1, time, 3.0), ("a", 2, time, 9.0), ("z", 1, time, 8.0)]
    rows += [("b", 3, "2024-02-30T00:00:00.000Z", 1.0), ("b", 3, time + "\n", 1.0), ("b", 3, None, 1.0), ("b", 3, time, float("nan")), ("b", 3, time, None)]
    stored = spark.createDataFrame([(2, dt.datetime(2024, 11, 1))], "meter_id long, timestamp timestamp")
    got = new_readings(_lines(spark, rows), _files(spark, [("a", 3), ("b", 3)]), stored).collect()
    assert [(r["meter_id"], r["Global_active_power"], *[r[c] for c in CALENDAR]) for r in got] == [(1, 3.0, 0, 6, 11, 0)]


def test_copies_of_files(spark):
    one, two = ("1", 0.0), ("2", None)
    content = {"a": [one, two], "b": [two, one], "c": [one, one, two], "d": [one, two, two], "e": [one, two, one], "g": [("1", float("nan"))], "h": [("1", float("nan"))]}
    rows = [(f, 1, t, p) for f, lines in content.items() for t, p in lines] + [("i", 1, "1", -0.0), ("i", 1, "2", None)]
    files = _files(spark, [("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 9), ("f", 1), ("g", 2), ("h", 2), ("i", 6), ("j", 1)])
    got = {r["feed_file"]: (r["n_lines"], r["first_file"], r["is_repeat"]) for r in repeated_files(_lines(spark, rows), files).collect()}
    assert got == {
        "a": (2, "b", True), "b": (2, "b", False), "i": (2, "b", True), "c": (3, "c", False), "e": (3, "c", True), "d": (3, "d", False),
        "f": (0, "f", False), "j": (0, "j", False), "g": (1, "g", False), "h": (1, "g", True),
    }
    other = files.withColumn("header", F.when(F.col("feed_file") == "b", "H").otherwise("h"))
    assert {r["feed_file"] for r in repeated_files(_lines(spark, rows), other).where("is_repeat").collect()} == {"i", "e", "h"}


def test_incidents_across_midnight_and_of_a_busy_meter(spark):
    start = dt.datetime(2024, 1, 1, 23, 50)
    minutes = [0, 15, 15, 31, 46, 200]
    rows = [(1, start + dt.timedelta(minutes=m), p) for m, p in zip(minutes, [2.0, 5.0, 5.0, 1.0, 1.0, 7.0])]
    # A meter with most of the readings: one every five minutes for 40 days, without a pause.
    busy = spark.range(40 * 288).select(F.lit(2).alias("meter_id"), (F.lit(start) + F.make_dt_interval(mins=(F.col("id") * 5).cast("int"))).alias("timestamp"), (F.col("id") % 7).cast("double").alias("Global_active_power"))
    alerts = spark.createDataFrame(rows, "meter_id int, timestamp timestamp, Global_active_power double").unionByName(busy)
    got = sorted(tuple(r) for r in incidents(alerts).collect())
    at = [start + dt.timedelta(minutes=m) for m in minutes]
    assert got == [
        (1, at[0], at[1], 3, 5.0, at[1]),
        (1, at[3], at[4], 2, 1.0, at[3]),
        (1, at[5], at[5], 1, 7.0, at[5]),
        (2, start, start + dt.timedelta(minutes=5 * (40 * 288 - 1)), 40 * 288, 6.0, start + dt.timedelta(minutes=30)),
    ]
