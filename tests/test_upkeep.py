"""When months are complete, a history that holds each reading once, and missing measures filled."""

from __future__ import annotations

import datetime as dt

import pytest

from meterspark.columns import HISTORY_COLUMNS
from meterspark.operators.filling import fill_missing
from meterspark.plans import upkeep as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.month_completeness, plans.MONTH_COMPLETENESS_SQL),
    (plans.compact_history_job, plans.COMPACT_HISTORY_JOB_SQL),
    (plans.fill_missing_readings_job, plans.FILL_MISSING_READINGS_JOB_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d, sql))


def test_kept_and_removed_rows_are_the_history(spark, sf_mid, scratch_dir):
    kept = sorted(r["reading_id"] for r in plans.compact_history_job(spark, sf_mid, scratch_dir).collect())
    removed = [r["reading_id"] for r in spark.read.parquet(f"{scratch_dir}/removed_readings").collect()]
    before = spark.read.parquet(f"{sf_mid}/power_history.parquet").select(*HISTORY_COLUMNS)
    assert removed and sorted(kept + removed) == sorted(r["reading_id"] for r in before.select("reading_id").collect())
    assert sorted(r["reading_id"] for r in plans.compact_history_job(spark, sf_mid, scratch_dir).collect()) == kept
    # A run that removes nothing leaves the removed rows as they are.
    assert spark.read.parquet(f"{scratch_dir}/removed_readings").count() == len(removed)


def test_gaps_are_filled_across_stretches_up_to_the_limit(spark):
    start = dt.datetime(2024, 1, 1, 5, 30)  # a stretch ends at 6:00
    values = {0: 1.0, 15: None, 45: None, 60: 5.0, 90: None, 121: 9.0, 130: None}
    rows = [(1, start + dt.timedelta(minutes=m), v) for m, v in values.items()] + [(2, start, None), (2, start + dt.timedelta(minutes=15), 7.0)]
    readings = spark.createDataFrame(rows, "meter_id long, timestamp timestamp, Voltage double")
    got = {(r["meter_id"], (r["timestamp"] - start).seconds // 60): (r["Voltage"], r["n_filled"]) for r in fill_missing(readings, measures=["Voltage"]).collect()}
    expected = {(1, m): (v, 0) for m, v in values.items()} | {(1, 15): (2.0, 1), (1, 45): (4.0, 1), (2, 0): (None, 0), (2, 15): (7.0, 0)}
    assert got == expected
