"""Anomaly jobs against reference SQL, plus edge cases on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterspark.operators import anomaly as A
from meterspark.plans import anomaly as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.zscore_threshold, plans.ZSCORE_THRESHOLD_SQL),
    (plans.zscore_flag, plans.ZSCORE_FLAG_SQL),
    (plans.anomaly_rate, plans.ANOMALY_RATE_SQL),
    (plans.top_anomalies, plans.TOP_ANOMALIES_SQL),
    (plans.zscore_threshold_per_meter, plans.ZSCORE_THRESHOLD_PER_METER_SQL),
    (plans.anomaly_rate_per_meter, plans.ANOMALY_RATE_PER_METER_SQL),
    (plans.top_anomalies_per_meter, plans.TOP_ANOMALIES_PER_METER_SQL),
    (plans.anomaly_profile_hour, plans.ANOMALY_PROFILE_HOUR_SQL),
    (plans.anomaly_count_by_month, plans.ANOMALY_COUNT_BY_MONTH_SQL),
    (plans.threshold_roundtrip, plans.THRESHOLD_ROUNDTRIP_SQL),
    (plans.zscore_anomaly_job, plans.ZSCORE_ANOMALY_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def _frame(spark, values):
    rows = [(i, f"2024-01-01 00:00:{i:02d}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "reading_id long, ts string, Global_active_power double").withColumn(
        "timestamp", F.to_timestamp("ts")
    ).drop("ts")


def test_threshold_of_no_rows_and_one_row_is_null(spark):
    for values in ([], [1.0], [None, float("nan"), 2.0]):
        df = _frame(spark, values)
        row = A.zscore_threshold(df).collect()[0]
        assert row["threshold"] is None
        rate = A.anomaly_rate(df, A.threshold_value(df)).collect()[0]
        assert rate["n_anomalies"] == 0


def test_constant_column_has_no_anomalies(spark):
    df = _frame(spark, [2.0] * 10)
    row = A.zscore_threshold(df).collect()[0]
    assert row["std_power"] == 0.0 and row["threshold"] == 2.0
    flagged = A.zscore_flag(df, A.threshold_value(df))
    assert flagged.where("is_anomaly = 1").count() == 0


def test_equal_to_threshold_is_normal_and_nan_is_never_flagged(spark):
    df = _frame(spark, [1.0, 1.0, 1.0, 1.0, 9.0, float("nan"), None])
    thr = A.zscore_threshold(df).collect()[0]["threshold"]
    flagged = A.zscore_flag(df, F.lit(9.0)).collect()
    assert all(r["is_anomaly"] == 0 for r in flagged)
    flagged = A.zscore_flag(df, F.lit(thr)).orderBy("reading_id").collect()
    assert [r["is_anomaly"] for r in flagged] == [0, 0, 0, 0, int(9.0 > thr), 0, 0]


def test_threshold_roundtrip_is_bit_exact(spark, sf_mid):
    from meterspark.plans._common import history

    computed = A.zscore_threshold(history(spark, sf_mid, ["Global_active_power"])).collect()[0]
    stored = plans.threshold_roundtrip(spark, sf_mid).collect()[0]
    assert tuple(stored) == tuple(computed)


def test_threshold_roundtrip_keeps_null(spark, scratch_dir):
    from meterspark.sources.threshold_json import load_threshold, read_threshold, save_threshold

    df = _frame(spark, [1.0])
    path = scratch_dir + "/t"
    save_threshold(A.zscore_threshold(df), path)
    save_threshold(A.zscore_threshold(df), path)
    row = read_threshold(spark, path).collect()
    assert len(row) == 1 and row[0]["threshold"] is None and row[0]["mean_power"] == 1.0
    assert load_threshold(spark, path) is None
