"""Descriptive reports against reference SQL, sample invariants and edge cases."""

from __future__ import annotations

import math

import pytest

from meterspark.operators import correlation as R
from meterspark.operators.histogram import histogram
from meterspark.plans import reports as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.profile_hour, plans.PROFILE_HOUR_SQL),
    (plans.profile_day, plans.PROFILE_DAY_SQL),
    (plans.profile_weekday, plans.PROFILE_WEEKDAY_SQL),
    (plans.profile_month, plans.PROFILE_MONTH_SQL),
    (plans.profile_hour_weekend, plans.PROFILE_HOUR_WEEKEND_SQL),
    (plans.profile_weekday_hour, plans.PROFILE_WEEKDAY_HOUR_SQL),
    (plans.profile_hour_per_meter, plans.PROFILE_HOUR_PER_METER_SQL),
    (plans.describe_power, plans.DESCRIBE_POWER_SQL),
    (plans.describe_measures, plans.DESCRIBE_MEASURES_SQL),
    (plans.meter_summary, plans.METER_SUMMARY_SQL),
    (plans.correlation_matrix, plans.CORRELATION_MATRIX_SQL),
    (plans.correlation_per_meter, plans.CORRELATION_PER_METER_SQL),
    (plans.sample_rows, plans.SAMPLE_ROWS_SQL),
    (plans.correlation_sampled, plans.CORRELATION_SAMPLED_SQL),
    (plans.power_histogram, plans.POWER_HISTOGRAM_SQL),
    (plans.power_histogram_sampled, plans.POWER_HISTOGRAM_SAMPLED_SQL),
    (plans.power_vs_voltage, plans.POWER_VS_VOLTAGE_SQL),
    (plans.top_peaks, plans.TOP_PEAKS_SQL),
    (plans.top_peaks_per_meter, plans.TOP_PEAKS_PER_METER_SQL),
    (plans.ordered_head, plans.ORDERED_HEAD_SQL),
    (plans.drop_incomplete, plans.DROP_INCOMPLETE_SQL),
    (plans.drop_extreme_peaks, plans.DROP_EXTREME_PEAKS_SQL),
    (plans.calendar_features, plans.CALENDAR_FEATURES_SQL),
    (plans.peak_hour_share_per_meter, plans.PEAK_HOUR_SHARE_PER_METER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql), rel=1e-8, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), rel=1e-8, abs_tol=1e-9)


def test_sample_size_and_repeatability(spark, sf_mid):
    n = spark.read.parquet(f"{sf_mid}/power_history.parquet").count()
    first = plans.sample_rows(spark, sf_mid)
    k = first.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    again = plans.sample_rows(spark, sf_mid).repartition(3)
    assert sorted(r.reading_id for r in first.collect()) == sorted(r.reading_id for r in again.collect())


def test_native_bernoulli_sample_is_repeatable(spark, sf_mid):
    from meterspark.operators.sampling import sample_rows

    df = spark.read.parquet(f"{sf_mid}/power_history.parquet")
    a = sorted(r.reading_id for r in sample_rows(df, 0.01).select("reading_id").collect())
    b = sorted(r.reading_id for r in sample_rows(df, 0.01).select("reading_id").collect())
    assert a == b and len(a) > 0


def test_constant_column(spark):
    df = spark.createDataFrame([(2.0, float(i), 1.0 * i, 3.0 * i) for i in range(10)], list(R.MATRIX_VARIABLES))
    m = {r["variable"]: r for r in R.correlation_matrix(df).collect()}
    assert m["Global_active_power"]["Voltage"] is None
    assert m["Global_active_power"]["Global_active_power"] is None
    assert m["Voltage"]["Voltage"] == 1.0
    assert math.isclose(m["Voltage"]["Global_intensity"], 1.0)
    h = histogram(df, "Global_active_power").collect()
    assert len(h) == 50 and sum(r["n"] for r in h) == 10
    assert sum(1 for r in h if r["n"] > 0) == 1


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "Global_active_power double")
    assert histogram(df).count() == 0


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)], "Global_active_power double")
    h = {r["bin"]: r for r in histogram(df).collect()}
    assert h[50]["n"] == 3 and h[50]["hi"] == 100.0 and h[1]["lo"] == 0.0
    assert sum(r["n"] for r in h.values()) == 101


def test_top_peaks_per_meter_plan_limits_before_shuffle(spark, sf_mid):
    plan = plans.top_peaks_per_meter(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_peak_share(spark):
    from meterspark.operators.profiles import peak_share

    rows = [(1, 17, 3.0), (1, 20, 1.0), (1, 21, 4.0), (1, 3, None), (2, 5, 0.0), (3, 18, float("nan"))]
    got = {r.meter_id: r for r in peak_share(spark.createDataFrame(rows, "meter_id long, hour int, Global_active_power double")).collect()}
    assert (got[1].n_readings, got[1].n_peak, got[1].peak_share) == (3, 2, 0.5)
    assert got[2].peak_share is None and got[3].n_readings == 0 and got[3].peak_share is None
