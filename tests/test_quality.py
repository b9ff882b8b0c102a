"""Reading gaps against reference SQL and on readings built here."""

from __future__ import annotations

import datetime as dt

import pytest

from meterspark.operators.continuity import reading_gaps
from meterspark.plans import quality as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(plans.reading_gaps_per_meter(spark, d), duck(d, plans.READING_GAPS_PER_METER_SQL))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_energy_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(plans.daily_energy_per_meter(spark, d), duck(d, plans.DAILY_ENERGY_PER_METER_SQL))


def test_daily_energy_of_a_minute_meter(spark):
    from meterspark.operators.continuity import daily_energy

    base = dt.datetime(2024, 1, 1, 0, 0)
    # 60 one-minute readings of 2 kW (one stored twice) and a 30 Wh sub-meter each
    rows = [(1, base + dt.timedelta(minutes=m), 2.0, 10.0, 10.0, 10.0) for m in range(60)]
    rows.append(rows[5])
    df = spark.createDataFrame(rows, "meter_id long, timestamp timestamp, Global_active_power double, Sub_metering_1 double, Sub_metering_2 double, Sub_metering_3 double")
    r = daily_energy(df).collect()[0]
    assert r.n_readings == 60 and abs(r.energy_kwh - 2.0) < 1e-12
    assert abs(r.sub_metered_kwh - 1.8) < 1e-12 and abs(r.sub_metered_share - 0.9) < 1e-12


def test_gaps_across_midnight_and_repeated_readings(spark):
    base = dt.datetime(2024, 1, 1, 23, 57)
    minutes = [0, 1, 1, 2, 6, 7, 8]  # 23:57 .. 00:05; one reading stored twice
    rows = [(1, base + dt.timedelta(minutes=m)) for m in minutes] + [(2, base), (2, None)]
    df = spark.createDataFrame(rows, "meter_id long, timestamp timestamp")
    gaps = reading_gaps(df).collect()
    assert len(gaps) == 1
    g = gaps[0]
    assert g.meter_id == 1 and g.gap_seconds == 240 and g.cadence_seconds == 60 and g.n_missing == 3
    assert g.gap_start == base + dt.timedelta(minutes=2) and g.gap_end == base + dt.timedelta(minutes=6)
