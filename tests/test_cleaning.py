"""Cleaning jobs against reference SQL, and the hand-made edge rows of the export format."""

from __future__ import annotations

import datetime as dt

import pytest

from meterspark.columns import MEASURES
from meterspark.operators import cleaning as C
from meterspark.plans import cleaning as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.parse_timestamp, plans.PARSE_TIMESTAMP_SQL),
    (plans.parse_measures, plans.PARSE_MEASURES_SQL),
    (plans.row_audit, plans.ROW_AUDIT_SQL),
    (plans.quarantine_bad_lines, plans.QUARANTINE_BAD_LINES_SQL),
    (plans.clean_raw_readings, plans.CLEAN_RAW_READINGS_SQL),
    (plans.build_ml_ready, plans.BUILD_ML_READY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


EDGE_LINES = [
    ("6/1/2024", "23:59:00", "1.500", "0.100", "240.00", "6.2", "0", "1", "17"),
    ("07/01/2024", "00:00:00", "12.000", "0.200", "231.00", "51.0", "38", "0", "18"),
    ("1/2/2024", "7:05:00", "12.001", "0.200", "230.50", "51.2", "38", "2", "18"),
    ("8/1/2024", "8:00:00", "?", "?", "?", "?", "?", "?", ""),
    ("8/1/2024", "8:01:00", "0.400", "0.050", "?", "1.8", "0", "0", "0"),
    ("31/2/2024", "8:02:00", "0.400", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "8:03:00", "abc", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "8:04:00", "NaN", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "", "0.400", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", None, "0.400", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "8:05:00", "0,118", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "8:06:00", "1e3", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "108:06:00", "1.0", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("2024-03-05", "8:07:00", "1.0", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "8:08:00", "1.5\n", "0.050", "241.00", "1.8", "0", "0", "0"),
    ("8/1/2024", "8:09:00\n", "1.5", "0.050", "241.00", "1.8", "0", "0", "0"),
]


@pytest.fixture()
def edge_raw(spark):
    rows = [(1, f"ex_{i}.txt", dt.datetime(2024, 3, 1), *line) for i, line in enumerate(EDGE_LINES)]
    schema = "meter_id long, export_file string, exported_at timestamp, Date string, Time string, " + ", ".join(
        f"{m} string" for m in MEASURES
    )
    return spark.createDataFrame(rows, schema)


def test_edge_lines_kept_and_dropped(edge_raw):
    kept = C.clean(edge_raw).orderBy("timestamp").collect()
    assert len(kept) == 3
    sat, sun, feb = sorted(kept, key=lambda r: r["timestamp"])
    assert (sat["weekday"], sat["is_weekend"], sat["hour"]) == (7, 1, 23)
    assert (sun["weekday"], sun["is_weekend"], sun["hour"]) == (1, 1, 0)
    assert (feb["day"], feb["month"], feb["weekday"], feb["is_weekend"]) == (1, 2, 5, 0)
    assert sat["Sub_metering_3"] == 17.0
    capped = C.clean(edge_raw, max_kw=12.0).collect()
    assert sorted(r["Global_active_power"] for r in capped) == [1.5, 12.0]


def test_quarantine_partitions_the_input(edge_raw):
    bad = C.quarantine(edge_raw).collect()
    assert len(bad) + C.clean(edge_raw).count() == len(EDGE_LINES)
    reasons = {r["export_file"]: r["reason"] for r in bad}
    assert reasons["ex_3.txt"] == "missing_measure"
    assert reasons["ex_4.txt"] == "missing_measure"
    assert reasons["ex_5.txt"] == "bad_timestamp"
    assert reasons["ex_6.txt"] == "bad_number"
    assert reasons["ex_7.txt"] == "bad_number"
    assert reasons["ex_8.txt"] == "bad_timestamp"
    assert reasons["ex_9.txt"] == "bad_timestamp"
    assert reasons["ex_10.txt"] == "bad_number"
    assert reasons["ex_11.txt"] == "bad_number"
    assert reasons["ex_12.txt"] == "bad_timestamp"
    assert reasons["ex_13.txt"] == "bad_timestamp"
    assert reasons["ex_14.txt"] == "bad_number"
    assert reasons["ex_15.txt"] == "bad_timestamp"


def test_row_audit_counts(edge_raw):
    row = C.row_audit(edge_raw).collect()[0]
    assert (row["n_raw"], row["n_cols"], row["n_clean"], row["n_dropped"]) == (16, 12, 3, 13)
