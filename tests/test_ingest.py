"""Delivery jobs: repeats, conflicts, keyed merges and incremental runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meterspark.columns import MEASURES
from meterspark.operators import cleaning as C
from meterspark.operators import merge as M
from meterspark.plans import ingest as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.duplicate_lines_report, plans.DUPLICATE_LINES_REPORT_SQL),
    (plans.conflicting_readings, plans.CONFLICTING_READINGS_SQL),
    (plans.upsert_corrected_readings, plans.UPSERT_CORRECTED_READINGS_SQL),
    (plans.incremental_clean_restart, plans.INCREMENTAL_CLEAN_RESTART_SQL),
    (plans.exploration_report, plans.EXPLORATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def _raw(spark, rows):
    schema = "meter_id long, export_file string, exported_at timestamp, Date string, Time string, " + ", ".join(
        f"{m} string" for m in MEASURES
    )
    return spark.createDataFrame(rows, schema)


def _line(meter, file, time, p, exported):
    return (meter, file, exported, "3/1/2024", time, p, "0.1", "240.00", "4.0", "0.000", "1.000", "17.000")


def test_latest_valid_export_wins_and_rerun_changes_nothing(spark, scratch_dir):
    t0, t1, t2 = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 4)
    rows = [
        _line(1, "a.txt", "1:00:00", "1.000", t0),
        _line(1, "b.txt", "1:00:00", "2.000", t1),
        _line(1, "c.txt", "1:00:00", "?", t2),
        _line(1, "a.txt", "1:01:00", "1.000", t0),
        _line(1, "a.txt", "1:01:00", "1.000", t0),
        _line(2, "z.txt", "1:00:00", "5.000", t0),
        _line(2, "y.txt", "1:00:00", "6.000", t0),
    ]
    raw = _raw(spark, rows)
    valid = C.validated(raw).where("_valid")
    table = os.path.join(scratch_dir, "readings")
    M.merge_into(spark, valid, table)
    first = sorted(M.read_merged(spark, table).collect())
    got = {(r.meter_id, r.timestamp.minute): r for r in first}
    assert len(got) == 3
    assert got[(1, 0)].Global_active_power == 2.0 and got[(1, 0)].exported_at == t1
    assert got[(2, 0)].Global_active_power == 5.0 and got[(2, 0)].export_file == "z.txt"
    M.merge_into(spark, valid, table)
    assert sorted(M.read_merged(spark, table).collect()) == first


def test_incremental_runs_skip_processed_files(spark, scratch_dir):
    t0, t1 = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
    early = [_line(1, "a.txt", "1:00:00", "1.000", t0)]
    late = [_line(1, "b.txt", "1:00:00", "3.000", t1), _line(1, "b.txt", "2:00:00", "4.000", t1)]
    table, log = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "log")

    def run(rows):
        raw = _raw(spark, rows)
        return M.merge_new_files(spark, C.validated(raw).where("_valid"), raw, table, log)

    assert run(early) == 1
    assert run(early + late) == 1
    assert run(early + late) == 0
    rows = sorted((r.timestamp.hour, r.Global_active_power) for r in M.read_merged(spark, table).collect())
    assert rows == [(1, 3.0), (2, 4.0)]
