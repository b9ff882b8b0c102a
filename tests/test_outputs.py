"""Side outputs that jobs write: the correlation CSV, the exploration tables and the
cleaned table with its profiles."""

from __future__ import annotations

import glob
import math
import os

from meterspark.plans import anomaly, cleaning, export, ingest, reports
from meterspark.session import checkpoint_dir


def _latest(spark, name: str) -> str:
    """The newest run folder of job ``name`` under the session's work folder."""
    base = checkpoint_dir(spark).replace("file:", "")
    return max(glob.glob(os.path.join(base, "meterspark-work", f"{name}-*")), key=os.path.getmtime)


def test_correlation_csv_has_variable_column_first(spark, sf_mid):
    reports.correlation_sampled(spark, sf_mid).collect()
    out = _latest(spark, "correlation_sampled")
    files = glob.glob(os.path.join(out, "correlation_matrix", "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "variable,Global_active_power,Voltage,Global_reactive_power,Global_intensity"
    assert len(lines) == 5 and lines[1].startswith("Global_active_power,1.0,")


def test_exploration_side_outputs(spark, sf_mid):
    weekdays = ingest.exploration_report(spark, sf_mid).collect()
    assert sorted(r.weekday for r in weekdays) == list(range(1, 8))
    out = _latest(spark, "exploration")
    capped = spark.read.parquet(os.path.join(out, "cleaned"))
    assert capped.where("Global_active_power > 12").count() == 0
    n = capped.count()
    sample = spark.read.parquet(os.path.join(out, "sample"))
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    hist = spark.read.parquet(os.path.join(out, "histogram")).collect()
    assert len(hist) == 50 and sum(r.n for r in hist) == k
    assert spark.read.parquet(os.path.join(out, "scatter")).count() == k
    assert spark.read.parquet(os.path.join(out, "avg_hour")).count() == 24


def test_cleaned_table_and_profiles_are_written(spark, sf_small):
    cleaned = cleaning.clean_raw_readings(spark, sf_small)
    out = _latest(spark, "clean_raw_readings")
    hours = spark.read.parquet(os.path.join(out, "avg_hour"))
    assert hours.columns == ["hour", "avg_consumption_hour"]
    days = spark.read.parquet(os.path.join(out, "avg_day"))
    assert days.columns == ["day", "avg_consumption_day"]
    assert cleaned.count() > 0


def test_profiles_match_their_definition(spark, sf_mid):
    from pyspark.sql import functions as F

    cleaning.clean_raw_readings(spark, sf_mid)
    out = _latest(spark, "clean_raw_readings")
    table = spark.read.parquet(os.path.join(out, "cleaned"))
    for key, name in (("hour", "avg_consumption_hour"), ("day", "avg_consumption_day")):
        got = {r[0]: r[1] for r in spark.read.parquet(os.path.join(out, f"avg_{key}")).collect()}
        want = {r[0]: r[1] for r in table.groupBy(key).agg(F.avg("Global_active_power")).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_a_second_run_replaces_what_the_first_left(spark, sf_small, scratch_dir):
    for job, table in ((cleaning.clean_raw_readings, "cleaned"), (cleaning.build_ml_ready, "ml_ready")):
        once = job(spark, sf_small, out=scratch_dir).count()
        job(spark, sf_small, out=scratch_dir)
        assert spark.read.parquet(f"{scratch_dir}/{table}").count() == once
    for _ in range(2):
        anomaly.zscore_anomaly_job(spark, sf_small, out=scratch_dir)
    assert spark.read.json(f"{scratch_dir}/thresholds").count() == 1
    summary = export.chunk_export_job(spark, sf_small, size=700, out=scratch_dir).collect()
    assert sorted(export.chunk_export_job(spark, sf_small, size=700, out=scratch_dir).collect()) == sorted(summary)
