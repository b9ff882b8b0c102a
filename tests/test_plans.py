"""Physical plans: work stays in the JVM, filters reach the scan, top-k avoids full
sorts and per-meter work is limited before the shuffle."""

from __future__ import annotations

import pytest

from meterspark.plans import anomaly, cleaning, ingest, models, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning (without the initial plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


JOBS = [
    anomaly.zscore_flag,
    anomaly.top_anomalies_per_meter,
    anomaly.anomaly_count_by_month,
    cleaning.parse_measures,
    cleaning.row_audit,
    reports.profile_hour_per_meter,
    reports.correlation_matrix,
    reports.power_histogram,
    reports.describe_measures,
    reports.top_peaks_per_meter,
    ingest.conflicting_readings,
    ingest.duplicate_lines_report,
    models.predict_linear,
    models.batch_alerts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf_small, job):
    text = final_plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, node


def test_filter_and_columns_reach_the_scan(spark, sf_small):
    df = reports.drop_extreme_peaks(spark, sf_small)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(Global_active_power), LessThanOrEqual(Global_active_power,12.0)]" in text
    narrow = plan_text(reports.profile_hour(spark, sf_small))
    assert "ReadSchema: struct<Global_active_power:double,hour:int>" in narrow


def test_global_top_k_has_no_full_sort(spark, sf_small):
    assert "TakeOrderedAndProject" in final_plan(reports.top_peaks(spark, sf_small))


def test_per_meter_top_k_limits_before_the_shuffle(spark, sf_small):
    text = final_plan(reports.top_peaks_per_meter(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_conflicts_combine_copies_before_each_shuffle(spark, sf_small):
    lines = final_plan(ingest.conflicting_readings(spark, sf_small)).split("\n")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # The node below every exchange is a partial aggregate.
    for i in exchanges:
        below = next(line for line in lines[i + 1:] if "HashAggregate" in line or "Scan" in line)
        assert "HashAggregate" in below and "partial_" in below


def test_repeated_lines_are_dealt_before_they_are_counted(spark, sf_small):
    lines = final_plan(ingest.duplicate_lines_report(spark, sf_small)).split("\n")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    assert not any("HashAggregate" in line for line in lines[exchanges[0]:])


def test_threshold_is_a_scalar_subquery_not_a_join(spark, sf_small):
    text = final_plan(anomaly.zscore_flag(spark, sf_small))
    assert "Subquery" in text and "Join" not in text


def test_correlation_matrix_is_one_pass(spark, sf_small):
    text = final_plan(reports.correlation_matrix(spark, sf_small))
    assert text.count("Scan parquet") == 1
