"""The feed scorer on small files written here: header checks, dropped lines,
restart from the checkpoint, and the alert rules."""

from __future__ import annotations

import os

import pytest

from meterspark.columns import ALERT_PREFIX, FEED_HEADER, MEASURES, OK_STATUS
from meterspark.operators import anomaly as A
from meterspark.operators import models as ML
from meterspark.sources.threshold_json import save_threshold
from meterspark.streaming.job import read_alerts, run_scoring
from meterspark.streaming.scoring import alert_rows


def _line(ts: str, p: str, voltage: str = "240.0") -> str:
    return f"7,{ts},{p},0.1,{voltage},4.0,0.0,1.0,17.0,10,3,11,0"


def _write(folder: str, name: str, header: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")


@pytest.fixture()
def artefacts(spark, scratch_dir):
    rows = [(i, 7, float(i % 5), 0.1, 240.0 - (i % 7), 4.0 + i % 5, 0.0, 1.0, float(i % 19), i % 24, 1 + i % 7, 1 + i % 12, int(i % 7 in (0, 6))) for i in range(200)]
    cols = ["reading_id", "meter_id", *MEASURES, "hour", "dayofweek", "month", "is_weekend"]
    df = spark.createDataFrame(rows, cols)
    model_path, thr_path = f"{scratch_dir}/model", f"{scratch_dir}/thr"
    ML.save_model(ML.fit_linear(df), model_path)
    save_threshold(A.zscore_threshold(df), thr_path)
    return model_path, thr_path


def test_rejects_bad_headers_counts_drops_and_resumes(spark, scratch_dir, artefacts):
    model_path, thr_path = artefacts
    feed = os.path.join(scratch_dir, "incoming")
    os.makedirs(feed)
    _write(feed, "good_1.csv", FEED_HEADER, [_line("2024-11-01T00:00:00.000Z", "1.0"), _line("2024-11-01T00:01:00.000Z", "2.0", voltage=""), _line("2024-11-01T00:02:00.000Z", "")])
    _write(feed, "upper.csv", FEED_HEADER.upper(), [_line("2024-11-01T00:03:00.000Z", "1.0")])
    swapped = FEED_HEADER.replace("Voltage,Global_intensity", "Global_intensity,Voltage")
    _write(feed, "swapped.csv", swapped, [_line("2024-11-01T00:04:00.000Z", "1.0")])
    short = FEED_HEADER.rsplit(",", 1)[0]
    _write(feed, "short.csv", short, [_line("2024-11-01T00:05:00.000Z", "1.0").rsplit(",", 1)[0]])
    out, ck = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ck")
    run = run_scoring(spark, feed, model_path, thr_path, out, ck, console=True)
    rows = read_alerts(spark, out).collect()
    assert sorted(r.timestamp for r in rows) == ["2024-11-01T00:00:00.000Z", "2024-11-01T00:02:00.000Z"]
    null_p = [r for r in rows if r.timestamp.endswith("00:02:00.000Z")][0]
    assert null_p.real is None and null_p.error is None and null_p.anom_thr == 0 and null_p.anom_err == 0 and null_p.status == OK_STATUS
    assert sum(m["n_dropped"] for m in run.dropped) == 1
    assert spark.conf.get("spark.sql.caseSensitive") == "false"

    _write(feed, "good_2.csv", FEED_HEADER, [_line("2024-11-02T00:00:00.000Z", "3.0")])
    run_scoring(spark, feed, model_path, thr_path, out, ck, console=False)
    again = read_alerts(spark, out).collect()
    assert len(again) == 3
    assert sorted(r.timestamp for r in again)[-1] == "2024-11-02T00:00:00.000Z"

    run_scoring(spark, feed, model_path, thr_path, out, ck, console=False)
    assert read_alerts(spark, out).count() == 3


def test_alert_rules(spark):
    # power, prediction -> anom_thr, anom_err, status real text; threshold 4.0, error limit 1.5
    cases = [
        (4.0, 4.0, 0, 0, None),
        (3.0, 1.5, 0, 0, None),
        (4.0004, 4.0, 1, 0, "4.0"),
        (0.5, 2.5, 0, 1, "0.5"),
        (5.0, 1.0, 1, 1, "5.0"),
        (4.2635, 4.0, 1, 0, "4.264"),
        (float("nan"), 4.0, 0, 0, None),
        (None, 4.0, 0, 0, None),
    ]
    df = spark.createDataFrame([(str(i), p, q) for i, (p, q, *_) in enumerate(cases)], "timestamp string, Global_active_power double, prediction double")
    got = {r.timestamp: r for r in alert_rows(df, 4.0).collect()}
    for i, (_, _, thr, err, real_text) in enumerate(cases):
        r = got[str(i)]
        assert (r.anom_thr, r.anom_err) == (thr, err), i
        expected = OK_STATUS if real_text is None else f"{ALERT_PREFIX}{real_text})"
        assert r.status == expected, (i, r.status)


def test_null_threshold_raises_no_threshold_alerts(spark):
    df = spark.createDataFrame([("a", 9.0, 9.0)], "timestamp string, Global_active_power double, prediction double")
    r = alert_rows(df, None).collect()[0]
    assert r.anom_thr == 0 and r.status == OK_STATUS


def test_stop_while_running_then_resume(spark, scratch_dir, artefacts):
    import time

    from meterspark.streaming.job import LineCountReporter, start_scoring

    model_path, thr_path = artefacts
    feed = os.path.join(scratch_dir, "incoming")
    os.makedirs(feed)
    for f in range(6):
        _write(feed, f"part_{f}.csv", FEED_HEADER, [_line(f"2024-11-0{f + 1}T00:0{m}:00.000Z", f"{m}.5") for m in range(4)])
    out, ck = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ck")
    reporter = LineCountReporter()
    run = start_scoring(
        spark, feed, model_path, thr_path, out, ck, console=False, processing_time="1 second", max_files_per_trigger=1, reporter=reporter
    )
    q = run.queries[0]
    deadline = time.time() + 120
    while time.time() < deadline and not [p for p in q.recentProgress if p.numInputRows]:
        time.sleep(0.5)
    q.stop()
    # Listener events arrive on their own thread: give the last one a moment.
    wait_until = time.time() + 10
    while time.time() < wait_until and not reporter.batches.get(str(q.id)):
        time.sleep(0.2)
    spark.streams.removeListener(reporter)
    first = read_alerts(spark, out).count()
    assert 0 < first <= 24
    reported = reporter.batches.get(str(q.id), [])
    assert reported and all(b["n_lines"] == 4 and b["n_dropped"] == 0 for b in reported)
    run_scoring(spark, feed, model_path, thr_path, out, ck, console=False)
    rows = read_alerts(spark, out).collect()
    assert len(rows) == 24
    assert len({r.timestamp for r in rows}) == 24
