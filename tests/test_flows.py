"""The batch flow from raw exports to scorer artefacts, then the scorer on a feed file."""

from __future__ import annotations

import os

from meterspark.columns import FEED_HEADER
from meterspark.plans.flows import prepare_scoring
from meterspark.sources.threshold_json import load_threshold
from meterspark.streaming.job import read_alerts, run_scoring


def test_raw_exports_to_alerts(spark, sf_small, scratch_dir):
    raw = spark.read.parquet(f"{sf_small}/power_raw.parquet")
    art = prepare_scoring(spark, raw, f"{scratch_dir}/batch", fit_forest=False)
    assert art.audit["n_raw"] == raw.count() and art.audit["n_clean"] > 0
    assert load_threshold(spark, art.threshold) is not None
    assert art.metrics[0]["model"] == "linear" and art.metrics[0]["r2"] > 0.9

    feed = os.path.join(scratch_dir, "incoming")
    os.makedirs(feed)
    ready = spark.read.parquet(art.ml_ready).orderBy("timestamp").limit(50).collect()
    lines = [FEED_HEADER]
    for r in ready:
        ts = r.timestamp.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        values = [r.meter_id, ts, r.Global_active_power, r.Global_reactive_power, r.Voltage, r.Global_intensity,
                  r.Sub_metering_1, r.Sub_metering_2, r.Sub_metering_3, r.hour, r.dayofweek, r.month, r.is_weekend]
        lines.append(",".join(str(v) for v in values))
    with open(os.path.join(feed, "incoming_1.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    run_scoring(spark, feed, art.linear_model, art.threshold, f"{scratch_dir}/alerts", f"{scratch_dir}/ck", console=False)
    alerts = read_alerts(spark, f"{scratch_dir}/alerts").collect()
    assert len(alerts) == 50
    assert all(r.pred is not None for r in alerts)
