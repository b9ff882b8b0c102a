"""History replay through the stream scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators import anomaly as A
from meterspark.operators import models as ML
from meterspark.plans._common import history
from meterspark.plans.export import export_chunks
from meterspark.plans.models import train_rows
from meterspark.session import work_dir
from meterspark.sources.threshold_json import save_threshold
from meterspark.streaming.job import read_alerts, run_scoring
from meterspark.streaming.scoring import ALERT_COLUMNS


def build_artefacts(spark: SparkSession, data_dir: str, base: str) -> tuple[str, str]:
    """Store the threshold JSON and the linear model the scorer loads."""
    threshold_path, model_path = f"{base}/thresholds", f"{base}/linear_model"
    save_threshold(A.zscore_threshold(history(spark, data_dir, ["Global_active_power"])), threshold_path)
    ML.save_model(ML.fit_linear(train_rows(spark, data_dir)), model_path)
    return model_path, threshold_path


def replay_history_stream(spark: SparkSession, data_dir: str, size: int = 5000) -> DataFrame:
    """Export history as chunk files, then score the chunk folder as a stream.

    Every chunk file is read once; the alert rows are appended to a CSV folder with
    its own checkpoint and read back as the result.
    """
    base = work_dir(spark, "replay")
    chunks = f"{base}/chunks"
    export_chunks(spark, history(spark, data_dir), chunks, size)
    model_path, threshold_path = build_artefacts(spark, data_dir, base)
    run_scoring(
        spark,
        chunks,
        model_path,
        threshold_path,
        f"{base}/alerts",
        f"{base}/checkpoints",
        console=False,
        partition_column="chunk",
    )
    return read_alerts(spark, f"{base}/alerts").select(*ALERT_COLUMNS)


def _replay_sql() -> str:
    from meterspark.columns import ALERT_PREFIX, FEATURES, OK_STATUS
    from meterspark.plans.models import PREDICTION_SQL, linear_fit_ctes

    present = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    r3 = "CAST(round(CAST({x} AS DECIMAL(38, 12)), 3) AS DOUBLE)"
    return (
        linear_fit_ctes()
        + ",\nthr AS (SELECT avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS t FROM power_history "
        "WHERE Global_active_power IS NOT NULL AND NOT isnan(Global_active_power)),\n"
        "s AS (SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts, "
        f"CASE WHEN isnan(Global_active_power) THEN NULL ELSE Global_active_power END AS p, {PREDICTION_SQL} AS prediction "
        f"FROM power_history, fit WHERE {present}),\n"
        f"a AS (SELECT ts, {r3.format(x='p')} AS real, {r3.format(x='prediction')} AS pred, {r3.format(x='abs(p - prediction)')} AS error, "
        "CAST(CASE WHEN p > t THEN 1 ELSE 0 END AS INTEGER) AS anom_thr, "
        "CAST(CASE WHEN abs(p - prediction) > 1.5 THEN 1 ELSE 0 END AS INTEGER) AS anom_err FROM s, thr)\n"
        "SELECT ts AS timestamp, real, pred, error, anom_thr, anom_err, "
        f"CASE WHEN anom_thr = 1 OR anom_err = 1 THEN '{ALERT_PREFIX}' || CAST(real AS VARCHAR) || ')' ELSE '{OK_STATUS}' END AS status FROM a"
    )


REPLAY_HISTORY_STREAM_SQL = _replay_sql()
