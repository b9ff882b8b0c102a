"""Model jobs: split, fit, score and evaluate regressions of active power."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import FEATURES, MAX_ERROR_KW, P
from meterspark.functions.alerts import over_limit
from meterspark.functions.numeric import is_number_present
from meterspark.operators import anomaly as A
from meterspark.operators import models as ML
from meterspark.operators.cleaning import drop_finite_incomplete
from meterspark.operators.incidents import MAX_GAP, incidents
from meterspark.plans._common import history
from meterspark.session import work_dir
from meterspark.sources.sinks import write_parquet

logger = logging.getLogger("meterspark")

_MODEL_INPUT = ["reading_id", "meter_id", "timestamp", P, *FEATURES]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings with their split."""
    return ML.with_split(ML.complete_rows(history(spark, data_dir, _MODEL_INPUT)))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir).where(F.col("split") == "train")


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings of the test part of the split."""
    return model_rows(spark, data_dir).where(F.col("split") == "test")


def linear_model(spark: SparkSession, data_dir: str):
    return ML.fit_linear(train_rows(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """reading_id, the ten features as an array of doubles, and the label."""
    return ML.assemble_features(history(spark, data_dir, _MODEL_INPUT))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of complete readings; reports the size of each part."""
    rows = model_rows(spark, data_dir).select("reading_id", "split")
    sizes = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    logger.info(f"train_test_split: train={sizes.get('train', 0)} test={sizes.get('test', 0)}")
    return rows


def fit_linear(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Coefficients of the least-squares fit (with intercept) on the training rows.

    The model is saved together with its feature assembly.
    """
    model = linear_model(spark, data_dir)
    ML.save_model(model, f"{out or work_dir(spark, 'fit_linear')}/linear_model")
    return ML.coefficients(spark, model)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 50-tree forest (depth at most 10, 32 bins, seed 42): depth and leaves per tree."""
    return ML.tree_summary(spark, ML.fit_forest(train_rows(spark, data_dir)))


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings scored with the linear model."""
    scored = ML.predict(linear_model(spark, data_dir), held_out_rows(spark, data_dir))
    return scored.select("reading_id", F.col(P).alias("label"), "prediction")


def predict_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings scored with the forest."""
    model = ML.fit_forest(train_rows(spark, data_dir))
    scored = ML.predict(model, held_out_rows(spark, data_dir))
    return scored.select("reading_id", F.col(P).alias("label"), "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out n, RMSE, MAE and R² of the linear model."""
    scored = ML.predict(linear_model(spark, data_dir), held_out_rows(spark, data_dir))
    return ML.regression_metrics(scored).select(F.lit("linear").alias("model"), "n", "rmse", "mae", "r2")


def fine_forest(train: DataFrame) -> PipelineModel:
    """Power follows intensity almost exactly: fine bins and free choice of features catch that."""
    return ML.fit_forest(train, bins=256, features_per_split="all")


def forecasting_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit both models on the training rows, evaluate on the test rows, save both."""
    out = out or work_dir(spark, "forecasting")
    # Both fits and tests read the split rows many times, and a table may be stored in fewer pieces than there are cores.
    pieces = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    write_parquet(model_rows(spark, data_dir).select("split", P, *FEATURES).repartition(pieces), f"{out}/model_rows")
    rows = spark.read.parquet(f"{out}/model_rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    sizes = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    logger.info(f"forecasting_job: train={sizes.get('train', 0)} test={sizes.get('test', 0)}")
    results = []
    for name, fit in (("linear", ML.fit_linear), ("random_forest", fine_forest)):
        model = fit(train)
        ML.save_model(model, f"{out}/{name}_model")
        results.append(ML.regression_metrics(ML.predict(model, test)).select(F.lit(name).alias("model"), "rmse", "mae", "r2"))
    return results[0].unionByName(results[1])


def model_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save the linear model, load it back, and score the test rows with both copies."""
    model = linear_model(spark, data_dir)
    path = f"{out or work_dir(spark, 'model_roundtrip')}/linear_model"
    ML.save_model(model, path)
    reloaded = ML.load_model(path)
    test = held_out_rows(spark, data_dir)
    both = ML.predict(reloaded, ML.predict(model, test).withColumnRenamed("prediction", "first"))
    return both.select("reading_id", F.col("first").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))


def residual_anomalies(spark: SparkSession, data_dir: str, max_error: float = MAX_ERROR_KW) -> DataFrame:
    """Complete readings (train and test) whose power is more than max_error from the model."""
    model = linear_model(spark, data_dir)
    scored = ML.predict(model, model_rows(spark, data_dir))
    return (
        scored.withColumn("abs_error", F.abs(F.col(P) - F.col("prediction")))
        .where(F.col("abs_error") > F.lit(float(max_error)))
        .select("reading_id", "meter_id", "timestamp", P, "prediction", "abs_error")
    )


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-model error on held-out readings per hour of day."""
    scored = ML.predict(linear_model(spark, data_dir), held_out_rows(spark, data_dir))
    return ML.error_by(scored, ["hour"])


def flagged_readings(spark: SparkSession, data_dir: str, max_error: float = MAX_ERROR_KW) -> DataFrame:
    """Stored readings with all features, their ``prediction``, its ``error`` and the two alert flags."""
    hist = history(spark, data_dir, ["reading_id", "meter_id", "timestamp", P, *FEATURES])
    threshold = A.threshold_value(hist)
    scored = ML.predict(linear_model(spark, data_dir), drop_finite_incomplete(hist, FEATURES))
    error = F.abs(F.col(P) - F.col("prediction"))
    flags = {"anom_thr": over_limit(F.col(P), threshold).cast("int"), "anom_err": over_limit(error, F.lit(float(max_error))).cast("int")}
    return scored.withColumns({"error": error, **flags})


def batch_alerts(spark: SparkSession, data_dir: str, max_error: float = MAX_ERROR_KW) -> DataFrame:
    """The stream's two alert rules applied to stored history in one batch run."""
    present = is_number_present(P)
    return flagged_readings(spark, data_dir, max_error).select(
        "reading_id",
        "timestamp",
        F.when(present, F.round(P, 3)).alias("real"),
        F.round("prediction", 3).alias("pred"),
        F.when(present, F.round("error", 3)).alias("error"),
        "anom_thr",
        "anom_err",
    )


def alert_incidents(spark: SparkSession, data_dir: str, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Each meter's alerts as incidents, so that one long overload is reported once."""
    flagged = flagged_readings(spark, data_dir).where("anom_thr = 1 OR anom_err = 1")
    return incidents(flagged, max_gap)


# Reference SQL.  DuckDB has no multiple regression, so the least-squares fit is
# stated directly: the centred normal equations cov(X) b = cov(X, y) are built with
# covar_pop and solved by Gauss-Jordan elimination, one CTE per pivot; the intercept
# is mean(y) - b · mean(X).

_COMPLETE_SQL = " AND ".join(f"coalesce(isfinite(CAST({c} AS DOUBLE)), false)" for c in (P, *FEATURES))
_TRAIN_SQL = "((('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT) % 100) < 80"


def least_squares_ctes(rows: str, features: Sequence[str], fit: str = "fit") -> str:
    """CTEs that end in ``fit``: the least-squares fit of ``y`` on ``features`` over the query ``rows``."""
    k = len(features)
    cols = [*features, "y"]
    parts = [
        f"{fit}_d AS ({rows})",
        f"{fit}_mu AS (SELECT " + ", ".join(f"avg({c}) AS m{i}" for i, c in enumerate(cols)) + f" FROM {fit}_d)",
        f"{fit}_g0 AS (SELECT "
        + ", ".join(f"covar_pop({cols[i]}, {cols[j]}) AS a{i}_{j}" for i in range(k) for j in range(k + 1))
        + f" FROM {fit}_d)",
    ]
    for p in range(k):
        exprs = []
        for i in range(k):
            for j in range(k + 1):
                if i == p:
                    exprs.append(f"a{p}_{j} / a{p}_{p} AS a{i}_{j}")
                else:
                    exprs.append(f"a{i}_{j} - a{i}_{p} * a{p}_{j} / a{p}_{p} AS a{i}_{j}")
        parts.append(f"{fit}_g{p + 1} AS (SELECT {', '.join(exprs)} FROM {fit}_g{p})")
    beta = ", ".join(f"a{i}_{k} AS b{i}" for i in range(k))
    intercept = f"m{k} - (" + " + ".join(f"a{i}_{k} * m{i}" for i in range(k)) + ")"
    parts.append(f"{fit} AS (SELECT {intercept} AS b_intercept, {beta} FROM {fit}_g{k}, {fit}_mu)")
    return ",\n".join(parts)


TRAIN_ROWS_SQL = f"SELECT {', '.join(FEATURES)}, Global_active_power AS y FROM power_history WHERE {_COMPLETE_SQL} AND {_TRAIN_SQL}"


def linear_fit_ctes() -> str:
    return "WITH " + least_squares_ctes(TRAIN_ROWS_SQL, FEATURES)


PREDICTION_SQL = "b_intercept + " + " + ".join(f"b{i} * {c}" for i, c in enumerate(FEATURES))
_SCORED = f"scored AS (SELECT h.*, {PREDICTION_SQL} AS prediction FROM power_history h, fit WHERE {_COMPLETE_SQL})"

FIT_LINEAR_SQL = (
    linear_fit_ctes()
    + "\nSELECT 'intercept' AS term, b_intercept AS value FROM fit UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}', b{i} FROM fit" for i, c in enumerate(FEATURES))
)

PREDICT_LINEAR_SQL = (
    linear_fit_ctes()
    + f",\n{_SCORED}\nSELECT reading_id, Global_active_power AS label, prediction FROM scored WHERE NOT ({_TRAIN_SQL})"
)

REGRESSION_METRICS_SQL = (
    linear_fit_ctes()
    + f",\n{_SCORED}, e AS (SELECT Global_active_power AS y, Global_active_power - prediction AS e FROM scored WHERE NOT ({_TRAIN_SQL}))\n"
    "SELECT 'linear' AS model, CAST(count(*) AS BIGINT) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, "
    "1 - avg(e * e) / var_pop(y) AS r2 FROM e"
)

RESIDUAL_ANOMALIES_SQL = (
    linear_fit_ctes()
    + f",\n{_SCORED}\nSELECT reading_id, meter_id, timestamp, Global_active_power, prediction, "
    "abs(Global_active_power - prediction) AS abs_error FROM scored WHERE abs(Global_active_power - prediction) > 1.5"
)

FORECAST_ERROR_BY_HOUR_SQL = (
    linear_fit_ctes()
    + f",\n{_SCORED}, e AS (SELECT hour, Global_active_power - prediction AS e FROM scored WHERE NOT ({_TRAIN_SQL}))\n"
    "SELECT hour, CAST(count(*) AS BIGINT) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias FROM e GROUP BY hour"
)

MODEL_ROUNDTRIP_SQL = (
    linear_fit_ctes()
    + f",\n{_SCORED}\nSELECT reading_id, prediction, prediction AS reloaded_prediction FROM scored WHERE NOT ({_TRAIN_SQL})"
)

_FEATURES_FINITE_SQL = " AND ".join(f"coalesce(isfinite(CAST({c} AS DOUBLE)), false)" for c in FEATURES)
_ROUND3 = "CAST(round(CAST({x} AS DECIMAL(38, 12)), 3) AS DOUBLE)"
BATCH_ALERTS_SQL = (
    linear_fit_ctes()
    + ",\nthr AS (SELECT avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS t FROM power_history "
    "WHERE Global_active_power IS NOT NULL AND NOT isnan(Global_active_power)),\n"
    f"s AS (SELECT reading_id, timestamp, CASE WHEN isnan(Global_active_power) THEN NULL ELSE Global_active_power END AS p, {PREDICTION_SQL} AS prediction "
    f"FROM power_history, fit WHERE {_FEATURES_FINITE_SQL})\n"
    f"SELECT reading_id, timestamp, {_ROUND3.format(x='p')} AS real, {_ROUND3.format(x='prediction')} AS pred, "
    f"{_ROUND3.format(x='abs(p - prediction)')} AS error, "
    "CAST(CASE WHEN p > t THEN 1 ELSE 0 END AS INTEGER) AS anom_thr, "
    "CAST(CASE WHEN abs(p - prediction) > 1.5 THEN 1 ELSE 0 END AS INTEGER) AS anom_err FROM s, thr"
)

TRAIN_TEST_SPLIT_SQL = (
    f"SELECT reading_id, CASE WHEN {_TRAIN_SQL} THEN 'train' ELSE 'test' END AS split FROM power_history WHERE {_COMPLETE_SQL}"
)

ALERT_INCIDENTS_SQL = (
    linear_fit_ctes()
    + ",\nthr AS (SELECT avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS t FROM power_history "
    "WHERE Global_active_power IS NOT NULL AND NOT isnan(Global_active_power)),\n"
    f"a AS (SELECT meter_id, timestamp, Global_active_power AS p FROM power_history, fit, thr WHERE {_FEATURES_FINITE_SQL} "
    f"AND NOT isnan(Global_active_power) AND (Global_active_power > t OR abs(Global_active_power - ({PREDICTION_SQL})) > 1.5)),\n"
    "s AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER m <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS opens "
    "FROM a WINDOW m AS (PARTITION BY meter_id ORDER BY timestamp)),\n"
    "r AS (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run FROM s)\n"
    "SELECT meter_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_alerts, max(p) AS peak_power, "
    "arg_min(timestamp, (-p, timestamp)) AS peak_ts FROM r GROUP BY meter_id, run"
)

ASSEMBLE_FEATURES_SQL = (
    f"SELECT reading_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}] AS features, Global_active_power AS label "
    f"FROM power_history WHERE {_COMPLETE_SQL}"
)
