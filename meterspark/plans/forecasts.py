"""Jobs that fit models anew: from the day before, without one feature, and with newly fed readings."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import FEATURES, P
from meterspark.operators import models as ML
from meterspark.operators.hourly import DAY_AHEAD_FEATURES, day_ahead_cases, hourly_means
from meterspark.operators.linear import ablation, cross_products, independent
from meterspark.plans._common import history
from meterspark.plans.intake import UNSEEN_SQL, unseen_readings
from meterspark.plans.models import _COMPLETE_SQL, _TRAIN_SQL, TRAIN_ROWS_SQL, held_out_rows, least_squares_ctes, linear_model, train_rows
from meterspark.session import work_dir
from meterspark.sources.sinks import swap_in, write_parquet
from meterspark.sources.tables import path_exists

logger = logging.getLogger("meterspark")


def day_ahead_forecast_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forecast each meter's hourly load from that of the day before, for the last fifth of the time.

    Everything that the model learns from lies before that time.  It is stored at
    ``<out>/day_ahead_model``; the error is logged beside that of repeating the day before.
    """
    base = out or work_dir(spark, "day_ahead")
    write_parquet(day_ahead_cases(hourly_means(history(spark, data_dir, ["meter_id", "timestamp", P]))), f"{base}/day_ahead_cases")
    cases = spark.read.parquet(f"{base}/day_ahead_cases")
    at = F.unix_seconds("hour_start")
    first, last = cases.agg(F.min(at), F.max(at)).first()
    result = ["meter_id", "hour_start", "actual", "previous_day"]
    if first is None:
        return cases.select(*result, F.lit(None).cast("double").alias("forecast"))
    is_test = (at - first) * 5 >= (last - first) * 4
    train, test = cases.where(~is_test), cases.where(is_test)
    if train.isEmpty():
        return test.select(*result, F.lit(None).cast("double").alias("forecast"))
    # Within a short time some calendar parts say the same, which Spark's solver doesn't fit well.
    _, spread = cross_products(train, DAY_AHEAD_FEATURES)
    features = [DAY_AHEAD_FEATURES[i] for i in independent(spread, range(len(DAY_AHEAD_FEATURES)))] or DAY_AHEAD_FEATURES[:1]
    model = ML.fit_linear(train, features=features, label="actual")
    ML.save_model(model, f"{base}/day_ahead_model")
    forecasts = ML.predict(model, test).select(*result, F.col("prediction").alias("forecast"))
    errors = forecasts.agg(*[F.sqrt(F.avg((F.col("actual") - F.col(c)) ** 2)).alias(c) for c in ("forecast", "previous_day")]).first()
    logger.info(f"day_ahead_forecast_job: rmse {errors['forecast']}, repeating the day before {errors['previous_day']}")
    return forecasts


_MONTHS = "CAST(hour(h) AS INTEGER) AS hour, CAST(dayofweek(h) + 1 AS INTEGER) AS dayofweek, CAST(month(h) AS INTEGER) AS month, CAST(dayofweek(h) IN (0, 6) AS INTEGER) AS is_weekend"
DAY_AHEAD_FORECAST_JOB_SQL = (
    "WITH l AS (SELECT meter_id, date_trunc('hour', timestamp) AS h, avg(Global_active_power) AS load FROM power_history WHERE isfinite(Global_active_power) GROUP BY ALL),\n"
    f"c AS (SELECT a.meter_id, a.h AS hour_start, a.load AS actual, b.load AS previous_day, {_MONTHS.replace('(h)', '(a.h)')} FROM l a JOIN l b ON a.meter_id = b.meter_id AND a.h = b.h + INTERVAL 24 HOUR),\n"
    "t AS (SELECT *, 5 * (epoch(hour_start) - min(epoch(hour_start)) OVER ()) >= 4 * (max(epoch(hour_start)) OVER () - min(epoch(hour_start)) OVER ()) AS test FROM c),\n"
    + least_squares_ctes(f"SELECT {', '.join(DAY_AHEAD_FEATURES)}, actual AS y FROM t WHERE NOT test", DAY_AHEAD_FEATURES)
    + "\nSELECT meter_id, hour_start, actual, previous_day, b_intercept + "
    + " + ".join(f"b{i} * {c}" for i, c in enumerate(DAY_AHEAD_FEATURES))
    + " AS forecast FROM t, fit WHERE test"
)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the linear regression with all features and without each of them."""
    return ablation(train_rows(spark, data_dir), held_out_rows(spark, data_dir), FEATURES, P)


def _ablation_sql() -> str:
    fits, rows = [], []
    for n, left_out in enumerate([None, *FEATURES]):
        kept = [f for f in FEATURES if f != left_out]
        fits.append(least_squares_ctes(TRAIN_ROWS_SQL, kept, f"fit{n}"))
        guess = f"b_intercept + {' + '.join(f'b{i} * {c}' for i, c in enumerate(kept))}"
        rows.append(
            f"SELECT '{left_out or 'none'}' AS left_out, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, 1 - avg(e * e) / var_pop(y) AS r2 "
            f"FROM (SELECT Global_active_power AS y, Global_active_power - ({guess}) AS e FROM power_history, fit{n} WHERE {_COMPLETE_SQL} AND NOT ({_TRAIN_SQL}))"
        )
    return "WITH " + ",\n".join(fits) + "\n" + "\nUNION ALL ".join(rows)


FEATURE_ABLATION_SQL = _ablation_sql()


def retrain_and_promote_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compare the stored linear model with one that has also seen newly fed readings, and store the better one.

    The model is kept at ``<out>/linear_model``, where the scorer loads it; if there is none yet, that of
    the stored history is.  The later half of the time that the new readings span is the test.
    """
    base = out or work_dir(spark, "retrain")
    path = f"{base}/linear_model"
    write_parquet(unseen_readings(spark, data_dir, history(spark, data_dir, ["meter_id", "timestamp"])), f"{base}/new_readings")
    added = spark.read.parquet(f"{base}/new_readings")
    if not path_exists(spark, path):
        ML.save_model(linear_model(spark, data_dir), path)
    time = F.unix_micros("timestamp")
    first, last = added.agg(F.min(time), F.max(time)).first()
    late = time * 2 >= F.lit((first or 0) + (last or 0))
    columns = [P, *FEATURES]
    retrained = ML.fit_linear(train_rows(spark, data_dir).select(*columns).unionByName(added.where(~late).select(*columns)))
    tested = {}
    for name, model in (("current", ML.load_model(path)), ("retrained", retrained)):
        tested[name] = ML.regression_metrics(ML.predict(model, added.where(late))).first()
    wins = bool(tested["current"]["n"]) and tested["retrained"]["rmse"] < tested["current"]["rmse"]
    if wins:
        new = f"{path}-new-{uuid.uuid4().hex[:12]}"
        ML.save_model(retrained, new)
        swap_in(spark, new, path)
    logger.info(f"retrain_and_promote_job: {'retrained' if wins else 'current'} model is stored at {path}")
    rows = [(name, *t, (name == "retrained") == wins) for name, t in tested.items()]
    return spark.createDataFrame(rows, "model string, n bigint, rmse double, mae double, r2 double, promoted boolean")


_FEATURES = ", ".join(FEATURES)
RETRAIN_AND_PROMOTE_JOB_SQL = (
    f"WITH {UNSEEN_SQL},\n"
    "s AS (SELECT *, 2 * epoch_us(timestamp) >= min(epoch_us(timestamp)) OVER () + max(epoch_us(timestamp)) OVER () AS late FROM unseen),\n"
    + least_squares_ctes(TRAIN_ROWS_SQL, FEATURES, "current")
    + ",\n"
    + least_squares_ctes(f"{TRAIN_ROWS_SQL} UNION ALL SELECT {_FEATURES}, Global_active_power FROM s WHERE NOT late", FEATURES, "retrained")
    + ",\ne AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS model, Global_active_power AS y, Global_active_power - (b_intercept + {' + '.join(f'b{i} * {c}' for i, c in enumerate(FEATURES))}) AS e FROM s, {m} WHERE late"
        for m in ("current", "retrained")
    )
    + "),\nm AS (SELECT model, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, 1 - avg(e * e) / var_pop(y) AS r2 FROM e GROUP BY model)\n"
    "SELECT *, model = (SELECT arg_min(model, (rmse, model)) FROM m) AS promoted FROM m"
)
