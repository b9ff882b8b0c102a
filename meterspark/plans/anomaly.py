"""Anomaly reports over stored history: the global mean + 3σ rule and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import P
from meterspark.operators import anomaly as A
from meterspark.plans._common import history

_COUNTED = "Global_active_power IS NOT NULL AND NOT isnan(Global_active_power)"


def zscore_threshold(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Global threshold: mean active power plus k sample standard deviations."""
    return A.zscore_threshold(history(spark, data_dir, [P]), k=k)


ZSCORE_THRESHOLD_SQL = f"""
SELECT avg(Global_active_power) AS mean_power,
       stddev_samp(Global_active_power) AS std_power,
       avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS threshold
FROM power_history
WHERE {_COUNTED}
"""


def zscore_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with is_anomaly = 1 when its power exceeds the global threshold."""
    df = history(spark, data_dir, ["reading_id", "timestamp", P])
    return A.zscore_flag(df, A.threshold_value(df)).select("reading_id", "timestamp", P, F.col("is_anomaly").cast("int"))


ZSCORE_FLAG_SQL = f"""
WITH t AS (
  SELECT avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS thr
  FROM power_history WHERE {_COUNTED}
)
SELECT reading_id, timestamp, Global_active_power,
       CAST(CASE WHEN Global_active_power > thr AND NOT isnan(Global_active_power) THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
FROM power_history, t
"""


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of readings above the global threshold."""
    df = history(spark, data_dir, [P])
    return A.anomaly_rate(df, A.threshold_value(df)).select("n_anomalies", "n_total", "pct")


ANOMALY_RATE_SQL = f"""
WITH c AS (SELECT Global_active_power AS p FROM power_history WHERE {_COUNTED}),
t AS (SELECT avg(p) + 3 * stddev_samp(p) AS thr FROM c)
SELECT CAST(count(*) FILTER (WHERE p > thr) AS BIGINT) AS n_anomalies,
       CAST(count(*) AS BIGINT) AS n_total,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE p > thr) / count(*) END AS pct
FROM c, t
"""


def top_anomalies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n anomalous readings with the highest power, ties by time then id."""
    df = history(spark, data_dir, ["reading_id", "timestamp", P])
    return A.top_anomalies(df, A.threshold_value(df), n).select(
        "rank", "reading_id", "timestamp", P, F.col("is_anomaly").cast("int")
    )


TOP_ANOMALIES_SQL = f"""
WITH c AS (SELECT reading_id, timestamp, Global_active_power FROM power_history WHERE {_COUNTED}),
t AS (SELECT avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS thr FROM c)
SELECT CAST(row_number() OVER (ORDER BY Global_active_power DESC, timestamp, reading_id) AS INTEGER) AS rank,
       reading_id, timestamp, Global_active_power, CAST(1 AS INTEGER) AS is_anomaly
FROM c, t
WHERE Global_active_power > thr
ORDER BY rank
LIMIT 20
"""


def zscore_threshold_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's own threshold and how many of its readings exceed it."""
    return A.zscore_threshold_per_meter(history(spark, data_dir, ["meter_id", P]))


ZSCORE_THRESHOLD_PER_METER_SQL = f"""
WITH c AS (SELECT meter_id, Global_active_power AS p FROM power_history WHERE {_COUNTED}),
s AS (SELECT meter_id, avg(p) AS mean_power, stddev_samp(p) AS std_power,
             avg(p) + 3 * stddev_samp(p) AS threshold, CAST(count(*) AS BIGINT) AS n_total
      FROM c GROUP BY meter_id)
SELECT s.meter_id, mean_power, std_power, threshold, n_total,
       CAST((SELECT count(*) FROM c WHERE c.meter_id = s.meter_id AND c.p > s.threshold) AS BIGINT) AS n_anomalies
FROM s
"""


def anomaly_rate_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each meter's readings above the global threshold."""
    df = history(spark, data_dir, ["meter_id", P])
    return A.anomaly_rate_by(df, A.threshold_value(df), ["meter_id"]).select("meter_id", "n_total", "n_anomalies", "pct")


ANOMALY_RATE_PER_METER_SQL = f"""
WITH c AS (SELECT meter_id, Global_active_power AS p FROM power_history WHERE {_COUNTED}),
t AS (SELECT avg(p) + 3 * stddev_samp(p) AS thr FROM c)
SELECT meter_id, CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE p > thr) AS BIGINT) AS n_anomalies,
       100.0 * count(*) FILTER (WHERE p > thr) / count(*) AS pct
FROM c, t GROUP BY meter_id
"""


def top_anomalies_per_meter(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Every meter's n highest readings above its own threshold."""
    df = history(spark, data_dir, ["reading_id", "meter_id", "timestamp", P])
    return A.top_anomalies_per_meter(df, n).select("meter_id", "rank", "reading_id", "timestamp", P, "threshold")


TOP_ANOMALIES_PER_METER_SQL = f"""
WITH c AS (SELECT reading_id, meter_id, timestamp, Global_active_power FROM power_history WHERE {_COUNTED}),
s AS (SELECT meter_id, avg(Global_active_power) + 3 * stddev_samp(Global_active_power) AS threshold FROM c GROUP BY meter_id),
r AS (SELECT c.meter_id, CAST(row_number() OVER (PARTITION BY c.meter_id ORDER BY Global_active_power DESC, timestamp, reading_id) AS INTEGER) AS rank,
             reading_id, timestamp, Global_active_power, threshold
      FROM c JOIN s USING (meter_id) WHERE Global_active_power > threshold)
SELECT * FROM r WHERE rank <= 5
"""


def anomaly_profile_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly counts and rates per hour of day under the global threshold."""
    df = history(spark, data_dir, ["hour", P])
    return A.anomaly_rate_by(df, A.threshold_value(df), ["hour"]).select("hour", "n_total", "n_anomalies", "pct")


ANOMALY_PROFILE_HOUR_SQL = f"""
WITH c AS (SELECT hour, Global_active_power AS p FROM power_history WHERE {_COUNTED}),
t AS (SELECT avg(p) + 3 * stddev_samp(p) AS thr FROM c)
SELECT hour, CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE p > thr) AS BIGINT) AS n_anomalies,
       100.0 * count(*) FILTER (WHERE p > thr) / count(*) AS pct
FROM c, t GROUP BY hour
"""


def anomaly_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly counts per calendar month (year, month of the UTC reading time)."""
    df = history(spark, data_dir, ["timestamp", P])
    keys = [F.year("timestamp").alias("year"), F.month("timestamp").alias("month")]
    return A.anomaly_rate_by(df, A.threshold_value(df), keys).select("year", "month", "n_total", "n_anomalies", "pct")


ANOMALY_COUNT_BY_MONTH_SQL = f"""
WITH c AS (SELECT timezone('UTC', timestamp) AS ts, Global_active_power AS p FROM power_history WHERE {_COUNTED}),
t AS (SELECT avg(p) + 3 * stddev_samp(p) AS thr FROM c)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE p > thr) AS BIGINT) AS n_anomalies,
       100.0 * count(*) FILTER (WHERE p > thr) / count(*) AS pct
FROM c, t GROUP BY 1, 2
"""


def threshold_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the threshold statistics as one JSON object and read them back."""
    from meterspark.session import work_dir
    from meterspark.sources.threshold_json import read_threshold, save_threshold

    path = f"{out or work_dir(spark, 'threshold')}/thresholds"
    save_threshold(A.zscore_threshold(history(spark, data_dir, [P])), path)
    return read_threshold(spark, path)


THRESHOLD_ROUNDTRIP_SQL = ZSCORE_THRESHOLD_SQL


def zscore_anomaly_job(spark: SparkSession, data_dir: str, k: float = 3.0, top: int = 20, out: str | None = None) -> DataFrame:
    """Threshold, anomaly count and rate; stores the threshold and the top anomalies.

    The statistics are computed once and stored as JSON; the rate and the top list
    then read the stored threshold as a literal, as the stream does.
    """
    from meterspark.session import work_dir
    from meterspark.sources.sinks import write_parquet
    from meterspark.sources.threshold_json import read_threshold, save_threshold

    out = out or work_dir(spark, "zscore_anomaly_job")
    df = history(spark, data_dir, ["reading_id", "timestamp", P])
    save_threshold(A.zscore_threshold(df, k=k), f"{out}/thresholds")
    stored = read_threshold(spark, f"{out}/thresholds").take(1)[0]
    thr_col = F.lit(stored["threshold"]).cast("double")
    write_parquet(A.top_anomalies(df, thr_col, top), f"{out}/top_anomalies")
    return A.anomaly_rate(df, thr_col).select(
        F.lit(stored["mean_power"]).cast("double").alias("mean_power"),
        F.lit(stored["std_power"]).cast("double").alias("std_power"),
        thr_col.alias("threshold"),
        "n_anomalies",
        "n_total",
        "pct",
    )


ZSCORE_ANOMALY_JOB_SQL = f"""
WITH c AS (SELECT Global_active_power AS p FROM power_history WHERE {_COUNTED}),
s AS (SELECT avg(p) AS mean_power, stddev_samp(p) AS std_power, avg(p) + 3 * stddev_samp(p) AS threshold FROM c)
SELECT mean_power, std_power, threshold,
       CAST((SELECT count(*) FROM c WHERE p > threshold) AS BIGINT) AS n_anomalies,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS n_total,
       CASE WHEN (SELECT count(*) FROM c) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM c WHERE p > threshold) / (SELECT count(*) FROM c) END AS pct
FROM s
"""
