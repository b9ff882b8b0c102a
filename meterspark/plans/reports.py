"""Descriptive reports over stored history: profiles, statistics, correlations,
histograms, samples and peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import HISTORY_COLUMNS, MEASURES, P
from meterspark.operators import cleaning as C
from meterspark.operators import correlation as R
from meterspark.operators import profiles as PR
from meterspark.operators.histogram import histogram
from meterspark.operators.ordering import top_n, top_n_per_group
from meterspark.operators.sampling import sample_rows as sample
from meterspark.plans._common import history
from meterspark.session import work_dir
from meterspark.sources.sinks import write_csv

_COUNTED = "Global_active_power IS NOT NULL AND NOT isnan(Global_active_power)"


def _profile_sql(key_sql: str, key: str, avg_name: str) -> str:
    return (
        f"SELECT {key_sql} AS {key}, avg(Global_active_power) AS {avg_name}, CAST(count(*) AS BIGINT) AS n_readings "
        f"FROM power_history WHERE {_COUNTED} GROUP BY 1"
    )


def profile_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load profile: mean power per hour of day."""
    return PR.profile(history(spark, data_dir, ["hour", P]), ["hour"], "avg_consumption_hour")


PROFILE_HOUR_SQL = _profile_sql("hour", "hour", "avg_consumption_hour")


def profile_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power per day of month (UTC), pooled over months."""
    df = history(spark, data_dir, ["timestamp", P])
    return PR.profile(df, [F.dayofmonth("timestamp").alias("day")], "avg_consumption_day")


PROFILE_DAY_SQL = _profile_sql("CAST(day(timezone('UTC', timestamp)) AS INTEGER)", "day", "avg_consumption_day")


def profile_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power per weekday (1 = Sunday)."""
    df = history(spark, data_dir, ["dayofweek", P])
    return PR.profile(df, [F.col("dayofweek").alias("weekday")], "avg_consumption_weekday")


PROFILE_WEEKDAY_SQL = _profile_sql("dayofweek", "weekday", "avg_consumption_weekday")


def profile_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power per calendar month, pooled over years."""
    return PR.profile(history(spark, data_dir, ["month", P]), ["month"], "avg_consumption_month")


PROFILE_MONTH_SQL = _profile_sql("month", "month", "avg_consumption_month")


def profile_hour_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load profile split into weekdays and weekends."""
    return PR.profile(history(spark, data_dir, ["is_weekend", "hour", P]), ["is_weekend", "hour"], "avg_consumption")


PROFILE_HOUR_WEEKEND_SQL = (
    "SELECT is_weekend, hour, avg(Global_active_power) AS avg_consumption, CAST(count(*) AS BIGINT) AS n_readings "
    f"FROM power_history WHERE {_COUNTED} GROUP BY 1, 2"
)


def profile_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly heat map: mean power per weekday and hour."""
    df = history(spark, data_dir, ["dayofweek", "hour", P])
    return PR.profile(df, [F.col("dayofweek").alias("weekday"), "hour"], "avg_consumption")


PROFILE_WEEKDAY_HOUR_SQL = (
    "SELECT dayofweek AS weekday, hour, avg(Global_active_power) AS avg_consumption, CAST(count(*) AS BIGINT) AS n_readings "
    f"FROM power_history WHERE {_COUNTED} GROUP BY 1, 2"
)


def profile_hour_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter's daily load profile."""
    return PR.profile(history(spark, data_dir, ["meter_id", "hour", P]), ["meter_id", "hour"], "avg_consumption")


PROFILE_HOUR_PER_METER_SQL = (
    "SELECT meter_id, hour, avg(Global_active_power) AS avg_consumption, CAST(count(*) AS BIGINT) AS n_readings "
    f"FROM power_history WHERE {_COUNTED} GROUP BY 1, 2"
)


def describe_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and sample deviation of power, computed in SQL over the view ``energy``."""
    history(spark, data_dir, [P]).createOrReplaceTempView("energy")
    return spark.sql(PR.DESCRIBE_POWER_VIEW_SQL)


DESCRIBE_POWER_SQL = PR.DESCRIBE_POWER_VIEW_SQL.replace("FROM energy", "FROM power_history")


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing count, min, max, mean and deviation of each of the seven measures."""
    return PR.describe_measures(history(spark, data_dir, list(MEASURES)))


DESCRIBE_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST(count(*) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m})) AS BIGINT) AS n, "
    f"CAST(count(*) FILTER (WHERE {m} IS NULL OR isnan({m})) AS BIGINT) AS n_missing, "
    f"min({m}) FILTER (WHERE NOT isnan({m})) AS min, max({m}) FILTER (WHERE NOT isnan({m})) AS max, "
    f"avg({m}) FILTER (WHERE NOT isnan({m})) AS mean, stddev_samp({m}) FILTER (WHERE NOT isnan({m})) AS std "
    "FROM power_history"
    for m in MEASURES
)


def meter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter reading counts, time coverage and power statistics."""
    return PR.meter_summary(history(spark, data_dir, ["meter_id", "timestamp", P]))


METER_SUMMARY_SQL = f"""
SELECT meter_id, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(count(*) FILTER (WHERE {_COUNTED}) AS BIGINT) AS n_power,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       min(Global_active_power) FILTER (WHERE {_COUNTED}) AS min_power,
       max(Global_active_power) FILTER (WHERE {_COUNTED}) AS max_power,
       avg(Global_active_power) FILTER (WHERE {_COUNTED}) AS mean_power,
       stddev_samp(Global_active_power) FILTER (WHERE {_COUNTED}) AS std_power
FROM power_history GROUP BY meter_id
"""


def _corr_sql(x: str, y: str, source: str = "power_history") -> str:
    ok = f"{x} IS NOT NULL AND NOT isnan({x}) AND {y} IS NOT NULL AND NOT isnan({y})"
    if x == y:
        return f"(SELECT CASE WHEN stddev_samp({x}) > 0 THEN 1.0 END FROM {source} WHERE {ok})"
    return (
        f"(SELECT CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
        f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END FROM {source} WHERE {ok})"
    )


def correlation_matrix_sql(source: str = "power_history") -> str:
    v = R.MATRIX_VARIABLES
    rows = []
    for a in v:
        cells = ", ".join(f"{_corr_sql(a, b, source)} AS {b}" for b in v)
        rows.append(f"SELECT '{a}' AS variable, {cells}")
    return " UNION ALL ".join(rows)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of power, voltage, reactive power and intensity over all readings."""
    return R.correlation_matrix(history(spark, data_dir, list(R.MATRIX_VARIABLES)))


CORRELATION_MATRIX_SQL = correlation_matrix_sql()


def correlation_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: how power correlates with voltage, reactive power and intensity."""
    return R.correlation_per_group(history(spark, data_dir, ["meter_id", *R.MATRIX_VARIABLES]))


def _corr_agg_sql(x: str, y: str) -> str:
    ok = f"{x} IS NOT NULL AND NOT isnan({x}) AND {y} IS NOT NULL AND NOT isnan({y})"
    return (
        f"CASE WHEN stddev_samp({x}) FILTER (WHERE {ok}) > 0 AND stddev_samp({y}) FILTER (WHERE {ok}) > 0 "
        f"THEN covar_samp({x}, {y}) FILTER (WHERE {ok}) / (stddev_samp({x}) FILTER (WHERE {ok}) * stddev_samp({y}) FILTER (WHERE {ok})) END"
    )


CORRELATION_PER_METER_SQL = (
    "SELECT meter_id, CAST(count(*) AS BIGINT) AS n_readings, "
    f"{_corr_agg_sql(P, 'Voltage')} AS corr_voltage, "
    f"{_corr_agg_sql(P, 'Global_reactive_power')} AS corr_reactive, "
    f"{_corr_agg_sql(P, 'Global_intensity')} AS corr_intensity "
    "FROM power_history GROUP BY meter_id"
)


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """A repeatable 1% sample of readings (hash of reading_id with seed 42)."""
    df = history(spark, data_dir, ["reading_id", "timestamp", P, "Voltage", "Global_reactive_power", "Global_intensity"])
    return sample(df, fraction, key="reading_id")


def _hash_sample_sql(salt: str = "s42:") -> str:
    return f"(('0x' || substr(md5('{salt}' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 1000000) < 10000"


SAMPLE_ROWS_SQL = (
    "SELECT reading_id, timestamp, Global_active_power, Voltage, Global_reactive_power, Global_intensity "
    f"FROM power_history WHERE {_hash_sample_sql()}"
)


def correlation_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-variable correlation matrix on a 1% sample, also written as headered CSV."""
    df = sample(history(spark, data_dir, ["reading_id", *R.MATRIX_VARIABLES]), 0.01, key="reading_id")
    matrix = R.correlation_matrix(df)
    out = work_dir(spark, "correlation_sampled")
    write_csv(matrix, f"{out}/correlation_matrix", single_file=True)
    return matrix


CORRELATION_SAMPLED_SQL = (
    f"WITH sampled AS (SELECT * FROM power_history WHERE {_hash_sample_sql()}) " + correlation_matrix_sql("sampled")
)


def power_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of power from its minimum to its maximum, with counts."""
    return histogram(history(spark, data_dir, [P]), P, bins)


def histogram_sql(source: str = "power_history", bins: int = 50, ctes: str = "") -> str:
    return f"""
WITH {ctes}v AS (SELECT Global_active_power AS x FROM {source} WHERE {_COUNTED}),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS L,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS U FROM v),
c AS (SELECT CAST(least(floor((x - L) / (U - L) * {bins}), {bins - 1}) + 1 AS INTEGER) AS bin, count(*) AS n FROM v, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1}))
SELECT g.bin, L + (g.bin - 1) * ((U - L) / {bins}) AS lo, L + g.bin * ((U - L) / {bins}) AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
WHERE L IS NOT NULL
"""


POWER_HISTOGRAM_SQL = histogram_sql()


def power_histogram_sampled(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histogram of power over a 1% sample."""
    df = sample(history(spark, data_dir, ["reading_id", P]), 0.01, key="reading_id")
    return histogram(df, P, bins)


POWER_HISTOGRAM_SAMPLED_SQL = histogram_sql("sampled", ctes=f"sampled AS (SELECT * FROM power_history WHERE {_hash_sample_sql()}),\n")


def power_vs_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voltage and power pairs of a 1% sample: the data of the scatter plot."""
    df = sample(history(spark, data_dir, ["reading_id", "Voltage", P]), 0.01, key="reading_id")
    return df.select("reading_id", F.col("Voltage").alias("x"), F.col(P).alias("y"))


POWER_VS_VOLTAGE_SQL = f"SELECT reading_id, Voltage AS x, Global_active_power AS y FROM power_history WHERE {_hash_sample_sql()}"


def _peak_order():
    return [F.col(P).desc(), "timestamp", "reading_id"]


def top_peaks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest power readings with calendar context."""
    df = history(spark, data_dir, ["reading_id", "timestamp", P, "hour", "dayofweek", "is_weekend"])
    return top_n(C.drop_incomplete(df, [P]), _peak_order(), n).select(
        "rank", "reading_id", "timestamp", P, "hour", F.col("dayofweek").alias("weekday"), "is_weekend"
    )


TOP_PEAKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Global_active_power DESC, timestamp, reading_id) AS INTEGER) AS rank,
       reading_id, timestamp, Global_active_power, hour, dayofweek AS weekday, is_weekend
FROM power_history WHERE {_COUNTED}
ORDER BY rank LIMIT 10
"""


def top_peaks_per_meter(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest power readings of every meter."""
    df = history(spark, data_dir, ["meter_id", "reading_id", "timestamp", P, "hour", "dayofweek", "is_weekend"])
    return top_n_per_group(C.drop_incomplete(df, [P]), ["meter_id"], _peak_order(), n).select(
        "meter_id", "rank", "reading_id", "timestamp", P, "hour", F.col("dayofweek").alias("weekday"), "is_weekend"
    )


TOP_PEAKS_PER_METER_SQL = f"""
SELECT * FROM (
  SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY Global_active_power DESC, timestamp, reading_id) AS INTEGER) AS rank,
         reading_id, timestamp, Global_active_power, hour, dayofweek AS weekday, is_weekend
  FROM power_history WHERE {_COUNTED}
) WHERE rank <= 10
"""


def ordered_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The earliest n readings in time order (ties by reading_id), all columns."""
    df = history(spark, data_dir)
    return top_n(df, ["timestamp", "reading_id"], n, rank_col="position").select("position", *HISTORY_COLUMNS)


ORDERED_HEAD_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY timestamp, reading_id) AS INTEGER) AS position, * "
    "FROM power_history ORDER BY position LIMIT 20"
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with a timestamp and all seven measures present."""
    return C.drop_incomplete(history(spark, data_dir))


DROP_INCOMPLETE_SQL = "SELECT * FROM power_history WHERE timestamp IS NOT NULL AND " + " AND ".join(
    f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASURES
)


def drop_extreme_peaks(spark: SparkSession, data_dir: str, max_kw: float = 12.0) -> DataFrame:
    """Stored readings at or below the power cap; nothing is clipped."""
    return C.drop_extreme_peaks(history(spark, data_dir), max_kw)


DROP_EXTREME_PEAKS_SQL = f"SELECT * FROM power_history WHERE {_COUNTED} AND Global_active_power <= 12"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month, weekday and weekend flag derived from each reading time."""
    df = history(spark, data_dir, ["reading_id", "timestamp"])
    return C.calendar_features(df)


CALENDAR_FEATURES_SQL = """
SELECT reading_id, timestamp,
       CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour,
       CAST(day(timezone('UTC', timestamp)) AS INTEGER) AS day,
       CAST(month(timezone('UTC', timestamp)) AS INTEGER) AS month,
       CAST(dayofweek(timezone('UTC', timestamp)) + 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN dayofweek(timezone('UTC', timestamp)) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM power_history
"""


def peak_hour_share_per_meter(spark: SparkSession, data_dir: str, peak_hours: tuple[int, int] = (17, 21)) -> DataFrame:
    """Per meter: its readings, those in the evening peak (17:00-20:59 UTC) and the peak share of its consumption."""
    return PR.peak_share(history(spark, data_dir, ["meter_id", "hour", P]), peak_hours=peak_hours)


PEAK_HOUR_SHARE_PER_METER_SQL = f"""
SELECT meter_id,
       CAST(count(*) FILTER (WHERE {_COUNTED}) AS BIGINT) AS n_readings,
       CAST(count(*) FILTER (WHERE {_COUNTED} AND hour >= 17 AND hour < 21) AS BIGINT) AS n_peak,
       CASE WHEN sum(Global_active_power) FILTER (WHERE {_COUNTED}) = 0 THEN NULL
            ELSE coalesce(sum(Global_active_power) FILTER (WHERE {_COUNTED} AND hour >= 17 AND hour < 21), 0)
                 / sum(Global_active_power) FILTER (WHERE {_COUNTED}) END AS peak_share
FROM power_history GROUP BY meter_id
"""
