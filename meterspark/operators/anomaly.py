"""Statistical anomaly detection on active power: the mean + k·σ rule.

The rule is global, one-sided and strict: a reading is an anomaly when its power is
above mean + k × sample standard deviation of all counted readings.  Counted readings
are those whose power is neither NULL nor NaN.  The threshold is one aggregate; it is
attached to the readings as a scalar subquery, so no join and no broadcast of a
table is needed.  With fewer than two counted readings the threshold is NULL and no
reading is an anomaly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.columns import P, SIGMA_K
from meterspark.functions.alerts import over_limit
from meterspark.functions.numeric import is_number_present
from meterspark.operators.keyed import with_value
from meterspark.operators.ordering import top_n, top_n_per_group


def counted(df: DataFrame, value: str = P) -> DataFrame:
    """Rows whose value is neither NULL nor NaN."""
    return df.where(is_number_present(value))


def zscore_threshold(df: DataFrame, value: str = P, k: float = SIGMA_K) -> DataFrame:
    """One row: mean_power, std_power (sample) and threshold = mean + k·std."""
    return (
        counted(df, value)
        .agg(F.avg(value).alias("mean_power"), F.stddev_samp(value).alias("std_power"))
        .withColumn("threshold", F.col("mean_power") + F.lit(float(k)) * F.col("std_power"))
    )


def threshold_value(df: DataFrame, value: str = P, k: float = SIGMA_K) -> Column:
    """The global threshold as a scalar subquery column."""
    return zscore_threshold(df, value, k).select("threshold").scalar()


def zscore_flag(df: DataFrame, threshold: Column, value: str = P, flag: str = "is_anomaly") -> DataFrame:
    """Add ``flag`` = 1 when the value is strictly above ``threshold``, else 0."""
    return df.withColumn(flag, over_limit(F.col(value), threshold))


def anomaly_rate(df: DataFrame, threshold: Column, value: str = P) -> DataFrame:
    """One row: n_anomalies, n_total (counted rows) and pct from 0 to 100."""
    flagged = zscore_flag(counted(df, value), threshold, value)
    return rate_columns(flagged.agg(*rate_aggregates()))


def rate_aggregates(flag: str = "is_anomaly") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_total"),
        F.sum(F.col(flag)).cast("bigint").alias("_n_anom"),
    ]


def rate_columns(agg: DataFrame) -> DataFrame:
    n_anom = F.coalesce(F.col("_n_anom"), F.lit(0)).cast("bigint")
    return (
        agg.withColumn("n_anomalies", n_anom)
        .withColumn("pct", F.try_divide(F.lit(100.0) * F.col("n_anomalies"), F.col("n_total")))
        .drop("_n_anom")
    )


def anomaly_rate_by(df: DataFrame, threshold: Column, keys: list[Column | str], value: str = P) -> DataFrame:
    """n_total, n_anomalies and pct per group of ``keys`` under one global threshold."""
    flagged = zscore_flag(counted(df, value), threshold, value)
    return rate_columns(flagged.groupBy(*keys).agg(*rate_aggregates()))


def top_anomalies(df: DataFrame, threshold: Column, n: int = 20, value: str = P, tie_keys: tuple[str, ...] = ("timestamp", "reading_id")) -> DataFrame:
    """The ``n`` anomalies with the highest value; ties by ``tie_keys`` ascending."""
    # A plain comparison reaches the scan; one of the flag doesn't.
    anomalies = zscore_flag(counted(df, value).where(F.col(value) > threshold), threshold, value)
    return top_n(anomalies, [F.col(value).desc(), *tie_keys], n)


def meter_thresholds(df: DataFrame, key: str = "meter_id", value: str = P, k: float = SIGMA_K) -> DataFrame:
    """Per meter: mean_power, std_power, threshold and n_total over counted rows."""
    return (
        counted(df, value)
        .groupBy(key)
        .agg(
            F.avg(value).alias("mean_power"),
            F.stddev_samp(value).alias("std_power"),
            F.count(F.lit(1)).alias("n_total"),
        )
        .withColumn("threshold", F.col("mean_power") + F.lit(float(k)) * F.col("std_power"))
    )


def with_meter_threshold(df: DataFrame, key: str = "meter_id", value: str = P, k: float = SIGMA_K) -> DataFrame:
    """Counted rows with their own meter's threshold attached.

    The readings of a meter are dealt over several tasks, so one that holds a large
    share of the rows is no burden.
    """
    stats = meter_thresholds(df, key, value, k).select(key, "threshold")
    return with_value(counted(df, value), stats, key, value)


def zscore_threshold_per_meter(df: DataFrame, key: str = "meter_id", value: str = P, k: float = SIGMA_K) -> DataFrame:
    """Per meter: its own threshold and how many of its counted rows exceed it.

    Two passes: one aggregation for the statistics, then the counted rows joined to
    them and counted once more; the statistics ride along through the second group.
    """
    stats = meter_thresholds(df, key, value, k)
    joined = with_value(counted(df, value), stats, key, value)
    return joined.groupBy(key).agg(
        F.max("mean_power").alias("mean_power"),
        F.max("std_power").alias("std_power"),
        F.max("threshold").alias("threshold"),
        F.max("n_total").alias("n_total"),
        F.count_if(F.col(value) > F.col("threshold")).alias("n_anomalies"),
    )


def top_anomalies_per_meter(df: DataFrame, n: int = 5, key: str = "meter_id", value: str = P, k: float = SIGMA_K) -> DataFrame:
    """The ``n`` highest readings of every meter above its own threshold."""
    anomalies = with_meter_threshold(df, key, value, k).where(F.col(value) > F.col("threshold"))
    return top_n_per_group(anomalies, [key], [F.col(value).desc(), "timestamp", "reading_id"], n)
