"""Load profiles and descriptive statistics.

All of these are single hash aggregations: Spark computes partial aggregates in each
task before the shuffle, so a key holding a large share of the rows costs no more
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.columns import MEASURES, P
from meterspark.functions.numeric import is_number_present


def profile(df: DataFrame, keys: Sequence[Column | str], avg_name: str, value: str = P, with_count: bool = True) -> DataFrame:
    """Mean ``value`` per key over rows where it is neither NULL nor NaN."""
    aggs = [F.avg(value).alias(avg_name)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_readings"))
    return df.where(is_number_present(value)).groupBy(*keys).agg(*aggs)


def describe_power(df: DataFrame, value: str = P, suffix: str = "consumption") -> DataFrame:
    """One row: min, max, mean and sample standard deviation of ``value``."""
    return df.where(is_number_present(value)).agg(
        F.min(value).alias(f"min_{suffix}"),
        F.max(value).alias(f"max_{suffix}"),
        F.avg(value).alias(f"mean_{suffix}"),
        F.stddev_samp(value).alias(f"std_{suffix}"),
    )


DESCRIBE_POWER_VIEW_SQL = """
SELECT min(Global_active_power) AS min_consumption,
       max(Global_active_power) AS max_consumption,
       avg(Global_active_power) AS mean_consumption,
       stddev_samp(Global_active_power) AS std_consumption
FROM energy
WHERE Global_active_power IS NOT NULL AND NOT isnan(Global_active_power)
"""


def describe_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per measure: n, n_missing, min, max, mean and std, in a single pass.

    All 7 × 6 statistics come from one aggregation; the wide row is then turned into
    one row per measure with ``stack``.
    """
    aggs = []
    for i, m in enumerate(measures):
        ok = is_number_present(m)
        v = F.when(ok, F.col(m))
        aggs += [
            F.count_if(ok).alias(f"n{i}"),
            F.count_if(~ok).alias(f"x{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{m}', n{i}, x{i}, lo{i}, hi{i}, mu{i}, sd{i}" for i, m in enumerate(measures))
    return wide.selectExpr(
        f"stack({len(measures)}, {parts}) AS (measure, n, n_missing, min, max, mean, std)"
    ).select("measure", F.col("n").cast("bigint"), F.col("n_missing").cast("bigint"), "min", "max", "mean", "std")


def meter_summary(df: DataFrame, key: str = "meter_id", value: str = P) -> DataFrame:
    """Per meter: counts, time coverage and power statistics, in one aggregation."""
    ok = is_number_present(value)
    v = F.when(ok, F.col(value))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(ok).alias("n_power"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min(v).alias("min_power"),
        F.max(v).alias("max_power"),
        F.avg(v).alias("mean_power"),
        F.stddev_samp(v).alias("std_power"),
    )


def peak_share(df: DataFrame, key: str = "meter_id", hour: str = "hour", value: str = P, peak_hours: tuple[int, int] = (17, 21)) -> DataFrame:
    """Per group: the share of its consumption in the peak hours [start, end).

    A meter reads at a fixed cadence, so the share of summed power is the share of
    energy.  One partial + final aggregation.
    """
    ok = is_number_present(value)
    in_peak = (F.col(hour) >= F.lit(peak_hours[0])) & (F.col(hour) < F.lit(peak_hours[1]))
    v = F.when(ok, F.col(value))
    return (
        df.groupBy(key)
        .agg(
            F.count_if(ok).alias("n_readings"),
            F.count_if(ok & in_peak).alias("n_peak"),
            F.sum(v).alias("_total"),
            F.sum(F.when(in_peak, v)).alias("_peak"),
        )
        .select(key, "n_readings", "n_peak", F.try_divide(F.coalesce(F.col("_peak"), F.lit(0.0)), F.col("_total")).alias("peak_share"))
    )
