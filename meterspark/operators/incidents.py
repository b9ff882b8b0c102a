"""Incidents: runs of a meter's alert readings without a longer pause.

A meter that reads every second can hold a large part of all readings, so no task takes a whole
meter.  Readings are first joined to runs within each meter and day; only these runs, of which a day
can't hold many, are then joined across midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterspark.columns import P

MAX_GAP = dt.timedelta(minutes=15)


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, max_gap: dt.timedelta) -> DataFrame:
    """``rows`` with the number of their run within ``keys``; a longer pause than ``max_gap`` starts a new one."""
    ordered = Window.partitionBy(*keys).orderBy(start)
    # Runs of one day don't overlap, so the end before is the latest one so far.
    pause = F.col(start) - F.lag(end).over(ordered)
    opened = rows.withColumn("_opens", F.when(pause <= F.lit(max_gap), 0).otherwise(1))
    return opened.withColumn("_run", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")


def _peak(power: Column | str, ts: Column | str) -> Column:
    """The greatest power with its earliest time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.max(F.struct(power, (-F.unix_micros(ts)).alias("earlier")))


def incidents(alerts: DataFrame, max_gap: dt.timedelta = MAX_GAP, key: str = "meter_id", ts: str = "timestamp", value: str = P) -> DataFrame:
    """One row for each incident in ``alerts``: start, end, number of readings, peak power and its time."""
    daily = alerts.select(key, F.date_trunc("day", ts).alias("_day"), F.col(ts).alias("ts"), F.col(value).alias("power"))
    runs = (
        _numbered(daily, [key, "_day"], "ts", "ts", max_gap)
        .groupBy(key, "_day", "_run")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_alerts"), _peak("power", "ts").alias("peak"))
        .drop("_run")
    )
    whole = (
        _numbered(runs, [key], "start_ts", "end_ts", max_gap)
        .groupBy(key, "_run")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_alerts").alias("n_alerts"), F.max("peak").alias("peak"))
    )
    return whole.select(key, "start_ts", "end_ts", "n_alerts", F.col("peak.power").alias("peak_power"), F.timestamp_micros(-F.col("peak.earlier")).alias("peak_ts"))
