"""Reading continuity: the cadence of each meter and the gaps in its readings.

The interval of a reading is the time since the meter's previous distinct reading
time.  A meter's cadence is its most frequent interval (the smaller one on a tie), and
a gap is an interval longer than the cadence.

Intervals need the previous reading of the same meter.  A window over a whole meter
would put a meter holding a large share of all rows into one task, so the window runs
per meter and UTC day instead.  With whole-second times a (meter, day) holds at most
86,400 distinct readings.  The interval across midnight comes from a second,
per-meter window over the small (meter, day) table of first and last reading times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterspark.operators.keyed import with_value


def reading_intervals(df: DataFrame, key: str = "meter_id", ts: str = "timestamp") -> DataFrame:
    """One row per distinct reading time that has a predecessor: key, prev_ts, ts, seconds."""
    readings = df.where(F.col(ts).isNotNull()).select(key, ts).distinct().withColumn("_day", F.date_trunc("day", ts))
    within = (
        readings.withColumn("prev_ts", F.lag(ts).over(Window.partitionBy(key, "_day").orderBy(ts)))
        .where(F.col("prev_ts").isNotNull())
        .select(key, "prev_ts", F.col(ts).alias("ts"))
    )
    days = readings.groupBy(key, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    # One row per meter and day with readings.
    across = (
        days.withColumn("prev_ts", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")))
        .where(F.col("prev_ts").isNotNull())
        .select(key, "prev_ts", F.col("_first").alias("ts"))
    )
    return within.unionByName(across).withColumn("seconds", F.unix_seconds("ts") - F.unix_seconds("prev_ts"))


def meter_cadence(intervals: DataFrame, key: str = "meter_id") -> DataFrame:
    """Per meter: its most frequent interval in seconds (the smaller one on a tie)."""
    counts = intervals.groupBy(key, "seconds").agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.struct(F.col("_n"), (-F.col("seconds")).alias("_neg")))
    return counts.groupBy(key).agg(best.alias("_b")).select(key, (-F.col("_b._neg")).alias("cadence_seconds"))


def reading_gaps(df: DataFrame, key: str = "meter_id", ts: str = "timestamp") -> DataFrame:
    """Gaps longer than each meter's cadence, with the number of readings missing."""
    intervals = reading_intervals(df, key, ts)
    return (
        with_value(intervals, meter_cadence(intervals, key), key, "prev_ts")
        .where(F.col("seconds") > F.col("cadence_seconds"))
        .select(
            key,
            F.col("prev_ts").alias("gap_start"),
            F.col("ts").alias("gap_end"),
            F.col("seconds").alias("gap_seconds"),
            "cadence_seconds",
            (F.ceil(F.col("seconds") / F.col("cadence_seconds")) - 1).cast("bigint").alias("n_missing"),
        )
    )


def daily_energy(df: DataFrame, key: str = "meter_id", ts: str = "timestamp", value: str = "Global_active_power") -> DataFrame:
    """Per meter and UTC day: readings, energy in kWh, sub-metered kWh and their share.

    Each distinct reading time stands for one cadence interval of its meter, so its
    energy is power (kW) × cadence (h); gaps add nothing.  A reading stored twice
    counts once.  Sub-metering values are Wh per reading interval.
    """
    subs = ("Sub_metering_1", "Sub_metering_2", "Sub_metering_3")
    present = F.col(value).isNotNull() & ~F.isnan(value) & F.col(ts).isNotNull()
    readings = (
        df.where(present)
        .groupBy(key, ts)
        .agg(F.max(value).alias("_p"), *[F.max(s).alias(s) for s in subs])
    )
    cadence = meter_cadence(reading_intervals(df, key, ts), key)
    sub_wh = sum((F.coalesce(F.col(s), F.lit(0.0)) for s in subs[1:]), F.coalesce(F.col(subs[0]), F.lit(0.0)))
    daily = (
        with_value(readings, cadence, key, ts)
        .groupBy(key, F.to_date(ts).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum(F.col("_p") * F.col("cadence_seconds") / F.lit(3600.0)).alias("energy_kwh"),
            F.sum(sub_wh / F.lit(1000.0)).alias("sub_metered_kwh"),
        )
    )
    return daily.withColumn("sub_metered_share", F.try_divide(F.col("sub_metered_kwh"), F.col("energy_kwh")))
