"""Hourly load of stored readings, and cases for forecasting it from the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.columns import P
from meterspark.functions.calendar import calendar_columns
from meterspark.functions.numeric import is_finite

DAY_AHEAD_FEATURES = ("previous_day", "hour", "dayofweek", "month", "is_weekend")


def hourly_means(readings: DataFrame, value: str = P) -> DataFrame:
    """Mean of the finite values for each meter and UTC hour."""
    return readings.where(is_finite(value)).groupBy("meter_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(F.avg(value).alias("load"))


def day_ahead_cases(loads: DataFrame) -> DataFrame:
    """Hours with their load (``actual``), that of 24 hours before (``previous_day``) and calendar parts.

    Each load is sent to its own hour and to the same hour of the next day, so one aggregation pairs
    them.  Hours without a load a day earlier are left out.
    """
    own = F.struct("hour_start", F.col("load").alias("actual"), F.lit(None).cast("double").alias("previous_day"))
    later = F.struct((F.col("hour_start") + F.expr("INTERVAL 24 HOURS")).alias("hour_start"), F.lit(None).cast("double").alias("actual"), F.col("load").alias("previous_day"))
    sent = loads.select("meter_id", F.inline(F.array(own, later)))
    paired = sent.groupBy("meter_id", "hour_start").agg(F.max("actual").alias("actual"), F.max("previous_day").alias("previous_day"))
    return paired.where("actual IS NOT NULL AND previous_day IS NOT NULL").withColumns(calendar_columns("hour_start", "dayofweek", with_day=False))
