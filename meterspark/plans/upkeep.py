"""Upkeep of stored readings: when months are complete, each reading held once, and missing measures filled."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterspark.columns import HISTORY_COLUMNS, MEASURES
from meterspark.functions.numeric import is_number_present
from meterspark.operators import cleaning as C
from meterspark.operators.filling import fill_missing, known_readings
from meterspark.plans._common import history, raw_lines
from meterspark.plans.cleaning import PARSED_SQL, VALID_SQL
from meterspark.session import work_dir
from meterspark.sources.sinks import swap_in, write_parquet
from meterspark.sources.tables import path_exists


def month_completeness(spark: SparkSession, data_dir: str, share: Decimal = Decimal("0.99")) -> DataFrame:
    """Per month: its readings, when ``share`` of them had arrived, the last arrival, and how many came after.

    A reading arrives with its first valid line.  Arrivals are first counted per day; only the day on
    which a month reaches its share is looked at more closely, so no task gets all arrivals of a month.
    """
    valid = C.validated(raw_lines(spark, data_dir)).where("_valid")
    first = valid.groupBy("meter_id", "timestamp").agg(F.min("exported_at").alias("arrival"))
    counts = first.groupBy(F.date_trunc("month", "timestamp").alias("month_start"), "arrival").agg(F.count(F.lit(1)).alias("n"))
    day, month = F.date_trunc("day", "arrival").alias("day"), Window.partitionBy("month_start")
    days = counts.groupBy("month_start", day).agg(F.sum("n").alias("n"), F.max("arrival").alias("last"))
    days = days.select("month_start", "day", "n", F.sum("n").over(month.orderBy("day")).alias("so_far"), F.sum("n").over(month).alias("n_readings"), F.max("last").over(month).alias("last_at"))
    wanted = F.col("n_readings") * F.lit(share)
    turning = days.where((F.col("so_far") >= wanted) & (F.col("so_far") - F.col("n") < wanted)).withColumn("before", F.col("so_far") - F.col("n")).drop("n", "so_far")
    close = counts.withColumn("day", day).join(turning, ["month_start", "day"])
    close = close.withColumn("so_far", F.col("before") + F.sum("n").over(Window.partitionBy("month_start", "day").orderBy("arrival"))).where(F.col("so_far") >= wanted)
    reached = close.groupBy("month_start", "n_readings", "last_at").agg(F.min("arrival").alias("complete_at"), F.min("so_far").alias("so_far"))
    return reached.select("month_start", "n_readings", "complete_at", "last_at", (F.col("n_readings") - F.col("so_far")).alias("n_after"))


MONTH_COMPLETENESS_SQL = f"""
WITH p AS ({PARSED_SQL}), r AS (SELECT meter_id, timestamp, min(exported_at) AS arrival FROM p WHERE {VALID_SQL} GROUP BY ALL),
s AS (SELECT date_trunc('month', timestamp) AS month_start, arrival, count(*) OVER (PARTITION BY date_trunc('month', timestamp)) AS n,
             count(*) OVER (PARTITION BY date_trunc('month', timestamp) ORDER BY arrival) AS so_far FROM r)
SELECT month_start, max(n) AS n_readings, min(arrival) FILTER (so_far * 100 >= n * 99) AS complete_at, max(arrival) AS last_at,
       max(n) - min(so_far) FILTER (so_far * 100 >= n * 99) AS n_after
FROM s GROUP BY month_start
"""


def compact_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the history at ``<out>/power_history`` so that each meter and time is held once.

    The row with the most measures stays, then that with the least id.  The others go to
    ``<out>/removed_readings``.  A store that doesn't exist yet starts from the table ``power_history``.
    The new history takes the old one's place by renaming once it is whole; the old one is kept beside it.
    """
    base = out or work_dir(spark, "compact_history")
    path, new = f"{base}/power_history", f"{base}/compacted-{uuid.uuid4().hex[:12]}"
    stored = spark.read.parquet(path).select(*HISTORY_COLUMNS) if path_exists(spark, path) else history(spark, data_dir)
    present = sum((is_number_present(m).cast("int") for m in MEASURES[1:]), is_number_present(MEASURES[0]).cast("int"))
    place = F.row_number().over(Window.partitionBy("meter_id", "timestamp").orderBy(present.desc(), "reading_id"))
    stored.withColumn("part", F.when(place == 1, "kept").otherwise("removed")).write.partitionBy("part").parquet(new)
    for part, target in (("removed", f"{base}/removed_readings"), ("kept", path)):
        if path_exists(spark, f"{new}/part={part}"):
            swap_in(spark, f"{new}/part={part}", target)
    return spark.read.schema(stored.schema).parquet(path) if path_exists(spark, path) else stored


_PRESENT_SQL = " + ".join(f"CAST({m} IS NOT NULL AND NOT isnan({m}) AS INTEGER)" for m in MEASURES)
COMPACT_HISTORY_JOB_SQL = (
    f"SELECT {', '.join(HISTORY_COLUMNS)} FROM power_history "
    f"QUALIFY row_number() OVER (PARTITION BY meter_id, timestamp ORDER BY {_PRESENT_SQL} DESC, reading_id) = 1"
)


def fill_missing_readings_job(spark: SparkSession, data_dir: str, out: str | None = None, max_gap: int = 3600) -> DataFrame:
    """Write the readings of the raw exports to ``<out>/filled_readings``, with missing measures filled
    from the same meter's neighbouring readings where these lie at most ``max_gap`` seconds apart."""
    lines = C.validated(raw_lines(spark, data_dir)).where(F.col("timestamp").isNotNull())
    path = f"{out or work_dir(spark, 'fill_missing')}/filled_readings"
    write_parquet(fill_missing(known_readings(lines), max_gap), path)
    return spark.read.parquet(path)


_KNOWN_SQL = ", ".join(f"max(CASE WHEN {m} IS NOT NULL THEN {{'e': exported_at, 'f': export_file, 'v': {m}}} END).v AS {m}" for m in MEASURES)
_NEAR_SQL = ", ".join(
    f"last_value(CASE WHEN {m} IS NOT NULL THEN {{'t': epoch(timestamp), 'v': {m}}} END IGNORE NULLS) OVER b AS a_{m}, "
    f"first_value(CASE WHEN {m} IS NOT NULL THEN {{'t': epoch(timestamp), 'v': {m}}} END IGNORE NULLS) OVER a AS b_{m}"
    for m in MEASURES
)
_DRAWN_SQL = ", ".join(
    f"CASE WHEN {m} IS NULL AND b_{m}.t - a_{m}.t <= 3600 THEN a_{m}.v + (b_{m}.v - a_{m}.v) * (epoch(timestamp) - a_{m}.t) / (b_{m}.t - a_{m}.t) END AS new_{m}"
    for m in MEASURES
)
FILL_MISSING_READINGS_JOB_SQL = f"""
WITH p AS ({PARSED_SQL}), k AS (SELECT meter_id, timestamp, {_KNOWN_SQL} FROM p WHERE timestamp IS NOT NULL GROUP BY meter_id, timestamp),
n AS (SELECT *, {_NEAR_SQL} FROM k WINDOW b AS (PARTITION BY meter_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                         a AS (PARTITION BY meter_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
d AS (SELECT *, {_DRAWN_SQL} FROM n)
SELECT meter_id, timestamp, {', '.join(f'coalesce({m}, new_{m}) AS {m}' for m in MEASURES)},
       CAST({' + '.join(f'CAST(new_{m} IS NOT NULL AS INTEGER)' for m in MEASURES)} AS INTEGER) AS n_filled
FROM d
"""
