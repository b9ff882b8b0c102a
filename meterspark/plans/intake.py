"""Jobs that take arrived feed files into the stored history, and watch their deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterspark.columns import FEED_HEADER, HISTORY_COLUMNS, MEASURES, ML_READY_COLUMNS
from meterspark.operators import intake as I
from meterspark.plans._common import history
from meterspark.plans.feed import accepted_files
from meterspark.session import use_utc, work_dir
from meterspark.sources.tables import path_exists, read_table

logger = logging.getLogger("meterspark")


def unseen_readings(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    """The readings of accepted feed files that ``stored`` lacks."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "power_feed", ["feed_file", "meter_id", "timestamp", *MEASURES])
    files = accepted_files(read_table(spark, data_dir, "feed_files", ["feed_file", "arrived_at", "header"])).where("accepted")
    return I.new_readings(lines, files, stored)


def feed_to_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append the new readings of accepted feed files to the history at ``<out>/power_history``.

    A store that doesn't exist yet starts as a copy of the table ``power_history``.  Returns the rows
    added by this run; a second run over the same files adds none.
    """
    path = f"{out or work_dir(spark, 'feed_to_history')}/power_history"
    if not path_exists(spark, path):
        history(spark, data_dir).write.parquet(path)
    added = I.append_to_history(spark, unseen_readings(spark, data_dir, spark.read.parquet(path).select(*HISTORY_COLUMNS)), path)
    logger.info(f"feed_to_history_job: {added.count()} readings added")
    return added.select(*ML_READY_COLUMNS)


_FEED_TIME_SQL = (
    "CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z') "
    "THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')) END"
)
_ORDER_SQL = ", ".join(f"{c} DESC" for c in ("arrived_at", "feed_file", *MEASURES))
UNSEEN_SQL = (
    f"l AS (SELECT feed_file, meter_id, {_FEED_TIME_SQL} AS ts, {', '.join(MEASURES)} FROM power_feed),\n"
    f"v AS (SELECT l.*, arrived_at FROM l JOIN feed_files USING (feed_file) WHERE header = '{FEED_HEADER}' AND ts IS NOT NULL AND "
    + " AND ".join(f"coalesce(isfinite({m}), false)" for m in MEASURES)
    + f"),\nw AS (SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY {_ORDER_SQL}) AS place FROM v),\n"
    f"unseen AS (SELECT meter_id, ts AS timestamp, {', '.join(MEASURES)}, CAST(hour(ts) AS INTEGER) AS hour, "
    "CAST(dayofweek(ts) + 1 AS INTEGER) AS dayofweek, CAST(month(ts) AS INTEGER) AS month, "
    "CAST(CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend "
    "FROM w WHERE place = 1 AND NOT EXISTS (SELECT 1 FROM power_history h WHERE h.meter_id = w.meter_id AND h.timestamp = w.ts))"
)
FEED_TO_HISTORY_JOB_SQL = f"WITH {UNSEEN_SQL}\nSELECT * FROM unseen"


def repeated_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed file with its number of lines and the file that first brought the same lines."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "power_feed", ["feed_file", *ML_READY_COLUMNS])
    return I.repeated_files(lines, read_table(spark, data_dir, "feed_files", ["feed_file", "arrived_at", "header"]))


_LINE_SQL = ", ".join(f"{c} + 0.0" if c in MEASURES else c for c in ML_READY_COLUMNS)
REPEATED_FEED_FILES_SQL = f"""
WITH c AS (SELECT feed_file, CAST(count(*) AS BIGINT) AS n_lines, list_sort(list(CAST(({_LINE_SQL}) AS VARCHAR))) AS content FROM power_feed GROUP BY feed_file),
f AS (SELECT feed_file, arrived_at, header, coalesce(n_lines, 0) AS n_lines, coalesce(content, [feed_file]) AS content FROM feed_files LEFT JOIN c USING (feed_file)),
g AS (SELECT *, first_value(feed_file) OVER (PARTITION BY header, n_lines, content ORDER BY arrived_at, feed_file) AS first_file FROM f)
SELECT feed_file, n_lines, first_file, first_file <> feed_file AS is_repeat FROM g
"""
