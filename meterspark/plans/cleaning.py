"""Jobs over raw exports: parsing, validity, quarantine, cleaning and model-ready output."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import MEASURES, ML_READY_COLUMNS, P, RAW_COLUMNS, RAW_TEXT_COLUMNS
from meterspark.operators import cleaning as C
from meterspark.functions.numeric import is_number_present
from meterspark.plans._common import raw_lines
from meterspark.session import use_utc, work_dir
from meterspark.sources.raw_csv import read_raw_csv
from meterspark.sources.sinks import write_parquet

logger = logging.getLogger("meterspark")

# SQL fragments: the parsing rules, stated for DuckDB.
_TS_TEXT = "concat_ws(' ', Date, Time)"
TS_SQL = (
    f"CASE WHEN regexp_full_match({_TS_TEXT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
    f"THEN timezone('UTC', try_strptime({_TS_TEXT}, '%d/%m/%Y %H:%M:%S')) END"
)


def measure_sql(m: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({m}, '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST({m} AS DOUBLE)) "
        f"THEN TRY_CAST({m} AS DOUBLE) END"
    )


PARSED_SQL = (
    "SELECT meter_id, export_file, exported_at, Date, Time, "
    + f"{TS_SQL} AS timestamp, "
    + ", ".join(f"{measure_sql(m)} AS {m}" for m in MEASURES)
    + " FROM power_raw"
)
VALID_SQL = "timestamp IS NOT NULL AND " + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
CLEAN_SELECT_SQL = (
    "meter_id, timestamp, " + ", ".join(MEASURES) + ", "
    "CAST(hour(timestamp) AS INTEGER) AS hour, CAST(day(timestamp) AS INTEGER) AS day, "
    "CAST(month(timestamp) AS INTEGER) AS month, CAST(dayofweek(timestamp) + 1 AS INTEGER) AS weekday, "
    "CAST(CASE WHEN dayofweek(timestamp) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend"
)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its parsed, day-first UTC reading time (NULL when invalid)."""
    raw = raw_lines(spark, data_dir, ["meter_id", "Date", "Time"])
    return C.parse_timestamp(raw)


PARSE_TIMESTAMP_SQL = f"SELECT meter_id, Date, Time, {TS_SQL} AS timestamp FROM power_raw"


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its seven measures as doubles (NULL when unreadable)."""
    raw = raw_lines(spark, data_dir, ["meter_id", "Date", "Time", *MEASURES])
    return C.parse_measures(raw)


PARSE_MEASURES_SQL = (
    "SELECT meter_id, Date, Time, " + ", ".join(f"{measure_sql(m)} AS {m}" for m in MEASURES) + " FROM power_raw"
)


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, raw columns, valid lines and dropped lines."""
    return C.row_audit(raw_lines(spark, data_dir))


ROW_AUDIT_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT CAST(count(*) AS BIGINT) AS n_raw, CAST(12 AS INTEGER) AS n_cols,
       CAST(count(*) FILTER (WHERE {VALID_SQL}) AS BIGINT) AS n_clean,
       CAST(count(*) - count(*) FILTER (WHERE {VALID_SQL}) AS BIGINT) AS n_dropped
FROM p
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Invalid raw lines with the reason they failed; all raw fields kept in a table."""
    raw = raw_lines(spark, data_dir)
    out = out or work_dir(spark, "quarantine")
    write_parquet(C.quarantine(raw, keep=RAW_COLUMNS), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("meter_id", "export_file", "Date", "Time", "reason")


_BLANK_SQL = " OR ".join(f"({m} IS NULL OR {m} = '?' OR {m} = '')" for m in MEASURES)
_UNREADABLE_SQL = " OR ".join(f"({measure_sql(m)}) IS NULL" for m in MEASURES)
QUARANTINE_BAD_LINES_SQL = f"""
WITH p AS (
  SELECT meter_id, export_file, Date, Time, ({_BLANK_SQL}) AS blank,
         ({TS_SQL}) AS ts, ({_UNREADABLE_SQL}) AS unreadable
  FROM power_raw
)
SELECT meter_id, export_file, Date, Time,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN blank THEN 'missing_measure' ELSE 'bad_number' END AS reason
FROM p
WHERE ts IS NULL OR blank OR unreadable
"""


def cleaned_lines(spark: SparkSession, data_dir: str, max_kw: float | None = None) -> DataFrame:
    return C.clean(raw_lines(spark, data_dir), max_kw=max_kw)


def clean_and_write(spark: SparkSession, raw: DataFrame, out: str, max_kw: float | None = None) -> dict:
    """Clean ``raw`` once, writing the cleaned table and the hour and day profiles.

    The raw and kept line counts are observed while the table is written, so the audit
    costs no extra pass.  Returns the paths and the audit.
    """
    observation = Observation("audit")
    checked = C.validated(raw).observe(observation, *C.audit_metrics(raw))
    kept = checked.where(F.col("_valid"))
    if max_kw is not None:
        kept = C.drop_extreme_peaks(kept, max_kw)
    kept = C.calendar_features(kept.select("meter_id", "timestamp", *MEASURES))
    write_parquet(kept, f"{out}/cleaned")
    metrics = observation.get
    table = spark.read.parquet(f"{out}/cleaned")
    # Both profiles come from one grouping-sets aggregation (one scan of the table);
    # the result has one row per hour and per day of month.
    both = (
        table.where(is_number_present(P))
        .groupingSets([["hour"], ["day"]], "hour", "day")
        .agg(F.avg(P).alias("_avg"), F.grouping("day").alias("_by_hour"))
        .persist()
    )
    try:
        by_hour = both.where(F.col("_by_hour") == 1).select("hour", F.col("_avg").alias("avg_consumption_hour"))
        by_day = both.where(F.col("_by_hour") == 0).select("day", F.col("_avg").alias("avg_consumption_day"))
        write_parquet(by_hour, f"{out}/avg_hour")
        write_parquet(by_day, f"{out}/avg_day")
    finally:
        both.unpersist()
    audit = {"n_raw": metrics.get("n_raw"), "n_cols": len(raw.columns), "n_clean": metrics.get("n_clean")}
    return {"cleaned": f"{out}/cleaned", "avg_hour": f"{out}/avg_hour", "avg_day": f"{out}/avg_day", "audit": audit}


def clean_raw_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw exports to the cleaned, calendar-enriched table, plus hour and day profiles."""
    out = out or work_dir(spark, "clean_raw_readings")
    result = clean_and_write(spark, raw_lines(spark, data_dir), out)
    logger.info(f"clean_raw_readings: {result['audit']}")
    return spark.read.parquet(result["cleaned"])


CLEAN_RAW_READINGS_SQL = f"WITH p AS ({PARSED_SQL}) SELECT {CLEAN_SELECT_SQL} FROM p WHERE {VALID_SQL}"


def build_ml_ready(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The model-ready table: cleaned readings under the column names the models read."""
    out = out or work_dir(spark, "build_ml_ready")
    write_parquet(C.to_ml_ready(cleaned_lines(spark, data_dir)), f"{out}/ml_ready")
    return spark.read.parquet(f"{out}/ml_ready").select(*ML_READY_COLUMNS)


BUILD_ML_READY_SQL = f"""
WITH p AS ({PARSED_SQL}), c AS (SELECT {CLEAN_SELECT_SQL} FROM p WHERE {VALID_SQL})
SELECT meter_id, timestamp, {', '.join(MEASURES)}, hour, weekday AS dayofweek, month, is_weekend FROM c
"""


def clean_raw_files(spark: SparkSession, raw_path: str, out: str, max_kw: float | None = None, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> dict:
    """Clean raw semicolon export files into ``out``, as :func:`clean_raw_readings` does with the table.

    The meter is a column of the files, if named in ``columns``, or part of their path (``meter_id=<id>``).
    """
    use_utc(spark)
    raw = read_raw_csv(spark, raw_path, columns=columns)
    return clean_and_write(spark, raw.withColumn("meter_id", F.col("meter_id").try_cast("long")), out, max_kw=max_kw)
