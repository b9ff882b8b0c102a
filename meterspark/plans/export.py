"""History export jobs: replayable chunk files and replay slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterspark.columns import FEED_SCHEMA, FEED_TIME_PATTERN, ML_READY_COLUMNS
from meterspark.operators import chunks as K
from meterspark.plans._common import history
from meterspark.session import work_dir

CHUNK_READ_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.LongType()), T.StructField("timestamp", T.TimestampType())]
    + [f for f in FEED_SCHEMA.fields if f.name not in ("meter_id", "timestamp")]
    + [T.StructField("chunk", T.IntegerType())]
)


def export_chunks(spark: SparkSession, df: DataFrame, path: str, size: int = 5000) -> None:
    """Number ``df`` in time order and write it as chunk folders under ``path``."""
    with K.assign_chunks(df, size) as chunked:
        K.write_chunks(chunked, path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(CHUNK_READ_SCHEMA)
        .option("header", True)
        .option("timestampFormat", FEED_TIME_PATTERN)
        .csv(path)
    )


def chunk_export_job(spark: SparkSession, data_dir: str, size: int = 5000, out: str | None = None) -> DataFrame:
    """Export all of history as numbered, time-ordered CSV chunks; one summary row per chunk.

    The summary is computed from the written files, so it describes what was exported.
    """
    path = f"{out or work_dir(spark, 'chunk_export')}/chunks"
    export_chunks(spark, history(spark, data_dir), path, size)
    return K.chunk_summary(read_chunks(spark, path)).select("chunk", "n_rows", "first_ts", "last_ts")


CHUNK_EXPORT_JOB_SQL = """
WITH r AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp, reading_id) AS pos FROM power_history)
SELECT CAST((pos - 1) // 5000 + 1 AS INTEGER) AS chunk, CAST(count(*) AS BIGINT) AS n_rows,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM r GROUP BY 1
"""


def slice_except(spark: SparkSession, data_dir: str, start: int = 5000, size: int = 5000) -> DataFrame:
    """One replay slice: distinct rows of the first start+size not among the first start."""
    path = f"{work_dir(spark, 'slice_except')}/head"
    return K.slice_except(history(spark, data_dir), path, start, size)


_ML_COLS = ", ".join(ML_READY_COLUMNS)
SLICE_EXCEPT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY timestamp, reading_id) AS pos FROM power_history)
SELECT {_ML_COLS} FROM r WHERE pos <= 10000
EXCEPT
SELECT {_ML_COLS} FROM r WHERE pos <= 5000
"""
