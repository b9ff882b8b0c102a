"""Repeated and conflicting deliveries of raw lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.columns import MEASURES, RAW_COLUMNS

LINES_PER_TASK = 1_000_000


def duplicate_lines(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Groups of verbatim copies (all columns equal, NULL equal to NULL) with n_copies > 1.

    Nearly all lines differ, so counting them where they are read would keep all lines of a stored
    piece in memory, and stored pieces may hold many millions.  Instead the lines are dealt by their
    content first, about :data:`LINES_PER_TASK` to a task, and counted there.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / LINES_PER_TASK))
    return (
        raw.repartition(tasks, *columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def conflicting_readings(valid: DataFrame, key=("meter_id", "timestamp"), measures=MEASURES) -> DataFrame:
    """Keys whose valid lines carry more than one distinct set of measures.

    ``valid`` holds parsed, valid lines with ``exported_at``.  Both aggregations are
    combined inside each task before their shuffle, so a line delivered very many
    times collapses to one row per task before it moves; no task ever receives all
    copies of a line.
    """
    versions = (
        valid.groupBy(*key, *measures)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("exported_at").alias("_first"),
            F.max("exported_at").alias("_last"),
        )
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("_n").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_exported_at"),
            F.max("_last").alias("last_exported_at"),
        )
        .where(F.col("n_versions") > 1)
    )
