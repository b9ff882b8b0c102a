"""Helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark.columns import HISTORY_COLUMNS, RAW_COLUMNS
from meterspark.session import use_utc
from meterspark.sources.tables import read_table


def history(spark: SparkSession, data_dir: str, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "power_history", columns)


def raw_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Raw export lines."""
    use_utc(spark)
    return read_table(spark, data_dir, "power_raw", columns)
