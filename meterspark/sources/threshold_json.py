"""The anomaly threshold store: one JSON object read by the stream before it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.columns import THRESHOLD_SCHEMA


def save_threshold(stats: DataFrame, path: str) -> None:
    """Replace the stored threshold with the one-row ``stats`` frame.

    Doubles are written in their shortest round-trip form, so reading them back gives
    the same bits; a NULL value is written as an explicit null.
    """
    (
        stats.select(*THRESHOLD_SCHEMA.fieldNames())
        .coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .json(path)
    )


def read_threshold(spark: SparkSession, path: str) -> DataFrame:
    """The stored threshold statistics as a one-row frame with a declared schema."""
    return spark.read.schema(THRESHOLD_SCHEMA).option("multiLine", True).json(path)


def load_threshold(spark: SparkSession, path: str) -> float | None:
    """The stored threshold as a number, read once before a stream starts."""
    rows = read_threshold(spark, path).select("threshold").take(1)
    return rows[0]["threshold"] if rows else None
