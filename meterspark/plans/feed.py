"""Batch checks of the arrived feed files: header acceptance and line completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import FEATURES, FEED_HEADER
from meterspark.session import use_utc
from meterspark.sources.tables import read_table
from meterspark.streaming.scoring import missing_feature


def accepted_files(files: DataFrame) -> DataFrame:
    """feed_files with ``accepted``: the header equals the expected one exactly."""
    return files.withColumn("accepted", F.coalesce(F.col("header") == F.lit(FEED_HEADER), F.lit(False)))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrived file: accepted or rejected by its header, and its number of lines."""
    use_utc(spark)
    files = accepted_files(read_table(spark, data_dir, "feed_files", ["feed_file", "arrived_at", "header"]))
    lines = read_table(spark, data_dir, "power_feed", ["feed_file"]).groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_lines"))
    return files.join(lines, "feed_file", "left").select(
        "feed_file", "arrived_at", "accepted", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )


_EXPECTED = f"'{FEED_HEADER}'"
FEED_HEADER_CHECK_SQL = f"""
SELECT f.feed_file, f.arrived_at, coalesce(f.header = {_EXPECTED}, false) AS accepted,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines
FROM feed_files f LEFT JOIN (SELECT feed_file, count(*) AS n FROM power_feed GROUP BY feed_file) l USING (feed_file)
"""


def feed_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file: its lines, the lines that can be scored and those dropped."""
    use_utc(spark)
    files = accepted_files(read_table(spark, data_dir, "feed_files", ["feed_file", "header"])).where("accepted")
    lines = (
        read_table(spark, data_dir, "power_feed", ["feed_file", *FEATURES])
        .groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~missing_feature()).alias("n_scored"))
    )
    return files.select("feed_file").join(lines, "feed_file", "left").select(
        "feed_file",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        (F.coalesce(F.col("n_lines"), F.lit(0)) - F.coalesce(F.col("n_scored"), F.lit(0))).cast("bigint").alias("n_dropped"),
    )


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
FEED_ROW_VALIDATION_SQL = f"""
SELECT f.feed_file, CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(l.k, 0) AS BIGINT) AS n_scored,
       CAST(coalesce(l.n, 0) - coalesce(l.k, 0) AS BIGINT) AS n_dropped
FROM feed_files f LEFT JOIN (
  SELECT feed_file, count(*) AS n, count(*) FILTER (WHERE {_COMPLETE}) AS k FROM power_feed GROUP BY feed_file
) l USING (feed_file)
WHERE f.header = {_EXPECTED}
"""
