"""Keyed merge of cleaned readings: the latest export wins.

The cleaned table holds one row per (meter_id, timestamp).  Among the valid lines of a
key the winner has the greatest ``exported_at``; ties go to the greatest
``export_file``, then the greatest active power.  Choosing the winner is a ``max`` of
a struct ordered by those fields, an associative aggregate: Spark combines it inside
each task before the shuffle, and merging batch by batch gives the same table as one
pass over everything.

The table is stored as Parquet partitioned by ``reading_month`` (``yyyyMM`` of the
reading time).  A merge reads only the months the new lines touch, decides the
winners, and rewrites only those months with dynamic partition overwrite.  The merged
rows are checkpointed to the session's checkpoint folder before the write, so the
write does not read the files it replaces.

A log of processed export files makes the merge incremental: each run takes only the
files not in the log and appends them to the log after the table is written.  A run
that stops between the two steps is simply repeated; the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterspark.columns import MEASURES, P
from meterspark.session import checkpoint_dir
from meterspark.sources.tables import path_exists

KEY = ("meter_id", "timestamp")
TABLE_COLUMNS = ("meter_id", "timestamp", *MEASURES, "exported_at", "export_file")
_RANKED = ("exported_at", "export_file", P) + tuple(m for m in MEASURES if m != P)


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One row per key: the winning line's measures, exported_at and export_file."""
    winner = F.max(F.struct(*[F.col(c) for c in _RANKED])).alias("_w")
    return lines.groupBy(*KEY).agg(winner).select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in _RANKED]).select(*TABLE_COLUMNS)


def _month(ts: str = "timestamp"):
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def merge_into(spark: SparkSession, new_lines: DataFrame, table_path: str) -> None:
    """Merge valid, parsed lines into the table at ``table_path`` (made when absent)."""
    checkpoint_dir(spark)
    lines = new_lines.select(*TABLE_COLUMNS)
    if path_exists(spark, table_path):
        # The touched months form a short list: one entry per calendar month of data.
        months = [r[0] for r in lines.select(_month().alias("m")).distinct().collect()]
        if not months:
            return
        current = spark.read.parquet(table_path).where(F.col("reading_month").isin(months))
        merged = latest_per_key(current.select(*TABLE_COLUMNS).unionByName(lines))
        # Cut the lineage to the files about to be replaced.
        merged = merged.withColumn("reading_month", _month()).checkpoint(eager=True)
    else:
        merged = latest_per_key(lines).withColumn("reading_month", _month())
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reading_month")
        .parquet(table_path)
    )


PROCESSED_SCHEMA = T.StructType([T.StructField("export_file", T.StringType()), T.StructField("processed_at", T.TimestampType())])


def processed_files(spark: SparkSession, log_path: str) -> DataFrame:
    if path_exists(spark, log_path):
        return spark.read.schema(PROCESSED_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], PROCESSED_SCHEMA)


def merge_new_files(spark: SparkSession, valid_lines: DataFrame, all_files: DataFrame, table_path: str, log_path: str) -> int:
    """Merge the lines of export files not yet in the log; returns the number of new files.

    ``valid_lines`` are parsed valid lines with ``export_file``; ``all_files`` has one
    row per export file offered in this run (valid lines or not).
    """
    checkpoint_dir(spark)
    done = processed_files(spark, log_path).select("export_file")
    new_files = all_files.select("export_file").distinct().join(done, "export_file", "left_anti").checkpoint(eager=True)
    n_new = new_files.count()
    if n_new == 0:
        return 0
    lines = valid_lines.join(new_files, "export_file", "left_semi")
    merge_into(spark, lines, table_path)
    new_files.withColumn("processed_at", F.current_timestamp()).write.mode("append").parquet(log_path)
    return n_new


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*TABLE_COLUMNS)
