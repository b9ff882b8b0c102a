"""Feed files on their way into the stored history: new readings, and files delivered twice.

A feed line counts as a reading when its time is real and its measures are finite numbers.  Files
arrive late, and some arrive twice, so each meter and time keeps one line: that of the last arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import FEED_SCHEMA, HISTORY_COLUMNS, MEASURES, ML_READY_COLUMNS
from meterspark.functions.calendar import calendar_columns
from meterspark.functions.numeric import is_finite
from meterspark.functions.parsing import feed_time

KEY = ("meter_id", "timestamp")


def valid_lines(lines: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Feed lines whose time is real and whose ``measures`` are finite, with the time parsed."""
    parsed = lines.withColumn("timestamp", feed_time("timestamp"))
    valid = F.col("timestamp").isNotNull()
    for m in measures:
        valid = valid & is_finite(m)
    return parsed.where(valid)


def new_readings(lines: DataFrame, files: DataFrame, history: DataFrame) -> DataFrame:
    """The readings in ``lines`` of accepted ``files`` that ``history`` lacks, one for each meter and time.

    Of several lines the one of the last arrival counts, then that of the greatest file name, then
    the one with the greatest measures.  ``files`` has feed_file and arrived_at.
    """
    valid = valid_lines(lines).join(files.select("feed_file", "arrived_at"), "feed_file")
    order = ("arrived_at", "feed_file", *MEASURES)
    last = valid.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("line")).select(*KEY, *[F.col(f"line.{m}").alias(m) for m in MEASURES])
    # The feed spans a short time, so most of the history need not be read.
    first_time, last_time = valid_lines(lines.select("timestamp"), ()).agg(F.min("timestamp"), F.max("timestamp")).first()
    stored = history.select(*KEY).where(F.col("timestamp").between(F.lit(first_time), F.lit(last_time)))
    added = last.join(stored, list(KEY), "left_anti")
    return added.withColumns(calendar_columns("timestamp", "dayofweek", with_day=False)).select(*ML_READY_COLUMNS)


def append_to_history(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Add ``readings`` to the history stored at ``path`` under new ids, and return them as stored.

    Ids continue above the greatest one, with gaps.  Rows stored before stay as they are.
    """
    last = spark.read.parquet(path).agg(F.max("reading_id")).first()[0] or 0
    numbered = readings.withColumn("reading_id", F.lit(last + 1) + F.monotonically_increasing_id())
    numbered.select(*HISTORY_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("reading_id") > last)


def _line_text() -> Column:
    """A line as text that equals another one's only if all values are equal; -0.0 reads as 0.0."""
    parts = []
    for field in FEED_SCHEMA.fields:
        value = F.col(field.name) + F.lit(0.0) if field.name in MEASURES else F.col(field.name)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.concat(*parts)


def repeated_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each file of ``files`` with its number of lines and the first file that brought the same ones.

    Files are copies if their headers are equal and each line occurs equally often in both, in any
    order.  Sums of line hashes, which are added up within the tasks, find the candidates; the lines
    of these alone are then shuffled and compared by the SHA-256 of their sorted list.
    """
    hashed = lines.select("feed_file", F.xxhash64(_line_text()).alias("hash"))
    sums = [F.sum(F.shiftrightunsigned("hash", 32)).alias("high"), F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    counts = hashed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_lines"), *sums)
    alike = ["header", "n_lines", "high", "low"]
    found = files.select("feed_file", "arrived_at", "header").join(counts, "feed_file", "left").na.fill({"n_lines": 0})
    groups = found.where("n_lines > 0").groupBy(*alike).agg(F.count(F.lit(1)).alias("n_files")).where("n_files > 1")
    candidates = found.join(groups, alike, "left_semi").select("feed_file", "header", "arrived_at")
    # A file holds a few thousand lines.
    listed = lines.join(candidates.select("feed_file"), "feed_file", "left_semi").groupBy("feed_file").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.sha2(_line_text(), 256))), ""), 256).alias("content")
    )
    same = candidates.join(listed, "feed_file")
    firsts = same.groupBy("header", "content").agg(F.min(F.struct("arrived_at", "feed_file")).alias("first"))
    known = same.join(firsts, ["header", "content"]).select("feed_file", F.col("first.feed_file").alias("first_file"))
    first = F.coalesce(F.col("first_file"), F.col("feed_file"))
    return found.join(known, "feed_file", "left").select("feed_file", "n_lines", first.alias("first_file"), (first != F.col("feed_file")).alias("is_repeat"))
