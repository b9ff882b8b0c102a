"""Hourly load of every meter, kept up to date while feed files arrive.

The stream's state holds the distinct readings of each meter and hour, so a line that comes late or
again, in whatever file and batch, leaves the right figures behind.  Each batch delivers the hours
that it changed as a folder of its own, which a repeated batch replaces.  For each hour the latest
delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterspark.columns import P
from meterspark.operators.intake import valid_lines
from meterspark.session import use_utc
from meterspark.streaming.sinks import _trigger

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOAD_SCHEMA = "meter_id bigint, hour_start timestamp, n_readings bigint, mean_power double, max_power double, delivery bigint"


def hourly_load(lines: DataFrame) -> DataFrame:
    """Readings, mean and greatest power of each meter and UTC hour in ``lines``, a stream or a table.

    Lines with equal meter, time and power are one reading.
    """
    # Adding 0.0 turns -0.0 into 0.0, which equals it.
    readings = valid_lines(lines.select("meter_id", "timestamp", P), (P,)).withColumn("power", F.col(P) + F.lit(0.0))
    hours = readings.groupBy("meter_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        # An hour holds at most 3,600 reading times.  Sorted, they add up alike in any batches.
        F.array_sort(F.collect_set(F.struct("timestamp", "power"))).alias("readings")
    )
    power = F.col("readings.power")
    total = F.aggregate(power, F.lit(0.0), lambda sum_, p: sum_ + p)
    n = F.size("readings").cast("long")
    return hours.select("meter_id", "hour_start", n.alias("n_readings"), (total / n).alias("mean_power"), F.array_max(power).alias("max_power"))


def start_hourly_load(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep the hourly load of the stream ``lines`` at ``output``.  State lies on the executors' disks, not in memory."""

    def deliver(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/delivery={number}")

    spark = lines.sparkSession
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = hourly_load(lines).writeStream.foreachBatch(deliver).outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_hourly_load(spark: SparkSession, output: str) -> DataFrame:
    """The latest figures of every meter and hour."""
    figures = ("n_readings", "mean_power", "max_power")
    deliveries = spark.read.schema(LOAD_SCHEMA).parquet(output)
    latest = deliveries.groupBy("meter_id", "hour_start").agg(F.max_by(F.struct(*figures), "delivery").alias("load"))
    return latest.select("meter_id", "hour_start", *[f"load.{c}" for c in figures])
