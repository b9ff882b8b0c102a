"""Equal-width histograms computed by Spark.

Bounds are the least and greatest present value (widened by ±0.5 when they are
equal).  A value ``x`` falls in bin ``least(floor((x - L) / (U - L) · bins), bins - 1) + 1``,
so the last bin is closed.  Bounds enter the plan as scalar subqueries; the counts are
one partial + final aggregation over at most ``bins`` keys; empty bins are filled
from a generated ``1..bins`` range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.columns import P
from meterspark.functions.numeric import is_number_present


def histogram(df: DataFrame, value: str = P, bins: int = 50) -> DataFrame:
    """One row per bin 1..bins: bin, lo, hi, n.  No rows when there are no values."""
    values = df.where(is_number_present(value)).select(F.col(value).alias("x"))
    lo_raw, hi_raw = F.min("x"), F.max("x")
    bounds = values.agg(
        F.when(lo_raw == hi_raw, lo_raw - F.lit(0.5)).otherwise(lo_raw).alias("L"),
        F.when(lo_raw == hi_raw, hi_raw + F.lit(0.5)).otherwise(hi_raw).alias("U"),
    )
    # Both bounds come from one scalar subquery, so the values are scanned once for them.
    both = bounds.select(F.struct("L", "U")).scalar()
    L, U = both.getField("L"), both.getField("U")
    b = F.lit(bins)
    counts = (
        values.select(
            (F.least(F.floor((F.col("x") - L) / (U - L) * b), b - F.lit(1)) + F.lit(1)).cast("int").alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    width = (U - L) / b
    # The generated range has exactly ``bins`` rows.
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .where(L.isNotNull())
        .select(
            "bin",
            (L + (F.col("bin") - F.lit(1)) * width).alias("lo"),
            (L + F.col("bin") * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
