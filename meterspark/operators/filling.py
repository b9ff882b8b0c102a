"""Missing measures filled from the readings before and after them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterspark.columns import MEASURES

#: Readings are filled in stretches of at least this many seconds, so that no task gets all of a busy meter.
STRETCH = 6 * 3600


def known_readings(lines: DataFrame) -> DataFrame:
    """One row for each meter and time of ``lines``; each measure is the last exported one that is known."""
    last = [F.max(F.when(F.col(m).isNotNull(), F.struct("exported_at", "export_file", m))).alias(m) for m in MEASURES]
    return lines.groupBy("meter_id", "timestamp").agg(*last).withColumns({m: F.col(m)[m] for m in MEASURES})


def fill_missing(readings: DataFrame, max_gap: int = 3600, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``readings`` with NULL measures filled, and ``n_filled``, how many were.

    ``readings`` holds one row for each meter and time.  A value is drawn in a straight line between the
    meter's nearest known values before and after it if these lie at most ``max_gap`` seconds apart.
    Each stretch of a meter also gets the readings up to ``max_gap`` around it, so none needs another.
    """
    length, gap = max(STRETCH, max_gap) * 1_000_000, max_gap * 1_000_000
    at = F.col("_at")
    around = F.sequence(F.floor((at - gap) / length), F.floor((at + gap) / length))
    spread = readings.withColumn("_at", F.unix_micros("timestamp")).withColumn("_stretch", F.explode(around))
    stretch = Window.partitionBy("meter_id", "_stretch")
    # Both frames only grow from row to row, which takes linear time.
    before = stretch.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    after = stretch.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m).isNotNull(), F.struct("_at", F.col(m).alias("value"))) for m in measures}
    near = spread.select("*", *[F.last(known[m], True).over(w).alias(f"_{side}_{m}") for side, w in (("a", before), ("b", after)) for m in measures])

    def line(m: str):
        a, b = F.col(f"_a_{m}"), F.col(f"_b_{m}")
        value = a["value"] + (b["value"] - a["value"]) * (at - a["_at"]) / (b["_at"] - a["_at"])
        return F.when(F.col(m).isNull() & (b["_at"] - a["_at"] <= gap), value)

    drawn = near.where(F.floor(at / length) == F.col("_stretch")).withColumns({f"_new_{m}": line(m) for m in measures})
    n_filled = sum((F.col(f"_new_{m}").isNotNull().cast("int") for m in measures), F.lit(0))
    filled = {m: F.coalesce(m, f"_new_{m}") for m in measures}
    return drawn.select(*[filled[c].alias(c) if c in filled else c for c in readings.columns], n_filled.alias("n_filled"))
