"""Deal documents into shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their key.  A sample in which large records are more likely gives
splitters; the exact size of each range between them shows where a shard must end.  A range that
holds such an end is too full to be assigned as a whole, so it's sampled and divided again, until
what is left to divide is below ``tolerance`` of a shard.  Only ids and sizes take part; the texts
don't move.  Records of the same key are told apart by their row number, so one key may be larger
than a shard.

Edge cases: a NULL or empty text has size 1.  NULL keys and repeated rows are dealt like others.
An empty table gives no rows.  With fewer documents than shards, some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterspark.llm.joins import keeping_extras, staged
from meterspark.sources.tables import read_table

_Place = tuple[int, int]


def text_size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _passed(cuts: list[_Place]) -> Column:
    """How many of the sorted ``cuts`` a record has reached."""
    if not cuts:
        return F.lit(0)
    points = F.array(*[F.struct(F.lit(p).cast("long").alias("_place"), F.lit(r).cast("long").alias("_row")) for p, r in cuts])
    return F.size(F.filter(points, lambda x: x <= F.struct("_place", "_row")))


def splitters(sized: DataFrame, n_shards: int, samples: int = 8, tolerance: float = 0.002, seed: int = 11) -> list[_Place]:
    """The ``n_shards - 1`` places where the next shard begins.  ``sized`` has ``_place``, ``_row`` and ``size``."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    if total == 0:
        return []
    ends = [total * k / n_shards for k in range(1, n_shards)]
    lowest, highest = (-(1 << 63), -1), ((1 << 63) - 1, (1 << 63) - 1)
    # Of every end: the range that holds it, the size before that range, and the size of the range.
    ranges = {end: (lowest, highest, 0, total) for end in ends}
    turn = 0
    while open_ := sorted({r for r in ranges.values() if r[3] > tolerance * total / n_shards}):
        bounds = sorted({b for low, high, _, _ in open_ for b in (low, high)})
        inside = {bounds.index(low): (low, high, before, size) for low, high, before, size in open_}
        here = sized.withColumn("_range", _passed(bounds) - 1).where(F.col("_range").isin(*inside))
        full = F.create_map(*[F.lit(x) for k, r in inside.items() for x in (k, float(r[3]))])
        wanted = samples * (n_shards if len(inside) == 1 and turn == 0 else 1)
        # A record is drawn with a probability in proportion to its size.
        draw = F.pmod(F.xxhash64("_place", "_row", F.lit(seed + turn)), F.lit(1 << 40)) / float(1 << 40)
        drawn = here.where(draw * full[F.col("_range")] < F.col("size") * wanted).select("_place", "_row").collect()
        cuts = sorted({(r[0], r[1]) for r in drawn} | set(bounds))
        parts = dict(here.groupBy(_passed(cuts) - 1).agg(F.sum("size")).collect())
        for end, (low, high, before, size) in list(ranges.items()):
            if (low, high, before, size) in open_:
                at = cuts.index(low)
                while cuts[at + 1] < high and before + parts.get(at, 0) < end:
                    before += parts.get(at, 0)
                    at += 1
                ranges[end] = (cuts[at], cuts[at + 1], before, parts.get(at, 0))
        turn += 1
        if turn > 3 and all(r in open_ for r in ranges.values() if r[3] > tolerance * total / n_shards):
            break  # what is left are single large records
    return [high if end - before > size / 2 else low for end, (low, high, before, size) in sorted(ranges.items())]


def shard_by_size(docs: DataFrame, size: Column, n_shards: int = 16, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place within the shard, without gaps from 0.

    The rows are first written to the shared work folder, which fixes their numbers.  Columns of
    ``docs`` named ``shard`` or ``slot`` give way.
    """
    sized = docs.withColumn("_size", size.cast("long"))
    return keeping_extras(sized, ["_size", key], lambda own: _shard(own, n_shards, key), adds=("shard", "slot")).drop("_size")


def _shard(docs: DataFrame, n_shards: int, key: str) -> DataFrame:
    rows = staged(docs.select("*", F.monotonically_increasing_id().alias("_row"), F.xxhash64(key).alias("_place")), "to-shard")
    cuts = splitters(rows.select("_place", "_row", F.col("_size").alias("size")), n_shards)
    # The upper bits of the row number name an input split, so each group to be numbered is bounded.
    split = F.shiftright("_row", 33)
    placed = rows.select("_row", _passed(cuts).alias("shard"), split.alias("_split"))
    within = Window.partitionBy("shard", "_split")
    numbered = placed.withColumn("_number", F.row_number().over(within.orderBy("_row")))
    counts = placed.groupBy("shard", "_split").agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("shard").orderBy("_split")) - F.col("_n")).drop("_n")
    slots = numbered.join(before, ["shard", "_split"]).select("_row", "shard", (F.col("_before") + F.col("_number") - 1).alias("slot"))
    return rows.join(slots, "_row").drop("_row", "_place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of nearly equal size in bytes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    # Ids, sizes and checksums are enough to place documents; the text stays behind.
    small = docs.select("doc_id", text_size().alias("bytes"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shard_by_size(small, F.col("bytes"))
    return placed.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
