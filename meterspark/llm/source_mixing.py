"""Mix sources to target weights by Poisson replication.

Each source gets a rate: its target share of the mixture over its share of the input, times the
size of the mixture in passes over the input.  A document is repeated k times, where k is drawn
from the Poisson distribution with that mean: a hash of the document and its stored row number gives
a uniform number, and the distribution function, kept once per source, is inverted at it.  Every run
over the same stored table draws the same.
The copies are then dealt over all partitions in hash order.

Edge cases: NULL counts as a source of its own.  Sources without a weight are left out when
weights are given.  NULL and empty texts count with one byte.  Repeated rows and
rows with the same id or none are drawn one by one.
An empty table gives an empty mixture.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterspark.llm.joins import keeping_extras, staged, with_value
from meterspark.sources.tables import read_table

#: Up to this many sources, their rates (about 1 KB each) are sent to every task.
SENT_WHOLE = 10_000


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, passes: float = 1.0, temper: float = 0.5) -> DataFrame:
    """``(source, rate, share)`` for every source of ``docs(source, text)``.

    ``share`` is the source's target share of the mixture in bytes.  Without ``weights`` it's in
    proportion to the source's size to the power ``temper``, which lifts small sources.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double") + 1).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(temper)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "name string, weight double")
        weighted = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = weighted.agg(F.sum("weight").alias("all_weights"), F.sum("bytes").alias("all_bytes"))
    share = F.col("weight") / F.col("all_weights")
    return weighted.join(F.broadcast(total)).select("source", (passes * share * F.col("all_bytes") / F.col("bytes")).alias("rate"), share.alias("share"))


def _poisson_table(rates: DataFrame) -> DataFrame:
    """``(source, least, below)``: the probabilities of at most ``least``, ``least + 1``, ... copies.

    Numbers more than 12 standard deviations from the rate, which are never drawn, are left out.
    """
    reach = 12 * F.sqrt("rate") + 20
    numbers = F.sequence(F.greatest(F.floor(F.col("rate") - reach), F.lit(0)).cast("int"), F.ceil(F.col("rate") + reach).cast("int"))
    k = F.col("k")
    # Stirling's series beyond the factorials that fit a long.
    log_factorial = F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20))))).otherwise(k * F.log(k) - k + 0.5 * F.log(2 * math.pi * k) + 1 / (12 * k) - 1 / (360 * F.pow(k, F.lit(3))))
    chances = rates.select("source", "rate", F.explode(numbers).alias("k")).withColumn("p", F.exp(k * F.log("rate") - F.col("rate") - log_factorial))
    sums = chances.withColumn("below", F.sum("p").over(Window.partitionBy("source").orderBy("k")))
    listed = sums.groupBy("source").agg(F.min("k").alias("least"), F.array_sort(F.collect_list(F.struct("k", "below"))).alias("sums"))
    return listed.select("source", "least", F.col("sums.below").alias("below"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, passes: float = 1.0, temper: float = 0.5, seed: int = 5, copy_col: str | None = "copy"
) -> DataFrame:
    """The mixture: every document as often as drawn, in random order, with the number of the copy
    (from 1) in ``copy_col`` unless that is None.  A column of ``docs`` with that name gives way."""
    adds = [copy_col.lower()] if copy_col else []
    return keeping_extras(docs, ["doc_id", "source", "text"], lambda own: _mix(own, weights, passes, temper, seed, copy_col), adds)


def _mix(docs: DataFrame, weights: Mapping[str | None, float] | None, passes: float, temper: float, seed: int, copy_col: str | None) -> DataFrame:
    names = [f"`{c}`" for c in docs.columns]
    # Stored, so that a row keeps its number if a task is run again.
    docs = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    table = _poisson_table(source_rates(docs, weights, passes, temper)).select(F.xxhash64(F.struct("source")).alias("_source"), "least", "below")
    keyed = docs.withColumn("_source", F.xxhash64(F.struct("source")))
    if table.limit(SENT_WHOLE + 1).count() <= SENT_WHOLE:
        keyed = keyed.join(F.broadcast(table), "_source")
    else:
        keyed = with_value(keyed, table, "_source", "doc_id").where("below IS NOT NULL")
    uniform = F.pmod(F.xxhash64("doc_id", "source", "text", "_row", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    copies = keyed.withColumn("_u", uniform).withColumn("_k", F.col("least") + F.size(F.filter("below", lambda p: p <= F.col("_u")))).where("_k > 0")
    mixed = copies.select(*names, "_row", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"))
    order = F.xxhash64("doc_id", "text", "_row", "_copy", F.lit(seed + 1))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = mixed.withColumn("_order", order).repartition(n, "_order").sortWithinPartitions("_order")
    return mixed.select(*names, *([F.col("_copy").alias(copy_col)] if copy_col else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass worth of documents, with the sources' shares drawn together."""
    return mix_sources(read_table(spark, data_dir, "documents"))
