"""A Merkle tree over the records of a dataset, with a witness for each record.

The digest of a record is a leaf.  Each group of records (a source, say) has a tree of its own, in
which every three neighbours are hashed to one node until one is left, the group's root; the roots of
the groups are then joined in the same way.  A record's witness holds the siblings on its way to the
root.  With it and the root, anyone can check the record without the rest of the dataset.

Trees grow by appending.  A node waits in the open run of its level; when the run is complete, it
becomes a node one level up, and the witnesses of all leaves below it grow by their siblings there.
Tasks do this for aligned blocks of :data:`BLOCK` leaves, whose nodes are the same in any larger
tree.  The roots of the blocks are then appended to the next tree in the same way, and what their own
witnesses hold is added to those of their leaves.  So a group of any size is spread over many tasks.

Edge cases: NULLs count in a digest as :func:`record_digest` says.  Records with equal order are
taken by digest, so repeated ones get witnesses of their own.  Without records there are no results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterspark.llm.joins import remove_steps, staged

RUN, LEVELS = 3, 6
BLOCK = RUN**LEVELS
HEX = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values' texts, each with its length in front, so that no two records read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Tree:
    """A growing tree that keeps the witness of each leaf up to date."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.proofs: list[list[str]] = []
        self.steps: list[list[str]] = []

    def append(self, digest: str) -> None:
        leaf = len(self.proofs)
        self.proofs.append([])
        self.steps.append([])
        self._add(0, (digest, leaf, leaf + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        for i, (_, start, end) in enumerate(run):
            siblings = "".join(d for j, (d, _, _) in enumerate(run) if j != i)
            step = f"{i}{len(run) - 1 - i}"
            for leaf in range(start, end):
                self.proofs[leaf].append(siblings)
                self.steps[leaf].append(step)
        self._add(level + 1, (node_digest(*[d for d, _, _ in run]), run[0][1], run[-1][2]))

    def finish(self, levels: int) -> str:
        """Complete all runs below ``levels``, however short, and return the root."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def height(nodes: int) -> int:
    """Levels above ``nodes`` neighbours until one node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def _numbered(nodes: DataFrame, order: Sequence[str], made: list[str]) -> DataFrame:
    """``nodes`` with their place in their ``unit`` and its size.  Sorted ranges are counted in parallel."""
    ranged = nodes.repartitionByRange("unit", *order).sortWithinPartitions("unit", *order)
    numbers = {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}
    stored = staged(ranged.withColumns(numbers), "merkle-order", made)
    counts = stored.groupBy("part", "unit").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    unit = Window.partitionBy("unit")
    before = F.sum("n").over(unit.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", "unit", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("start"), F.sum("n").over(unit).alias("size"))
    return stored.join(starts, ["part", "unit"]).withColumn("place", F.col("start") + F.col("at")).drop("part", "at", "start")


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (unit, place, size, digest and more) with proof and steps up to the root of their unit,
    and these roots: unit, digest."""
    kept = [f for f in nodes.schema.fields if f.name not in ("unit", "place", "size", "digest")]
    schema = T.StructType([T.StructField(*c) for c in (("unit", T.StringType()), ("place", T.LongType()), ("size", T.LongType()), ("digest", T.StringType()), ("proof", T.StringType()), ("steps", T.StringType()))] + kept)

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, size = Tree(), block["size"][0].as_py()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root = tree.finish(min(LEVELS, height(size)))
        proofs, steps = pa.array(["".join(p) for p in tree.proofs], pa.string()), pa.array(["".join(s) for s in tree.steps], pa.string())
        grown = block.append_column("proof", proofs).append_column("steps", steps).select(schema.names)
        # A row without steps is the root of the block.
        top = {"unit": block["unit"][0].as_py(), "place": block["place"][0].as_py() // BLOCK, "size": -(-size // BLOCK), "digest": root}
        return pa.concat_tables([grown, pa.Table.from_pylist([top], grown.schema)])

    blocks = nodes.groupBy("unit", (F.col("place") / BLOCK).cast("long").alias("block"))
    stored = staged(blocks.applyInArrow(build, schema), "merkle-blocks")
    leaves, tops = stored.where("steps IS NOT NULL"), stored.where("steps IS NULL").select("unit", "place", "size", "digest")
    if (tops.agg(F.max("size")).first()[0] or 1) == 1:
        return leaves, tops.select("unit", "digest")
    upper, roots = _grow(tops)
    upper = upper.select("unit", F.col("place").alias("block"), F.col("proof").alias("upper_proof"), F.col("steps").alias("upper_steps"))
    joined = leaves.withColumn("block", (F.col("place") / BLOCK).cast("long")).join(upper, ["unit", "block"])
    longer = {"proof": F.concat("proof", "upper_proof"), "steps": F.concat("steps", "upper_steps")}
    return joined.withColumns(longer).drop("block", "upper_proof", "upper_steps"), roots


def witnesses(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``records`` with ``subroot`` (of their group), ``root`` (of all), ``proof`` and ``steps``.

    Groups are taken in ascending order, NULL first, and the records of a group by ``order``.  ``proof``
    joins the siblings from the leaf to the root, left to right; ``steps`` has two digits for each
    level: how many of them stand before the node, and how many behind it.
    """
    made: list[str] = []
    names = {c: f"kept_{i}" for i, c in enumerate(records.columns)}
    kept = records.select(*[F.col(c).alias(n) for c, n in names.items()])
    unit = F.coalesce(F.concat(F.lit("="), F.col(names[group]).cast("string")), F.lit(""))
    leaves = kept.withColumns({"unit": unit, "digest": F.col(names[leaf])})
    below, subroots = _grow(_numbered(leaves, [names[order], "digest"], made))
    groups = subroots.select(F.lit("").alias("unit"), F.col("unit").alias("name"), "digest")
    above, root = _grow(_numbered(groups, ["name"], made))
    remove_steps(records.sparkSession, made)
    above = above.select(F.col("name").alias("unit"), F.col("digest").alias("subroot"), F.col("proof").alias("upper_proof"), F.col("steps").alias("upper_steps"))
    joined = below.join(F.broadcast(root.select(F.col("digest").alias("root")))).join(above, "unit")
    return joined.select(
        *[F.col(n).alias(c) for c, n in names.items()],
        "subroot",
        "root",
        F.concat("proof", "upper_proof").alias("proof"),
        F.concat("steps", "upper_steps").alias("steps"),
    )


def fold(leaf: str, proof: str, steps: str) -> str:
    """The root that ``leaf`` leads to with its witness."""
    at = 0
    for before, behind in zip(steps[::2], steps[1::2]):
        middle = at + int(before) * HEX
        end = middle + int(behind) * HEX
        leaf, at = node_digest(proof[at:middle], leaf, proof[middle:end]), end
    return leaf


def folded_root(leaf: str, proof: str, steps: str) -> Column:
    """:func:`fold` for columns; a record belongs to the dataset if the result is the dataset's root."""

    def fold_all(leaves: pa.Array, proofs: pa.Array, steps: pa.Array) -> pa.Array:
        return pa.array([fold(*row) for row in zip(leaves.to_pylist(), proofs.to_pylist(), steps.to_pylist())], pa.string())

    return F.arrow_udf(fold_all, "string")(leaf, proof, steps)
