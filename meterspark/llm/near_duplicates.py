"""Near-duplicate documents by weighted minwise hashing with darts, banded joins and classes.

**Signature.**  Every element of a document (here: five words in a row) owns a region as wide
as its weight.  Darts hit that region at hashed times, on average one per unit of width and
time, and each carries a hashed coordinate; the signature keeps the earliest dart of every
coordinate.  Two documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity.  Only about ``k ln k + 2k`` darts are thrown per document, however many
elements it has; if a coordinate stays empty, the document throws for twice as long.

**Join.**  Identical texts are folded into one node first.  The coordinates are cut into bands;
nodes that share a band are candidates.  In each group of candidates, every node is first compared
with the most central one (that which shares the most bands with others), so a group of n copies
becomes one class after n comparisons.  The exact similarity of the element sets decides.

**Rest.**  Groups that still hold several classes are finished exactly.  Two sets of the wanted
similarity share one of their rarest elements, however the elements are ranked, as long as all sets
use the same ranking.  So the nodes of those groups are joined on their rarest elements, and every
such pair from different classes is compared.  A passage that thousands of texts have in common is
not rare, so it doesn't pair them with each other.

**Classes** are connected components of the links, labelled with the smallest ``doc_id``.

Edge cases: documents without words (NULL or empty texts too) are classes of their own unless
their texts are equal and not NULL.  A text of fewer than five words has one element: all of
its words.  Repeated rows are copies of each other.  A class whose ids are all NULL has the
label NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.joins import SENT_WHOLE, remove_steps, rows_by_number, staged, with_value
from meterspark.llm.words import map_batches, mix, slices
from meterspark.sources.tables import read_table

BANDS, ROWS = 20, 5
#: Rounds of comparing with centres, which only save comparisons later.
CENTRE_ROUNDS = 3
#: Elements are counted in so many cells to rank them by rarity (4 bytes each in every task).
CELLS = 1 << 20


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """``k`` coordinates for each document; document ``i`` owns ``elements[first[i]:first[i + 1]]``.

    An element that is listed several times in a document counts once.  A document without
    elements gets zeros.
    """
    n = len(first) - 1
    out = np.zeros((n, k), dtype=np.uint64)
    sizes = np.diff(first)
    mass = np.add.reduceat(np.append(weights, 0.0), np.minimum(first[:-1], len(weights))) * (sizes > 0)
    open_, until = np.flatnonzero(sizes), np.zeros(n)
    until[open_] = (k * np.log(k) + 2 * k) / mass[open_]
    while len(open_):
        doc = np.repeat(open_, sizes[open_])
        at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes[open_]) - sizes[open_], sizes[open_]) + first[doc]
        own, width = elements[at], weights[at]
        docs, times, darts = [], [], []
        for layer in range(int(np.ceil(width.max()))):
            live = np.flatnonzero(width > layer)
            time, turn = np.zeros(len(live)), 0
            while len(live):  # the darts of each unit of width, in order of time
                dart = mix(own[live], 1 + turn + 1000 * layer)
                time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
                soon = time <= until[doc[live]]
                live, time, dart, turn = live[soon], time[soon], dart[soon], turn + 1
                place = mix(dart, 3)
                hit = (place >> np.uint64(11)).astype(np.float64) / (1 << 53) + layer < width[live]
                docs.append(doc[live][hit])
                times.append(time[hit])
                darts.append(place[hit])
        docs, times, darts = np.concatenate(docs), np.concatenate(times), np.concatenate(darts)
        cell = docs * k + (mix(darts, 5) % np.uint64(k)).astype(np.int64)
        order = np.lexsort((darts, times, cell))
        cell = cell[order]
        earliest = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else order
        out.reshape(-1)[cell[earliest]] = darts[order][earliest] | np.uint64(1)
        open_ = open_[(out[open_] == 0).any(axis=1)]
        out[open_] = 0
        until[open_] *= 2
    return out


def _elements(batch: pa.RecordBatch, width: int, repeats: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their distinct elements in order, the weights, and where each text begins."""
    for _, _, words in slices(batch.column(batch.schema.get_field_index("text"))):
        n = len(words.first) - 1
        codes, starts = words.windows(width)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < width))
        if len(short):
            whole = [int(mix(np.add.reduce(words.code[words.first[i] : words.first[i + 1]] * np.arange(3, 3 + 2 * (words.first[i + 1] - words.first[i]), 2, dtype=np.uint64), keepdims=True))[0]) for i in short]
            codes, owner = np.append(codes, np.array(whole, dtype=np.uint64)), np.append(owner, short)
        codes >>= np.uint64(32)
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        once = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))) if len(codes) else order
        times = np.diff(np.append(once, len(codes)))
        weights = np.floor(np.log2(times)) + 1 if repeats else np.ones(len(once))
        yield codes[once], weights, np.searchsorted(owner[once], np.arange(n + 1))


def _sketches(batch: pa.RecordBatch, width: int, bands: int, rows: int, repeats: bool) -> pa.RecordBatch:
    """The band keys of every text."""
    keys = []
    for codes, weights, first in _elements(batch, width, repeats):
        signature = dart_signatures(codes, weights, first, bands * rows)
        band = np.zeros((len(first) - 1, bands), dtype=np.uint64)
        for r in range(rows):
            band = mix(band ^ signature[:, r::rows])
        band = mix(band + np.arange(bands, dtype=np.uint64)).astype(np.int64)
        keys += [band[i] if first[i + 1] > first[i] else () for i in range(len(band))]
    return pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("copy"), pa.array(keys, pa.list_(pa.int64()))], ["row", "doc_id", "copy", "bands"])


def _sets(batch: pa.RecordBatch, width: int, repeats: bool) -> pa.RecordBatch:
    """The elements of every text as a set, in which one of weight 3 stands for three."""
    sets = []
    for codes, weights, first in _elements(batch, width, repeats):
        level = [np.flatnonzero(weights > k) for k in range(int(weights.max(initial=1)))]
        at = np.concatenate(level)
        own = np.concatenate([codes, *(mix(codes[x], 7 + k) >> np.uint64(32) for k, x in enumerate(level[1:]))])[np.argsort(at, kind="stable")]
        edge = np.append(0, np.cumsum(weights)).astype(np.int64)[first]
        sets += [own[edge[i] : edge[i + 1]].astype(np.uint32).view(np.int32) for i in range(len(first) - 1)]
    return pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int32()))], ["node", "elements"])


def _rarest(batch: pa.RecordBatch, load: np.ndarray, similarity: float) -> pa.RecordBatch:
    """The rarest elements of every set, of which similar sets share one, with their places by rarity."""
    sets = batch.column("elements")
    size = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64)
    element, owner = sets.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(size)), size)
    order = np.lexsort((element, load[element & (CELLS - 1)], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    few = place <= (size - np.ceil(similarity * size - 1e-6))[owner]
    owner, node, root = owner[few], batch.column("node").to_numpy(), batch.column("root").to_numpy()
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (node[owner], root[owner], element[order][few], place[few].astype(np.int32), size[owner].astype(np.int32))],
        ["node", "root", "element", "place", "size"],
    )


def _rare_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, of_a, of_b)``: all pairs of ``sets(node, root, elements)`` from different roots that can
    be similar, with their roots; ``a`` is the smaller node."""
    cell = F.col("element").bitwiseAND(F.lit(CELLS - 1)).alias("cell")
    counts = sets.select(F.explode("elements").alias("element")).groupBy(cell).agg(F.count("*").alias("n")).toArrow()
    load = np.zeros(CELLS, dtype=np.int32)
    load[counts["cell"].to_numpy()] = np.minimum(counts["n"].to_numpy(), (1 << 31) - 1)
    rare = map_batches(sets.select("node", "root", "elements"), lambda b: _rarest(b, load, similarity), "node long, root long, element int, place int, size int")

    # The largest class of an element isn't paired with itself, so it costs one row for each outsider.
    largest = rare.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("classes"))
    rare = with_value(rare, largest.where("classes > 1").drop("classes"), "element", "node").where("largest IS NOT NULL")
    # The smaller set of a pair has the element among even fewer of its rarest.
    share = similarity / (1 + similarity)
    x = rare.where(F.col("place") <= F.col("size") - F.ceil(2 * share * F.col("size") - 1e-6))
    outside = F.col("root") != F.col("largest")

    def joined(x: DataFrame, y: DataFrame) -> DataFrame:
        x, y = (d.select("element", F.struct("node", "root").alias(c), F.col("size").alias(f"{c}_size"), (F.col("size") - F.col("place")).alias(f"{c}_left")) for d, c in ((x, "x"), (y, "y")))
        enough = F.least("x_left", "y_left") >= share * (F.col("x_size") + F.col("y_size")) - 1e-6
        return x.join(y, "element").where((F.col("x.root") != F.col("y.root")) & (F.col("x_size") <= F.col("y_size")) & enough).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))

    pairs = joined(x.where(outside), rare).union(joined(x.where(~outside), rare.where(outside)))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.root").alias("of_a"), F.col("y.root").alias("of_b")).distinct()


def components(links: DataFrame, made: list[str] | None = None) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node it is linked to.

    Each round points every node to the smallest root around it, then shortens the paths.
    The folders of stored steps are added to ``made``.
    """
    ways = staged(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links", made)
    label = ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    while True:
        label = staged(label, "labels", made)
        around = ways.join(label.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        # What a node learns also goes to its present root, so that whole classes move at once.
        moved = label.join(around, "node").select("node", "root", F.least("root", "near").alias("next"))
        told = moved.groupBy(F.col("root").alias("node")).agg(F.min("next").alias("told"))
        better = moved.join(told, "node", "left").select("node", "root", F.least("next", F.coalesce("told", "next")).alias("next"))
        better = staged(better, "labels", made)
        if better.where(F.col("next") < F.col("root")).isEmpty():
            return label
        jump = better.select(F.col("node").alias("next"), F.col("next").alias("further"))
        label = better.join(jump, "next", "left").select("node", F.least("next", F.coalesce("further", "next")).alias("root"))


def _merged(root: DataFrame | None, joined: DataFrame, made: list[str]) -> DataFrame:
    """``root(node, root)`` after its classes were joined as ``joined(node, root)`` says."""
    if root is None:
        return joined
    moved = with_value(root, joined.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "node")
    single = joined.join(root.select("node"), "node", "left_anti")
    return staged(moved.select("node", F.coalesce("next", "root").alias("root")).union(single), "classes", made)


def _classes(
    docs: DataFrame, similarity: float, width: int, bands: int, rows: int, repeats: bool
) -> DataFrame:
    """One row for each row of ``docs(row, doc_id, text)``: see :func:`near_duplicate_classes`."""
    made: list[str] = []
    rows_in = docs.select(
        "row", "doc_id", F.unhex(F.md5(F.coalesce("text", F.concat(F.lit("\0null "), F.uuid())))).alias("copy"), "text"
    )
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, copy binary, bands array<long>"
    sketches = staged(map_batches(rows_in, lambda b: _sketches(b, width, bands, rows, repeats), schema), "sketches", made)

    copies = sketches.groupBy("copy").agg(F.min("row").alias("node"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = with_value(sketches.select("row", "doc_id", "copy"), copies, "copy", "row").withColumn("node", F.coalesce("node", "row"))
    members = staged(members, "members", made)
    nodes = members.where("row = node").select("node")

    shared = sketches.select(F.col("row").alias("node"), F.explode("bands").alias("band")).join(nodes, "node", "left_semi")
    groups = shared.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(with_value(shared, groups, "band", "node").where("n > 1"), "bands", made)
    shared = shared.join(shared.groupBy("node").agg(F.sum("n").alias("central")), "node")

    # Only texts that share a band are read again for their elements, each once.  They are found by
    # their checksums, as the numbers of rows may change when a table is read again.
    wanted = staged(sketches.select(F.col("row").alias("node"), "copy").join(shared.select("node"), "node", "left_semi"), "candidates", made)
    texts = rows_in.select("copy", "text")
    if wanted.limit(SENT_WHOLE + 1).count() <= SENT_WHOLE:
        texts = texts.join(F.broadcast(wanted), "copy").groupBy("node").agg(F.first("text").alias("text"))
    else:
        texts = texts.groupBy("copy").agg(F.first("text").alias("text")).join(wanted, "copy").select("node", "text")
    elements = staged(map_batches(texts, lambda b: _sets(b, width, repeats), "node long, elements array<int>"), "elements", made)

    def similar(pairs: DataFrame) -> DataFrame:
        """The classes that ``pairs`` link."""
        compared = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared", made)
        sets = rows_by_number(elements, compared, "node", "left_semi")
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
        common = F.size(F.array_intersect("x", "y"))
        return staged(both.where(common >= similarity * (F.size("x") + F.size("y") - common)).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")), "found", made)

    def by_class() -> DataFrame:
        """``shared`` with the class of every node so far."""
        if root is None:
            return shared.withColumn("root", F.col("node"))
        return shared.join(root, "node", "left").withColumn("root", F.coalesce("root", "node"))

    root, before = None, None
    for round_ in range(CENTRE_ROUNDS):
        here = by_class()
        # Later centres are drawn by class, so that a small class beside a large one gets its turn.
        drawn = F.struct(F.xxhash64("root", "band", F.lit(round_)), F.xxhash64("node", "band", F.lit(round_)))
        rank = drawn if round_ else F.struct("central", F.xxhash64("node"))
        groups = here.groupBy("band").agg(F.max_by(F.struct("node", "root"), rank).alias("centre"), F.min("root").alias("low"), F.max("root").alias("high"))
        # Only groups that still hold several classes, and of these only what isn't in the centre's.
        centre = groups.where("low < high").select("band", "centre")
        own = F.struct("node", "root")
        here = staged(with_value(here, centre, "band", "node").where("node != centre.node"), "groups", made)
        shared = here.select("band", "node", "central")  # the centre has now been compared with all others
        pairs = here.where("root != centre.root").select(F.least(own, "centre").alias("x"), F.greatest(own, "centre").alias("y"))
        pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.root").alias("of_a"), F.col("y.root").alias("of_b")).distinct()
        if before is not None:  # what was compared in an earlier round stays apart
            pairs = pairs.join(before, ["a", "b"], "left_anti")
        pairs = staged(pairs, "pairs", made)
        before = pairs.select("a", "b") if before is None else before.union(pairs.select("a", "b"))
        found = similar(pairs)
        if found.isEmpty():
            break
        root = _merged(root, components(found, made), made)

    here = by_class()
    several = here.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band", F.lit(True).alias("several"))
    rest = staged(with_value(here, several, "band", "node").where("several").select("node", "root").distinct(), "rest", made)
    if not rest.isEmpty():
        sets = staged(rows_by_number(elements, rest.select("node"), "node", "left_semi").join(rest, "node"), "rest-sets", made)
        pairs = staged(_rare_pairs(sets, similarity).join(before, ["a", "b"], "left_anti"), "pairs", made)
        found = similar(pairs)
        if not found.isEmpty():
            root = _merged(root, components(found, made), made)
    if root is not None:
        members = members.join(root, "node", "left").withColumn("root", F.coalesce("root", "node"))
    else:
        members = members.withColumn("root", F.col("node"))
    classes = members.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"), F.count("*").alias("class_size"))
    judged = with_value(members, classes, "root", "row").select("row", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("keep"))
    judged = staged(judged, "near-duplicates")
    remove_steps(docs.sparkSession, made)
    return judged


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = BANDS, rows: int = ROWS, repeats: bool = False) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)``: ``doc_id``, ``class_id`` (smallest id of the
    class) and ``class_size``; ``keep`` marks the one row of the class that stays, one with that id.

    With ``repeats``, an element weighs one more each time that the number of its occurrences in a text
    doubles, so a page of one line over and over isn't a copy of one that has it once.  ``docs`` is
    read twice and must hold the same texts both times.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return _classes(numbered, similarity, width, bands, rows, repeats).drop("row")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """One document of each class; columns as in ``docs``."""
    numbered = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    classes = _classes(numbered.select("row", "doc.doc_id", "doc.text"), similarity, width, BANDS, ROWS, False)
    return rows_by_number(numbered, classes.where("NOT keep").select("row"), "row", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it's the one that stays."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicate_classes(docs)
