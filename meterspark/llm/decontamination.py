"""Find and remove benchmark passages in training texts.

Words are those of :mod:`meterspark.llm.words`.  Every ``width`` consecutive words of a
benchmark item form a window; an item with fewer words is one window of its own.  A hash set
of all windows goes to every task, which looks up the windows of its texts and compares the
words themselves before it counts a hit.  Texts are read once and never shuffled.

The hash set is sent whole only while the benchmark has at most ``block_bytes`` of text.  A
larger one is dealt into blocks by hash; the texts then pass one block after the other, with
the hits so far written to the shared work folder in between.

Edge cases: a NULL or wordless text has no words and no hits.  A NULL or wordless item has no
windows.  Items that share an id count once.  An item whose id is NULL still marks words, but
isn't listed.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.joins import keeping_extras
from meterspark.llm.words import LOWER, Words, map_batches, once_per_worker, slices
from meterspark.session import work_dir
from meterspark.sources.tables import read_table

FOUND = "n_words long, hit_words array<int>, items array<string>"
_BITS = 20


class WindowSet:
    """The windows of a block of benchmark items: sorted hashes by width, and the words themselves.

    This takes about five times the memory of the items' text.
    """

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.ids = [id_ for id_, _ in items]
        data, start, end, first, n_bytes, n_words = [], [], [], [], 0, 0
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for _, _, words in slices(pa.array([text for _, text in items], pa.string())):
            codes, at = words.windows(width)
            found[width].append((codes, at + n_words))
            count = np.diff(words.first)
            for i in np.flatnonzero((count > 0) & (count < width)).tolist():
                codes, _ = _part(words, words.first[i], words.first[i + 1]).windows(int(count[i]))
                found[int(count[i])].append((codes, words.first[i : i + 1] + n_words))
            data.append(words.data)
            start.append((words.start + n_bytes).astype(np.uint32))
            end.append((words.end + n_bytes).astype(np.uint32))
            first.append(words.first[:-1] + n_words)
            n_bytes, n_words = n_bytes + len(words.data), n_words + len(words.start)
        self.data, self.start, self.end, self.first = (np.concatenate(x) if x else np.zeros(0, np.uint8) for x in (data, start, end, first))
        self.windows = {}
        for size, parts in found.items():
            codes, at = np.concatenate([c for c, _ in parts]), np.concatenate([a for _, a in parts]).astype(np.uint32)
            if len(codes):
                order = np.argsort(codes)
                near = np.zeros(1 << _BITS, dtype=bool)
                near[codes & np.uint64((1 << _BITS) - 1)] = True
                self.windows[size] = codes[order], at[order], near

    def owners(self, size: int, code: np.uint64, said: bytes) -> set:
        """The ids of the items with the window ``said``."""
        codes, at, _ = self.windows[size]
        same = at[np.searchsorted(codes, code) : np.searchsorted(codes, code, side="right")].tolist()
        return {self.ids[np.searchsorted(self.first, k, side="right") - 1] for k in same if _spelled(self, k, size) == said}

    def find(self, words) -> tuple[np.ndarray, dict[int, set]]:
        """Which words lie in a window of the set, and the items found, by text."""
        cover = np.zeros(len(words.code) + 1, dtype=np.int64)
        found: dict[int, set] = defaultdict(set)
        for size, (codes, _, near) in self.windows.items():
            own, starts = words.windows(size)
            maybe = np.flatnonzero(near[own & np.uint64((1 << _BITS) - 1)])
            place = np.searchsorted(codes, own[maybe])
            maybe = maybe[codes[np.minimum(place, len(codes) - 1)] == own[maybe]]
            starts = starts[maybe]
            texts = np.searchsorted(words.first, starts, side="right") - 1
            known: dict[bytes, set] = {}
            for code, start, text in zip(own[maybe], starts.tolist(), texts.tolist()):
                said = _spelled(words, start, size)
                if said not in known:
                    known[said] = self.owners(size, code, said)
                if known[said]:
                    found[text] |= known[said]
                    cover[start] += 1
                    cover[start + size] -= 1
        return np.cumsum(cover[:-1]) > 0, found


def _part(words, first: int, last: int):
    data = words.data[words.start[first] : words.end[last - 1]]
    return Words(data, np.array([0, len(data)]))


def _spelled(words, start: int, size: int) -> bytes:
    return b" ".join(LOWER[words.data[words.start[i] : words.end[i]]].tobytes() for i in range(start, start + size))


def _scan(docs: DataFrame, text_col: str, block: list[tuple[str | None, str]], width: int) -> DataFrame:
    """Add (or add to) the columns of :data:`FOUND` for one block of items."""
    shared = docs.sparkSession.sparkContext.broadcast((block, width))
    key, earlier = uuid.uuid4().hex, "items" in docs.columns

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = once_per_worker(key, lambda: WindowSet(*shared.value))
        n_words, hits, items = [], [], []
        for _, _, words in slices(batch.column(batch.schema.get_field_index(text_col))):
            hit, found = windows.find(words)
            n_words += np.diff(words.first).tolist()
            for i in range(len(words.first) - 1):
                hits.append(np.flatnonzero(hit[words.first[i] : words.first[i + 1]]) if i in found else ())
                items.append({str(x) for x in found.get(i, ()) if x is not None})
        if earlier:
            hits = [np.union1d(h, was).astype(np.int32) for h, was in zip(hits, batch.column("hit_words").to_pylist())]
            items = [x.union(was) for x, was in zip(items, batch.column("items").to_pylist())]
        kept = [(f.name, c) for f, c in zip(batch.schema, batch.columns) if f.name not in ("n_words", "hit_words", "items")]
        made = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays([c for _, c in kept] + made, [n for n, _ in kept] + ["n_words", "hit_words", "items"])

    own = docs.drop("n_words", "hit_words", "items")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own.schema)
    return map_batches(docs, look, fields + FOUND)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text", id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 16 << 20
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (numbers of the words inside a benchmark window,
    from 0) and ``items`` (ids of the items found, as text).

    Columns of ``docs`` with these three names give way.
    """
    docs = docs.drop("n_words", "hit_words", "items")
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    found = docs
    for k in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        found = _scan(found, text_col, [(r["id"], r["text"]) for r in part.collect()], width)
        if k + 1 < blocks:
            path = work_dir(docs.sparkSession, "overlaps")
            found.write.mode("overwrite").parquet(path)
            found = docs.sparkSession.read.parquet(path)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents without any word inside a benchmark window; columns as in ``docs``."""
    return keeping_extras(docs, ["text"], lambda own: find_overlaps(own, benchmark, width).where(F.size("hit_words") == 0).drop("n_words", "hit_words", "items"))


def cut_spans(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """All documents, with the benchmark passages cut out of ``text``.

    Each run of hit words goes, with what stands between them; the rest stays as it is.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        hits = hits.to_pylist()
        for at, stop, words in slices(texts):
            for i in range(at, stop):
                if hits[i]:
                    w = np.asarray(hits[i]) + words.first[i - at]
                    runs = np.split(w, np.flatnonzero(np.diff(w) > 1) + 1)
                    text, edge, parts = words.data, words.offsets[i - at], []
                    for run in runs:
                        parts.append(text[edge : words.start[run[0]]].tobytes())
                        edge = words.end[run[-1]]
                    out[i] = b"".join([*parts, text[edge : words.offsets[i - at + 1]].tobytes()]).decode()
        return pa.array(out, pa.string())

    def clean(own: DataFrame) -> DataFrame:
        return find_overlaps(own, benchmark, width).withColumn("text", cut("text", "hit_words")).select(*own.columns)

    return keeping_extras(docs, ["text"], clean)


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    found = find_overlaps(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
