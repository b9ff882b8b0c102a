"""Words of many texts at once, hashed with numpy straight from Arrow's text buffers.

A word is a run of ASCII letters and digits and of non-ASCII characters; A-Z count as
a-z.  All bytes of a non-ASCII character are above 0x7F in UTF-8, so the words can be
found byte by byte without decoding.  Work runs in pieces of :data:`PIECE` bytes, cut
between words, so a very long text needs no more working memory per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PIECE = 1 << 18
#: Rows handed to a Python worker at a time; texts are long, so far fewer than Spark's default.
ROWS_PER_BATCH = 500

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[0x80:] = IS_WORD[ord("a") : ord("z") + 1] = IS_WORD[ord("A") : ord("Z") + 1] = IS_WORD[ord("0") : ord("9") + 1] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; another ``salt`` gives another hash."""
    x = x + np.uint64((salt * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, PIECE + 4096)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = _powers[base] = np.cumprod(have, dtype=np.uint64)
    return have[:n]


class Words:
    """The words of a run of texts: byte ``start`` and ``end`` in ``data``, ``code`` (64-bit
    hash), and ``first``, where text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        starts, ends, codes = [], [], []
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        at = 0
        while at < len(data):
            stop = min(at + PIECE, len(data))
            while stop < len(data) and IS_WORD[data[stop]] and not cut[stop]:
                more = np.flatnonzero(~IS_WORD[data[stop : stop + PIECE]] | cut[stop : min(stop + PIECE, len(data))])
                stop = stop + int(more[0]) if len(more) else min(stop + PIECE, len(data))
            piece = data[at:stop]
            word = IS_WORD[piece]
            edge = cut[at : stop + 1]
            before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
            after = np.concatenate((word[1:], [False])) & ~edge[1:]
            s, e = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
            total = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE[piece] * _power(_BASE, len(piece)), out=total[1:])
            codes.append(mix((total[e] - total[s]) * _power(pow(_BASE, -1, 1 << 64), len(piece))[s]))
            starts.append(s + at)
            ends.append(e + at)
            at = stop
        none = np.zeros(0, dtype=np.int64)
        self.start, self.end = np.concatenate(starts or [none]), np.concatenate(ends or [none])
        self.code = np.concatenate(codes or [none.astype(np.uint64)])
        self.first = np.searchsorted(self.start, offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every ``width`` consecutive words of one text, and where it starts."""
        n = len(self.code) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        code = self.code[:n].copy()
        for j in range(1, width):
            code *= np.uint64(0x2545F4914F6CDD1D)
            code += self.code[j : j + n]
        inside = np.ones(n, dtype=bool)
        for j in range(1, width):  # those that would run into the next text
            late = self.first[1:-1] - j
            inside[late[(late >= 0) & (late < n)]] = False
        # A text shorter than the window leaves starts of earlier texts in between.
        at = np.flatnonzero(inside)
        text = np.searchsorted(self.first, at, side="right") - 1
        at = at[at + width <= self.first[text + 1]]
        return mix(code[at], width), at


def slices(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int, Words]]:
    """``(first row, row after the last, words)`` for runs of texts of about ``most`` bytes."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        stop = min(stop, len(texts))
        yield at, stop, Words(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def small_batches(spark: SparkSession) -> None:
    """Hand few long texts at a time to the Python workers, to bound their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def map_batches(df: DataFrame, f: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``f`` to every Arrow batch of ``df``, in parallel and without a shuffle."""
    small_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield f(batch)

    return df.mapInArrow(run, schema)


_kept: dict[str, object] = {}


def once_per_worker(key: str, build: Callable[[], object]) -> object:
    """``build()``, made once in each Python worker and kept until another key comes."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]
