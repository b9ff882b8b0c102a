"""Grade texts with an ordinal (cumulative-link) regression on hashed text features.

The model has one weight per hashed feature and ordered thresholds between the grades:
``P(grade >= g) = sigmoid(score - threshold[g])``.  All grades share the weights, so a text
gets one score, from which its expected grade and the probability of any tail of grades follow.

Features are the distinct words of a text and, in steps, its shares of capitals, digits, symbols,
other punctuation and words that repeat the one before.  Words in fewer than ``min_share`` of the training texts get no weight.

Fitting uses at most ``max_rows`` labelled texts (those whose ids hash lowest, so the choice
depends neither on order nor on partitions) and runs on the driver; scoring runs over all
documents in parallel, with the weights sent to every task (1 MB).

Edge cases: a NULL or empty text has no words and gets the lowest grade.  Labelled rows without
a grade or a document aren't used; repeated labels of a document count once.  Without any
labelled row, or with a single grade, fitting raises a ValueError; the document jobs then take every
text with a word as good.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.words import Words, map_batches, once_per_worker, slices, small_batches
from meterspark.sources.tables import read_table

HASHED = 1 << 18
STEPS = 12
#: Kinds of bytes whose share of a text is a feature.
_KINDS = [np.zeros(256, dtype=bool) for _ in range(4)]
_KINDS[0][ord("A") : ord("Z") + 1] = True
_KINDS[1][ord("0") : ord("9") + 1] = True
_KINDS[2][list(b"#*$%&|<>@^~_{}[]\\/=+")] = True
_KINDS[3][list(b"!?.,;:'\"()-")] = True
N_FEATURES = HASHED + STEPS * (len(_KINDS) + 1)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text in one array, and where each text's begin."""
    n = len(words.first) - 1
    text = np.repeat(np.arange(n), np.diff(words.first))
    ids = text * N_FEATURES + (words.code & np.uint64(HASHED - 1)).astype(np.int64)
    sizes = np.diff(words.offsets)
    for k, kind in enumerate(_KINDS):
        total = np.append(0, np.cumsum(kind[words.data]))
        share = (total[words.offsets[1:]] - total[words.offsets[:-1]]) / np.maximum(sizes, 1)
        ids = np.append(ids, np.arange(n) * N_FEATURES + HASHED + STEPS * k + _step(share))
    again = np.append(0, np.cumsum(np.append(False, words.code[1:] == words.code[:-1])[: len(words.code)]))
    share = (again[words.first[1:]] - again[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)
    ids = np.append(ids, np.arange(n) * N_FEATURES + HASHED + STEPS * len(_KINDS) + _step(share))
    ids = np.unique(ids)
    return ids % N_FEATURES, np.searchsorted(ids, np.arange(n + 1) * N_FEATURES)


def _step(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.sqrt(share) * STEPS, STEPS - 1).astype(np.int64)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """``P(grade >= g)`` for every grade but the lowest, by text."""
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class TooFewGrades(ValueError):
    """Nothing tells good texts from others."""


def fit_ordinal(ids: np.ndarray, first: np.ndarray, grades: np.ndarray, min_share: float = 0.002, penalty: float = 5e-5, damping: float = 5e-4, steps: int = 200) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model, with a squared penalty on the weights."""
    n, top = len(grades), int(grades.max(initial=0))
    if n == 0 or grades.min() == top:
        raise TooFewGrades("fitting needs labelled texts of at least two grades")
    common = np.bincount(ids, minlength=N_FEATURES) >= max(3, min_share * n)
    text = np.repeat(np.arange(n), np.diff(first))[common[ids]]
    names, ids = np.unique(ids[common[ids]], return_inverse=True)
    weights = np.zeros(len(names))
    share = np.array([np.clip((grades >= g).mean(), 1e-3, 1 - 1e-3) for g in range(1, top + 1)])
    start = -np.log(share / (1 - share))
    # The gaps between thresholds are exponentials, which keeps the thresholds in order.
    free = np.append(start[0], np.log(np.maximum(np.diff(start), 0.1)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, free)]
    for step in range(1, steps + 1):
        gaps = np.exp(free[1:])
        cuts = np.append(free[0], free[0] + np.cumsum(gaps))
        score = np.bincount(text, weights[ids], n)
        above = np.column_stack([np.ones(n), _sigmoid(score[:, None] - cuts), np.zeros(n)])
        slope = above * (1 - above)
        here = np.arange(n)
        chance = np.maximum(above[here, grades] - above[here, grades + 1], 1e-12)
        low, high = slope[here, grades] / chance / n, slope[here, grades + 1] / chance / n
        by_score = high - low  # of the negative log-likelihood
        by_cut = np.array([low[grades == g].sum() - high[grades == g - 1].sum() for g in range(1, top + 1)])
        slopes = (np.bincount(ids, by_score[text], len(names)) + penalty * weights, np.append(by_cut.sum(), gaps * np.cumsum(by_cut[::-1])[::-1][1:]))
        for p, g, (m, v) in zip((weights, free), slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            # The constant slows rare words down, or they would learn single texts by heart.
            p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + damping)
    out = np.zeros(N_FEATURES, dtype=np.float32)
    out[names] = weights
    return OrdinalModel(out, np.append(free[0], free[0] + np.cumsum(np.exp(free[1:]))))


def fit_on_labels(docs: DataFrame, labels: DataFrame, grade: Column, max_rows: int = 20_000) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled documents; ``grade`` is 0, 1, ... over ``labels``."""
    chosen = labels.select("doc_id", grade.cast("int").alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    chosen = chosen.groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for at, stop, words in slices(batch.column(1)):
            ids, first = features(words)
            out += [ids[first[i] : first[i + 1]].astype(np.int32).tobytes() for i in range(stop - at)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["grade", "ids"])

    rows = sorted((bytes(r["ids"]), r["grade"]) for r in map_batches(texts, sketch, "grade int, ids binary").collect())
    ids = [np.frombuffer(r[0], dtype=np.int32) for r in rows]
    return fit_ordinal(np.concatenate(ids or [np.zeros(0, np.int32)]), np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64)), np.array([g for _, g in rows], dtype=np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text", to: str = "grading") -> DataFrame:
    """``docs`` with a struct ``to``: ``expected`` grade and ``tails``, where ``tails[g - 1]`` is
    the probability of grade ``g`` or better."""
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    small_batches(docs.sparkSession)

    @F.arrow_udf("struct<expected: double, tails: array<double>>")
    def grade(texts: pa.Array) -> pa.Array:
        model = once_per_worker(key, lambda: shared.value)
        tails = [np.zeros((0, len(model.thresholds)))]
        for at, stop, words in slices(texts):
            ids, first = features(words)
            score = np.bincount(np.repeat(np.arange(stop - at), np.diff(first)), model.weights[ids], stop - at)
            tails.append(model.tails(score) * (np.diff(words.first) > 0)[:, None])
        tails = np.concatenate(tails)
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))], ["expected", "tails"])

    return docs.withColumn(to, grade(F.col(text_col)))


def document_grade() -> Column:
    """Grade of a labelled document: 0 toxic, 1 of poor quality, 2 good."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)


def fit_document_grades(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """The model of :func:`document_grade`.  If labels don't tell grades apart, every text with a word is good."""
    try:
        return fit_on_labels(docs, labels, document_grade())
    except TooFewGrades:
        return OrdinalModel(np.zeros(N_FEATURES, dtype=np.float32), np.full(2, -40.0))


def keep_good(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """The documents that are good with a probability of ``least`` or more; columns as in ``docs``.

    The texts that ``labels`` speak of are taken from ``labelled``, or else from ``docs``.
    """
    model = fit_document_grades(docs if labelled is None else labelled, labels)
    name = f"_grading_{uuid.uuid4().hex[:8]}"
    return grade_documents(docs, model, to=name).where(F.element_at(f"{name}.tails", -1) >= least).select(*docs.columns)


def document_grades(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Expected grade of every document, and whether it's good with a probability of ``least``."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = fit_document_grades(docs, read_table(spark, data_dir, "labels"))
    good = F.element_at("grading.tails", -1)
    return grade_documents(docs, model).select("doc_id", F.col("grading.expected").alias("expected_grade"), good.alias("p_good"), (good >= least).alias("kept"))
