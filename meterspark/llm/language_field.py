"""The language of texts and of each word in them, by a linear-chain conditional random field.

Every word scores for each language by its beginning and end (one to three bytes), its n-grams (two
and three bytes) and the lexicon, which holds the frequent words of the training texts.  Learned
weights for language changes tie neighbouring words together, so a word that several languages share
takes the language of those around it.  Forward-backward gives each word's probabilities; the language
of a text is the one that most of its words belong to.

The field is fitted on pieces of at most :data:`PIECES` labelled texts of each language, in sequences
that switch between languages.  The words of a batch of texts are scored together; long texts are cut
into stretches whose transfer matrices are joined afterwards, so the result is that of the whole text.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0, as is every text if there is
nothing to learn from.  Repeated rows get the same result.  Labels that are NULL are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterspark.llm.words import LOWER, Words, mix, slices, small_batches
from meterspark.sources.tables import read_table

UNKNOWN = "und"
#: Texts of each language to learn from, and the characters taken from each, at a place that a hash picks.
PIECES, PIECE_CHARS = 400, 1000
#: Training sequences, their words, and the least and most words between two switches.
SEQUENCES, LENGTH, SHORTEST, LONGEST = 2000, 32, 3, 24
LEXICON_FROM = 5
BUCKETS = 1 << 17
#: Words of a text that are handled as one stretch.
STRETCH = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """``data`` in lower case, also for the accented letters of Latin-1."""
    low = LOWER[data]
    accented = np.flatnonzero((low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E)) + 1
    low[accented] += 0x20
    return low


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    return (mix(code.astype(np.uint64), kind) >> np.uint64(64 - 17)).astype(np.int32)


class Features:
    """Numbers of the features of ``words``: for each n-gram its bucket and word, for each affix and
    the lexicon one for each word (-1: none)."""

    def __init__(self, words: Words, lexicon: np.ndarray):
        low = _grams(words.data) if len(words.data) > 1 else LOWER[words.data]
        size = words.end - words.start
        padded = np.concatenate((low, np.zeros(3, np.uint8))).astype(np.uint32)
        two = padded[:-1] | padded[1:] << 8
        codes = {1: padded, 2: two, 3: two[:-1] | padded[2:] << 16}
        self.n = len(size)
        self.singles = []
        for n in (1, 2, 3):
            fits = size >= n
            self.singles.append(np.where(fits, _bucket(codes[n][words.start], n), -1))
            self.singles.append(np.where(fits, _bucket(codes[n][np.maximum(words.end - n, 0)], 3 + n), -1))
        at = np.minimum(np.searchsorted(lexicon, words.code), max(len(lexicon) - 1, 0))
        known = lexicon[at] == words.code if len(lexicon) else np.zeros(self.n, bool)
        self.singles.append(np.where(known, BUCKETS + at, -1).astype(np.int32))
        self.runs = []
        for n in (2, 3):
            count = np.maximum(size - n + 1, 0)
            word = np.repeat(np.arange(self.n), count)
            inside = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
            self.runs.append((_bucket(codes[n][words.start[word] + inside], 6 + n), count))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the features' weights, for each word and language."""
        total = np.zeros((self.n, weights.shape[1]), np.float32)
        for single in self.singles:
            total += weights[single]  # the last row is zero
        for bucket, count in self.runs:
            some = count > 0
            if some.any():
                total[some] += np.add.reduceat(weights[bucket], (np.cumsum(count) - count)[some], axis=0)
        return total

    def spread(self, by_word: np.ndarray, rows: int) -> np.ndarray:
        """The gradient of the weights, given that of each word's scores."""
        word = [np.arange(self.n)] * len(self.singles) + [np.repeat(np.arange(self.n), count) for _, count in self.runs]
        bucket = np.concatenate([s % rows for s in self.singles] + [b for b, _ in self.runs])
        word = np.concatenate(word)
        return np.stack([np.bincount(bucket, by_word[word, k], rows) for k in range(by_word.shape[1])], axis=1)


def _norm(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, first: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each language: given its whole text, and given the words up to it.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """
    n, k = scores.shape
    if n == 0:
        return np.zeros((0, k)), np.zeros((0, k))
    sizes = np.diff(first)
    pieces = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), pieces)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = first[:-1][text] + rank * STRETCH
    length = np.minimum(STRETCH, first[1:][text] - start)
    step = np.exp(switch - switch.max())
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30

    def at(t: int) -> tuple[np.ndarray, np.ndarray]:
        some = np.flatnonzero(length > t)
        return some, local[start[some] + t]

    transfer = np.broadcast_to(np.eye(k), (len(text), k, k)).copy()
    for t in range(min(STRETCH, int(sizes.max()))):
        some, here = at(t)
        grown = transfer[some] @ step
        if t == 0:
            grown[rank[some] == 0] = np.eye(k)  # nothing comes before a text's first word
        grown *= here[:, None, :]
        transfer[some] = grown / grown.sum(axis=(1, 2), keepdims=True)
    # Messages that enter each stretch from the left and from the right.
    left, right = np.full((len(text), k), 1.0 / k), np.full((len(text), k), 1.0 / k)
    by_rank = np.argsort(rank, kind="stable")
    bounds = np.searchsorted(rank[by_rank], np.arange(int(pieces.max()) + 1))
    for r in range(1, int(pieces.max())):
        now = by_rank[bounds[r] : bounds[r + 1]]
        left[now] = _norm((left[now - 1][:, None, :] @ transfer[now - 1])[:, 0])
    for r in range(int(pieces.max()) - 1, 0, -1):
        now = by_rank[bounds[r] : bounds[r + 1]]
        right[now - 1] = _norm((transfer[now] @ right[now][:, :, None])[:, :, 0])
    so_far = np.empty((n, k))
    for t in range(min(STRETCH, int(sizes.max()))):
        some, here = at(t)
        ahead = left[some] @ step
        if t == 0:
            ahead[rank[some] == 0] = 1
        left[some] = _norm(ahead * here)
        so_far[start[some] + t] = left[some]
    result = np.empty((n, k))
    for t in range(min(STRETCH, int(sizes.max())) - 1, -1, -1):
        some, here = at(t)
        result[start[some] + t] = _norm(so_far[start[some] + t] * right[some])
        right[some] = _norm((right[some] * here) @ step.T)
    return result, so_far


@dataclass
class Field:
    """A fitted field: languages, weights of features, weights of changes from one language to another."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    switch: np.ndarray

    def read(self, words: Words) -> np.ndarray:
        """Each word's probability of each language."""
        return forward_backward(Features(words, self.lexicon).scores(self.weights), words.first, self.switch)[0]


def _words_of(texts: list[str]) -> Words:
    (_, _, words), *_ = slices(pa.array(texts, pa.string()), most=1 << 40)
    return words


def _switching(words: Words, label: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Training sequences as numbers of words: runs of random texts, so that languages change."""
    sizes = np.diff(words.first)
    texts = [np.flatnonzero((label == k) & (sizes > 0)) for k in range(label.max() + 1)]
    texts = [t for t in texts if len(t)]
    chosen = []
    while len(chosen) < SEQUENCES * LENGTH:
        text = rng.choice(texts[rng.integers(len(texts))])
        n = min(int(rng.integers(SHORTEST, LONGEST)), sizes[text])
        begin = words.first[text] + rng.integers(sizes[text] - n + 1)
        chosen.extend(range(begin, begin + n))
    return np.array(chosen[: SEQUENCES * LENGTH])


class _Picked:
    """Some of the words, in another order."""

    def __init__(self, words: Words, at: np.ndarray):
        self.data, self.start, self.end, self.code = words.data, words.start[at], words.end[at], words.code[at]


def fit_field(texts: list[str], labels: list[str], rounds: int = 30, rate: float = 0.3, seed: int = 7) -> Field | None:
    """The field that explains the languages of ``texts`` best; None without any words."""
    languages = sorted(set(labels))
    if not texts or not len((words := _words_of(texts)).code):
        return None
    label = np.searchsorted(languages, labels)
    codes, counts = np.unique(words.code, return_counts=True)
    lexicon = codes[counts >= LEXICON_FROM]
    at = _switching(words, label, np.random.default_rng(seed))
    truth = label[np.searchsorted(words.first, at, side="right") - 1]
    features, first = Features(_Picked(words, at), lexicon), np.arange(SEQUENCES + 1) * LENGTH
    k, rows = len(languages), BUCKETS + len(lexicon) + 1
    weights, switch = np.zeros((rows, k), np.float32), np.zeros((k, k))
    seen, seen_switch = np.full((rows, k), 1e-6), np.full((k, k), 1e-6)
    wanted = np.eye(k)[truth]
    inner = np.arange(len(at)) % LENGTH > 0
    wanted_switch = wanted[:-1][inner[1:]].T @ wanted[1:][inner[1:]]
    for _ in range(rounds):
        p, so_far = forward_backward(features.scores(weights), first, switch)
        gradient = features.spread(wanted - p, rows) / len(at) - 1e-6 * weights
        gradient[-1] = 0
        seen += gradient**2
        weights += (rate * gradient / np.sqrt(seen)).astype(np.float32)
        # How often each language should follow each other one.
        ahead = so_far[:-1][inner[1:]] @ np.exp(switch)
        expected = np.exp(switch) * (so_far[:-1][inner[1:]].T @ (p[1:][inner[1:]] / ahead))
        gradient = (wanted_switch - expected) / len(at)
        seen_switch += gradient**2
        switch += rate * gradient / np.sqrt(seen_switch)
    return Field(languages, lexicon, weights, switch)


def fitted_field(docs: DataFrame, lang: str = "lang", pieces: int = PIECES) -> Field | None:
    """The field learnt from ``docs`` with text and language: at most ``pieces`` texts of each language."""
    readable = docs.where(F.col(lang).isNotNull() & F.col("text").rlike(r"\p{L}")).select(F.col(lang).alias("lang"), "text")
    counts = {r["lang"]: r["count"] for r in readable.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return None
    # Tasks pass on about twice as many texts as are wanted, so that no task gets all texts of a language.
    share = F.create_map(*[F.lit(x) for lang_n in counts.items() for x in (lang_n[0], min(1.0, (2 * pieces + 50) / lang_n[1]))])
    thinned = readable.withColumn("draw", F.xxhash64("text", F.lit(1))).where(F.pmod("draw", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1) + 1
    lines = thinned.select("lang", "draw", F.substring("text", place.cast("int"), F.lit(PIECE_CHARS)).alias("piece"))
    drawn = lines.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece"))).where(F.col("n") <= pieces)
    rows = drawn.select("lang", "draw", "piece").collect()  # bounded by languages * pieces * PIECE_CHARS
    rows.sort()
    return fit_field([r["piece"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, field: Field | None, to: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the language of most words of ``text`` and the share of words that belong to it."""
    label, score = to
    if field is None:
        return docs.withColumns({label: F.lit(UNKNOWN), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(field)  # BUCKETS weights a language
    small_batches(docs.sparkSession)

    def judge(texts: pa.Array) -> pa.Array:
        found: list[dict] = []
        for _, _, words in slices(texts):
            p = np.concatenate((shared.value.read(words), np.zeros((1, len(shared.value.languages)))))
            sizes = np.diff(words.first)
            sums = np.add.reduceat(p, words.first[:-1], axis=0) / np.maximum(sizes, 1)[:, None]
            best = sums.argmax(axis=1)
            found += [{"lang": shared.value.languages[b], "share": min(float(s), 1.0)} for b, s in zip(best, sums[np.arange(len(best)), best])]
        return pa.array(found, pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    judged = docs.withColumn("_judged", F.arrow_udf(judge, "lang string, share double")(F.col("text")))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return judged.withColumns(
        {label: F.when(readable, F.col("_judged.lang")).otherwise(UNKNOWN), score: F.when(readable, F.col("_judged.share")).otherwise(0.0)}
    ).drop("_judged")


def language_runs(docs: DataFrame, field: Field, to: str = "runs") -> DataFrame:
    """``docs`` with the stretches of ``text`` that are in one language: their languages and numbers of words."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    small_batches(docs.sparkSession)

    def split(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = []
        for _, _, words in slices(texts):
            label = shared.value.read(words).argmax(axis=1)
            for begin, end in zip(words.first[:-1], words.first[1:]):
                cuts = [begin, *(np.flatnonzero(np.diff(label[begin:end])) + begin + 1), end] if end > begin else []
                found.append([{"lang": shared.value.languages[label[a]], "words": int(b - a)} for a, b in zip(cuts, cuts[1:])])
        return pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))

    return docs.withColumn(to, F.arrow_udf(split, "array<struct<lang: string, words: int>>")(F.col("text")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = fitted_field(docs.where(~held_out))
    predicted = predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), field)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")
