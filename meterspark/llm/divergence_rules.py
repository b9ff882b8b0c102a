"""Quality rules: how far a text's character and word histograms lie from its language's.

Every text is counted once, with SQL functions only: its characters by class and its most common
words by word.  The reference of a language is the mean share of each count over all texts in that
language that pass the base rules and are long enough to judge.  A text fails when even the
nearest language is further away than the limits, measured as Jensen-Shannon distance (0: same
shares, 1: nothing in common).  Texts below a minimum length aren't judged by distance, because
few characters scatter widely.

The counts are written to the shared work folder, so the texts are read once and never shuffled;
the references are a few numbers per language.

Edge cases: a NULL or empty text has no words and fails the base rules.  A missing or unknown
language has no reference of its own, but its texts are compared with all the others.  If no text
can serve as a reference, distances are NULL and only the base rules decide.  Rows are independent,
so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.session import work_dir
from meterspark.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The most frequent words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se"],
}
#: Character classes counted by what their removal takes away; letters and the rest are what remains.
CLASSES = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "symbol": SYMBOLS + "@^~_{}[]\\/=+", "mark": "!?.,;:'\"()-"}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    """Length of the text when ``characters`` are taken out."""
    return F.length(F.translate(text, characters, ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_window_words(df: DataFrame, words: str, width: int, to: str) -> DataFrame:
    """Add ``to``: how many of the ``words`` lie in a run of ``width`` words that occurs twice or more."""
    n = F.size(words)
    starts = F.when(n >= width, F.sequence(F.lit(1), n - width + 1)).otherwise(F.array().cast("array<int>"))
    hashed = df.withColumn("_h", F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(width)))))
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    # Equal windows become neighbours; most texts have none and skip the sort.
    pairs = F.when(repeats, F.array_sort(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = hashed.withColumn("_s", pairs)
    same = F.zip_with(F.slice("_s", 1, F.size("_s") - 1), F.slice("_s", 2, F.size("_s")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    found = found.withColumn("_at", F.when(F.col("_s").isNotNull(), F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))))
    steps = F.zip_with("_at", F.slice("_at", 2, F.size("_at")), lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width)))
    return found.withColumn(to, F.coalesce(_sum(steps), F.lit(0))).drop("_h", "_s", "_at")


def text_counts(docs: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, the counts of :data:`COUNTS` and two histograms."""
    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    text = F.coalesce(text_col, F.lit(""))
    df = docs.select(*keep, text.alias("_text"), F.btrim(text, F.lit(SPACES)).alias("_trimmed"))
    df = df.withColumn("_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("_trimmed", f"[{SPACES}]+")))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    df = repeated_window_words(df, "_words", 8, "n_repeat_words")
    df = df.withColumn("_common", F.filter(F.transform("_words", F.lower), lambda w: w.isin(listed)))
    df = df.withColumn("word_chars", _without(F.col("_text"), SPACES))
    classes = [F.col("word_chars") - _without(F.col("_text"), SPACES + c) for c in CLASSES.values()]
    df = df.withColumn("_classes", F.array(*classes))
    return df.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        (F.length("_text") - _without(F.col("_text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.concat("_classes", F.array(F.col("word_chars") - _sum(F.col("_classes")))).cast("array<double>").alias("characters"),
        # The last bin holds all words that aren't common.
        F.concat(
            F.transform(F.array(*map(F.lit, listed)), lambda c: F.size(F.filter("_common", lambda w: w == c))), F.array(F.size("_words") - F.size("_common"))
        ).cast("array<double>").alias("common"),
    )


def _shares(counts: str) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda t, x: t + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) between two arrays of shares."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    pairs = F.zip_with(shares, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.aggregate(pairs, F.lit(0.0), lambda t, x: t + x) / 2, F.lit(0.0)))


def judge_texts(
    docs: DataFrame, keep: Sequence[str], max_characters: float = 0.33, max_both: float = 0.21, scatter: float = 0.6, min_chars: int = 100, min_words: int = 60
) -> DataFrame:
    """The columns ``keep`` of ``docs(text, lang)``, the counts, both distances, ``base_failed`` and ``kept``.

    ``max_characters`` is the largest distance allowed for the character classes (of texts with
    ``min_chars`` or more).  In texts of ``min_words`` or more, that distance plus half the one of
    the common words may reach ``max_both + scatter / sqrt(n_words)``: short texts scatter more.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "text-counts")
    text_counts(docs.withColumn("_lang", F.col("lang")), [*keep, "_lang"]).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = counts.withColumn("base_failed", base_failed)
    bins = {"characters": len(CLASSES) + 1, "common": len({w for words in COMMON_WORDS.values() for w in words}) + 1}
    usable = counts.where(~F.col("base_failed") & (F.col("word_chars") >= min_chars) & (F.col("n_words") >= min_words) & F.col("_lang").isin(*COMMON_WORDS))
    means = [F.array(*[F.avg(F.get(_shares(c), F.lit(i))) for i in range(n)]).alias(c) for c, n in bins.items()]
    references = usable.groupBy("_lang").agg(*means).orderBy("_lang").collect()

    def nearest(column: str) -> Column:
        to_each = [distance(_shares(column), r[column]) for r in references]
        return F.array_min(F.array(*to_each)) if to_each else F.lit(None).cast("double")

    judged = counts.withColumn("character_distance", nearest("characters")).withColumn("common_word_distance", nearest("common"))
    both = F.col("character_distance") + F.col("common_word_distance") / 2
    far = ((F.col("word_chars") >= min_chars) & (F.col("character_distance") > max_characters)) | (
        (F.col("n_words") >= min_words) & (both > max_both + scatter / F.sqrt("n_words"))
    )
    return judged.select(*keep, *COUNTS, "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "character_distance", "common_word_distance")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    return judge_texts(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]), ["doc_id"])
