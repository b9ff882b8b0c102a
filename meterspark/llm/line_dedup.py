"""Drop lines that nearly repeat an earlier line of the corpus, by a join of deletion neighbourhoods.

Lines are compared without regard to case and spacing.  Two lines are near copies if one edit turns one
into the other: a character added, dropped or replaced.  All variants of a line with one character left
out are hashed, together with the place of the gap.  Lines with the same variant and gap differ in just
that character; a line that equals a variant of another lacks just that character.  So each line needs
comparing with the earliest of its keys only: groups are aggregated, never paired.  The edit distance
of what this finds is verified on the texts.

Few lines need to emit variants.  One edit leaves the first or the last half of a line as it was, and all
but one eighth of it.  So a line without a half that another line has drops out, then one without seven
eighths in common with another, and the rest emit only the variants of the eighths that may differ.  A
hash of a variant is the exclusive or of its characters' hashes at their places, which running totals
give for all variants at once.

A line goes if an earlier one is a copy or near copy, whether or not that one stays.  The order is that
of the document's id, then of the lines in it.  Lines without a word always stay.

Edge cases: a NULL text stays NULL; an empty one stays empty.  NULL ids come last.  Repeated rows are
copies of each other, of which the later loses its lines.  Other columns are kept as they are.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.joins import remove_steps, rows_by_number, staged, with_value
from meterspark.sources.tables import read_table

SPACES = " \t\x0b\f\r"
_BLOCK = 64
SEGMENTS = 8


def running_xor(df: DataFrame, values: str, to: str) -> DataFrame:
    """Add ``to``: the exclusive or of the first 0, 1, ..., n of ``values``.

    Arrays grow one block at a time, so a long line doesn't copy its whole array for each word.
    """

    def grow(total: Column, x: Column) -> Column:
        return F.concat(total, F.array(F.element_at(total, -1).bitwiseXOR(x)))

    zero = F.array(F.lit(0).cast("long"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    df = df.withColumn("_blocks", F.transform(starts, lambda s: F.aggregate(F.slice(values, s, F.lit(_BLOCK)), zero, grow)))
    df = df.withColumn("_bases", F.aggregate("_blocks", zero, lambda total, b: grow(total, F.element_at(b, -1))))
    inner = F.zip_with("_blocks", F.slice("_bases", 1, F.size("_blocks")), lambda b, base: F.transform(F.slice(b, 2, F.lit(_BLOCK)), lambda x: x.bitwiseXOR(base)))
    return df.withColumn(to, F.concat(zero, F.flatten(inner))).drop("_blocks", "_bases")


def split_lines(rows: DataFrame) -> DataFrame:
    """The lines of ``rows(row, id, text)``: number in the text, ``words`` as compared, and ``line``, their
    hash; both are NULL for lines without a word, and so is all but the row for a NULL text."""
    lines = rows.select("row", "id", F.posexplode_outer(F.split(F.lower("text"), "\n")).alias("number", "raw"))
    spaced = F.translate("raw", SPACES, " " * len(SPACES))
    words = F.nullif(F.btrim(F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " +", " ")).otherwise(spaced)), F.lit(""))
    return lines.select("row", "id", "number", words.alias("words")).withColumn("line", F.when(F.col("words").isNotNull(), F.xxhash64("words")))


def _halves() -> Column:
    """Hashes of both ends of a line, odd for the first half and even for the last.

    Near copies differ by one character in length at most, so a line is halved as it is and one shorter.
    """
    n = F.length("words")

    def half(shorter: int, first: bool) -> Column:
        size = F.floor(F.greatest(n - shorter, F.lit(0)) / 2).cast("int")
        code = F.xxhash64(F.left("words", size) if first else F.right("words", size))
        return code.bitwiseOR(F.lit(1)) if first else code.bitwiseAND(F.lit(-2))

    return F.array_distinct(F.array(*[half(shorter, first) for shorter in (0, 1) for first in (True, False)]))


def _segments() -> Column:
    """For each eighth of a line, a hash of the rest and the range of gaps in it; again for one character less."""
    found = []
    for shorter in (0, 1):
        size = F.greatest(F.length("words") - shorter, F.lit(0))
        for i in range(SEGMENTS):
            start, end = (F.floor(size * k / SEGMENTS).cast("int") for k in (i, i + 1))
            rest = F.xxhash64(size, F.lit(i), F.left("words", start), F.right("words", size - end))
            found.append(F.struct(rest.alias("rest"), start.alias("start"), end.alias("end")))
    return F.array(*found)


def _variants(able: DataFrame) -> DataFrame:
    """``able(line, first, words, start, end)`` as ``(line, first, gap, variant)``: each line itself, with gap
    -1, and without one character, for the gaps from ``start`` to ``end``."""
    chars = F.split("words", "")
    # The hash of each character at its place, and at one place further to the left.
    here, left = F.transform(chars, lambda c, i: F.xxhash64(c, i)), F.transform(chars, lambda c, i: F.xxhash64(c, i - 1))
    hashed = able.select("line", "first", "start", "end", here.alias("here"), left.alias("left"))
    hashed = running_xor(running_xor(hashed, "here", "before"), "left", "after")
    from_, to = (F.least(c, F.size("here") - 1) for c in ("start", "end"))

    def variant(i: Column) -> Column:
        behind = F.element_at("after", -1).bitwiseXOR(F.get("after", i + 1))
        return F.struct(i.alias("gap"), F.get("before", i).bitwiseXOR(behind).alias("variant"))

    itself = F.struct(F.lit(-1).alias("gap"), F.element_at("before", -1).alias("variant"))
    return hashed.select("line", "first", F.inline(F.concat(F.array(itself), F.transform(F.sequence(from_, to), variant))))


def _shared(keys: DataFrame, key: str, made: list[str]) -> DataFrame:
    """The rows of ``keys`` whose ``key`` several lines have."""
    shared = keys.groupBy(key).agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select(key)
    return rows_by_number(keys, staged(shared, f"line-{key}", made), key, "left_semi")


def first_near_copies(lines: DataFrame, firsts: DataFrame, made: list[str]) -> DataFrame:
    """``(line, near)`` for lines that have an earlier near copy: the place of the earliest.

    ``lines`` has the hash, the words and the halves of each line; ``firsts`` the first place of each.
    """
    lines = lines.where("line IS NOT NULL")
    halved = staged(_shared(lines.select("line", F.explode("halves").alias("half")), "half", made).select("line").distinct(), "line-able", made)
    texts = staged(rows_by_number(lines.select("line", "words"), halved, "line", "left_semi").dropDuplicates(["line"]), "line-texts", made)
    near_by = _shared(staged(texts.select("line", F.inline(_segments())), "line-segments", made), "rest", made)
    ranges = near_by.groupBy("line").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    able = staged(texts.join(ranges, "line").join(firsts.select("line", "first"), "line"), "able-lines", made)
    variants = staged(_variants(able), "line-variants", made)

    # By variant: the first line with each gap, the first with any, and the line without one.
    earliest = F.struct("first", "line")
    gaps = variants.groupBy("variant", "gap").agg(F.min(earliest).alias("first"), F.min("line").alias("low"), F.max("line").alias("high"))
    groups = gaps.groupBy("variant").agg(
        F.min("first").alias("any"), F.min("low").alias("low"), F.max("high").alias("high"), F.min(F.when(F.col("gap") == -1, F.col("first"))).alias("itself"), F.collect_list(F.struct("gap", "first")).alias("gaps")
    )
    groups = groups.where("low < high").select("variant", "any", "itself", F.map_from_entries("gaps").alias("gaps"))
    met = with_value(variants, groups, "variant", "line").where("any IS NOT NULL")
    near = F.when(F.col("gap") == -1, F.col("any")).otherwise(F.least(F.element_at("gaps", F.col("gap")), F.col("itself")))
    pairs = met.groupBy("line", "first").agg(F.min(near).alias("near")).where("near.first < first")
    pairs = pairs.select("line", F.col("near.first").alias("near"), F.col("near.line").alias("other"))
    texts = able.select("line", "words")
    both = pairs.join(texts, "line").join(texts.select(F.col("line").alias("other"), F.col("words").alias("earlier")), "other")
    return both.where(F.levenshtein("words", "earlier", 1) >= 0).select("line", "near")


def repeated_lines(rows: DataFrame) -> DataFrame:
    """For every row of ``rows(row, id, text)``: ``row``, ``id``, ``n_lines``, and ``dropped``, the numbers
    (from 0, in order) of its lines that have an earlier copy or near copy."""
    made: list[str] = []
    lines = staged(split_lines(rows).withColumn("halves", F.when(F.col("line").isNotNull(), _halves())), "lines")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "number")
    firsts = lines.where("line IS NOT NULL").groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    near = first_near_copies(lines, firsts, made)
    # Only lines that repeat, or are near to an earlier one, can go.
    going = firsts.join(near, "line", "left").where("n > 1 OR near IS NOT NULL").select("line", F.least("first", "near").alias("first"))
    going = staged(going, "going-lines")
    remove_steps(rows.sparkSession, made)
    repeats = with_value(lines.where("line IS NOT NULL").select("row", "line", "number", place.alias("place")), going, "line", "place").where("first < place")
    dropped = repeats.groupBy("row").agg(F.array_sort(F.collect_list("number")).alias("dropped"))
    sizes = lines.groupBy("row", "id").agg(F.count("number").alias("n_lines"))
    return sizes.join(dropped, "row", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that have an earlier copy or near copy; columns as in ``docs``."""
    numbered = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    text = F.col(f"doc.`{text_col}`")
    dropped = repeated_lines(numbered.select("row", F.col(f"doc.`{id_col}`").alias("id"), text.alias("text"))).where(F.size("dropped") > 0)
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("dropped", i))
    cleaned = F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return numbered.join(dropped.select("row", "dropped"), "row", "left").select(*[(cleaned if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, and the numbers of those that copy or nearly copy an earlier line."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = repeated_lines(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_lines").cast("int").alias("n_lines"), F.size("dropped").alias("n_dropped"), F.col("dropped").alias("dropped_lines"))
