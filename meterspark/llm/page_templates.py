"""Extract the main text of web pages by deducing the template that the pages of a site share.

A page is read as a row of containers (``div``, ``nav``, ``article``, ...), each named by its path of
tags, classes and ids.  Containers that occur equally often on exactly the same pages of a site form
an equivalence class: they come from one piece of the site's template.  A class is valid if it
occurs on at least ``min_pages`` pages and on a share of ``min_share`` of the site's pages.  Valid
classes nest by their paths; the text directly inside a container of the template is a slot.

Slots are judged once for the whole site.  Menus are mostly links; notices and credits say the same on
all pages, inside an article or not; others are named for what they are (``nav``, ``footer``, ``ad``,
``comments``, ...).  What remains are the slots of the main text: those inside ``article`` or ``main``
containers if a page has any with text, and all others if not.  Containers outside the template, as
on sites with a single page, are judged by their names alone.

The occurrences are counted as running sums per container and site, combined before any shuffle, so
a site with a third of all pages is no burden.  A template is as small as a page and goes back to
the pages of its site, which are read a second time.

Edge cases: a NULL or empty page, or one without main text, gives an empty text.  Pages without a
URL form a site of their own.  Repeated pages count as often as they occur.  Markup that is never
closed ends with the page.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.joins import keeping_extras, staged, with_value
from meterspark.llm.words import map_batches, small_batches
from meterspark.sources.tables import read_table

CONTAINERS = set("body div section article main nav header footer aside form ul ol dl table figure details dialog menu".split())
#: Never text for readers.
HIDDEN = set("script style title noscript template iframe object svg math select button textarea canvas audio video".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
#: Names of containers that hold no main text, by tag and by the words of their class and id.
ASIDE_TAGS = set("nav footer aside form menu dialog".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer legal masthead menu "
    "nav navbar navigation newsletter notice notices popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MAIN_TAGS = {"article", "main"}
#: Templates of up to this many containers in all are sent to every task (about 100 bytes each).
SENT_WHOLE = 200_000


class _Page(HTMLParser):
    """The blocks of text of a page, each with the path of the container it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.links: Counter[str] = Counter()
        self.seen: Counter[str] = Counter()
        self._path, self._text, self._hidden, self._link = [""], [], None, False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._path[-1], text))
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            return
        if tag in HIDDEN:
            self._hidden = tag
        elif tag == "a":
            self._link = True
        if tag not in INLINE and tag not in HIDDEN:
            self._end_block()
        if tag in CONTAINERS:
            names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
            words = sorted(set(re.findall("[a-z]+", names)))
            self._path.append(f"{self._path[-1]}/{'.'.join([tag, *words])}")
            self.seen[self._path[-1]] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)
            if tag in CONTAINERS:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden:
                self._hidden = None
            return
        if tag == "a":
            self._link = False
        if tag not in INLINE:
            self._end_block()
        if tag in CONTAINERS:
            for k in range(len(self._path) - 1, 0, -1):
                if re.split(r"[./]", self._path[k][len(self._path[k - 1]) + 1 :])[0] == tag:
                    del self._path[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._link:
                self.links[self._path[-1]] += len(data)


def _parts(path: str) -> list[tuple[str, set[str]]]:
    return [(part.split(".")[0], set(part.split(".")[1:])) for part in path.split("/")[1:]]


@lru_cache(10_000)
def _is_main(path: str) -> bool:
    return any(tag in MAIN_TAGS for tag, _ in _parts(path))


@lru_cache(10_000)
def _around(path: str) -> tuple[str, ...]:
    """The paths of the containers around a text, from the outermost to its own."""
    return tuple(accumulate(path.split("/")[1:], lambda outer, part: f"{outer}/{part}", initial=""))[1:]


@lru_cache(10_000)
def _named_aside(path: str) -> bool:
    """Whether the name of the last container rules out main text.  A header counts unless it's an article's."""
    tag, words = _parts(path)[-1]
    return tag in ASIDE_TAGS or (tag == "header" and not _is_main(path)) or (tag not in MAIN_TAGS | {"body"} and bool(words & ASIDE_WORDS))


def _beside(page: _Page) -> list[tuple[str, str]]:
    """The blocks of ``page`` that no name rules out.  The names of containers around the page's first
    article, or around most of its text if it has none, say nothing about what is in them."""
    first = next((path for path in page.seen if _is_main(path)), None)
    if first is not None:
        wrappers = set(_around(first))
    else:
        held = Counter()
        for path, text in page.blocks:
            for outer in _around(path):
                held[outer] += len(text)
        most = sum(len(text) for _, text in page.blocks) / 2
        wrappers = {path for path, chars in held.items() if chars > most and _parts(path)[-1][0] not in ASIDE_TAGS - {"form"}}
    return [(path, text) for path, text in page.blocks if not any(_named_aside(outer) for outer in _around(path) if outer not in wrappers)]


def main_text(html: str | None, dropped: frozenset[str] = frozenset()) -> str:
    """The text of the slots that remain; ``dropped`` are paths that the site's template rules out."""
    blocks = _beside(_Page(html or ""))
    blocks = [(path, text) for path, text in blocks if _is_main(path)] or blocks
    # If nothing else has text, what is the same on all pages isn't template but a copied article or page.
    kept = [text for path, text in blocks if path not in dropped]
    return " ".join(kept or [text for _, text in blocks])


def site(url: str = "url") -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def containers(pages: DataFrame) -> DataFrame:
    """``(site, path, times, chars, links, says)`` for every container path of every page of
    ``pages(site, page, html)``: how often it occurs, its text, the part in links, and a hash."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for place, number, html in zip(*(batch.column(c).to_pylist() for c in ("site", "page", "html"))):
            page = _Page(html or "")
            texts = defaultdict(list)
            for path, text in page.blocks:
                texts[path].append(text)
            for path, times in page.seen.items():
                text = " ".join(texts[path])
                rows.append({"site": place, "page": number, "path": path, "times": times, "chars": len(text), "links": page.links[path], "says": _hash(text)})
        types = [("site", pa.string()), ("page", pa.int64()), ("path", pa.string()), ("times", pa.int32()), ("chars", pa.int64()), ("links", pa.int64()), ("says", pa.int64())]
        return pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return map_batches(pages.select("site", "page", "html"), read, "site string, page long, path string, times int, chars long, links long, says long")


def site_templates(pages: DataFrame, min_pages: int = 3, min_share: float = 0.3, min_size: int = 2) -> DataFrame:
    """``(site, path, is_menu, is_fixed)`` for the containers of every site's template: those of
    equivalence classes with at least ``min_size`` of them."""
    found = containers(pages)
    here = F.xxhash64("page", "times")
    by_path = found.groupBy("site", "path").agg(
        # Two sums over the pages stand for the whole vector of occurrences.
        F.bit_xor(here).alias("vector"),
        F.bit_xor(F.xxhash64(here)).alias("vector2"),
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("links").alias("links"),
        F.min("says").alias("low"),
        F.max("says").alias("high"),
    )
    sizes = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    frequent = by_path.join(sizes, "site").where((F.col("pages") >= min_pages) & (F.col("pages") >= min_share * F.col("site_pages")))
    slot = F.struct("path", (F.col("links") > 0.5 * F.col("chars")).alias("is_menu"), ((F.col("chars") > 0) & (F.col("low") == F.col("high"))).alias("is_fixed"))
    # No site has more frequent containers than a few of its pages, so a class is small.
    classes = frequent.groupBy("site", "vector", "vector2").agg(F.collect_list(slot).alias("slots")).where(F.size("slots") >= min_size)
    return classes.select("site", F.explode("slots").alias("slot")).select("site", "slot.*")


def extract_main_text(pages: DataFrame, to: str = "main_text", min_pages: int = 3, min_share: float = 0.3) -> DataFrame:
    """``pages(url, html)`` with the main text in a new column ``to``; one of that name gives way."""
    return keeping_extras(pages, ["url", "html"], lambda own: _extract(own, to, min_pages, min_share), adds=[to.lower()])


def _extract(pages: DataFrame, to: str, min_pages: int, min_share: float) -> DataFrame:
    small_batches(pages.sparkSession)
    numbered = pages.select(site().alias("site"), F.monotonically_increasing_id().alias("page"), "html")
    slots = site_templates(numbered, min_pages, min_share)
    dropped = staged(slots.where(F.col("is_menu") | F.col("is_fixed")).groupBy("site").agg(F.collect_list("path").alias("paths")), "templates")
    dropped = dropped.select(F.col("site").alias("_site"), F.col("paths").alias("_paths"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), frozenset(p.as_py() or ())) for h, p in zip(html, paths)], pa.string())

    keyed = pages.withColumn("_site", site())
    if (dropped.agg(F.sum(F.size("_paths"))).first()[0] or 0) <= SENT_WHOLE:
        joined = keyed.join(F.broadcast(dropped), "_site", "left")
    else:
        joined = with_value(keyed, dropped, "_site", "html")
    return joined.select(*[F.col(f"`{c}`") for c in pages.columns], extract("html", "_paths").alias(to))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages, "text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
