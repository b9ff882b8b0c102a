"""Find secrets in texts, also where they are encoded, with their place in the original text.

Each text starts a worklist of layers.  A layer is searched for secrets; then two new layers are
made of it where possible: one with its URL and Unicode escapes undone, one with its base64 runs
decoded (and decompressed, if they hold gzip, zlib, bzip2 or xz data).  The work ends when no new
layer comes up; a layer seen before isn't taken again, so encodings that contain themselves end
too.  Every layer remembers which part of its parent each piece came from, so a finding is mapped
back, step by step, to the characters of the original text that hold it.

Edge cases: a NULL or empty text has no findings.  Rows are independent, so repeated rows get equal
results.  A layer longer than ``max_layer`` characters plus eight times the text, as a decompression
bomb makes it, is searched in overlapping pieces, and ``too_large`` marks such texts.  Layers may
hold some unreadable characters.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.words import small_batches
from meterspark.sources.tables import read_table

#: Kinds of secrets, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Escaped gzip, zlib, bzip2 and xz data first, in which letters and digits stand for themselves.
ESCAPES = re.compile(
    r"(?:%1[Ff]%8[Bb]|x%(?:01|5[Ee]|9[Cc]|[Dd][Aa])|BZh[1-9]1AY%26SY|%[Ff][Dd]7zXZ%00)(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~+/-])+"
    r"|(?:%[0-9A-Fa-f]{2})+|(?:[%\\]u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+"
)
#: Lines of equal length first, as mail and certificates wrap them.
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{64,76}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}")
#: What may join the text before it, such as a path or a name, to a base64 run.
JOINT = re.compile("[/_-]")
PACKED = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"x": zlib.decompressobj, b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ\x00": lzma.LZMADecompressor}

#: Characters that texts for readers hardly hold.
ODD = re.compile("[\\x00-\\x08\\x0e-\\x1f\\x7f-\\x9f\\ud800-\\uf8ff\\ufffd]")
#: Bytes unpacked at a time, and characters that the pieces of a large layer share.
CHUNK, OVERLAP = 1 << 20, 1 << 16
#: Compressions undone in a row; data that unpacks to itself would never end.
DEEPEST = 50

FINDINGS = "struct<found: array<struct<kind: string, start: int, end: int, layer: int>>, too_large: boolean>"


@dataclass
class Layer:
    """A text with, for each decoded piece, its place here and in the parent layer."""

    text: str
    parent: Layer | None = None
    depth: int = 0
    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    sources: list[tuple[int, int]] = field(default_factory=list)

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds ``start`` to ``end`` of this layer."""
        layer = self
        while layer.parent is not None:
            start, end = layer._up(start, False), layer._up(end - 1, True) + 1
            layer = layer.parent
        return start, end

    def _up(self, at: int, last: bool) -> int:
        k = bisect_right(self.starts, at) - 1
        if k < 0:
            return at
        if at < self.ends[k]:
            return self.sources[k][1] - 1 if last else self.sources[k][0]
        return self.sources[k][1] + at - self.ends[k]


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(errors="surrogatepass"), digest_size=16).digest()


def search(text: str) -> list[tuple[str, int, int]]:
    """The secrets that stand in ``text`` as it is."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def _unescape(run: str) -> Iterator[str]:
    if run[1] == "u":
        data = bytes.fromhex(re.sub(r"[%\\]u", "", run)).decode("utf-16-be", "replace").encode()
    elif run[0] == "\\":
        data = bytes.fromhex(run.replace("\\x", ""))
    else:
        data = unquote_to_bytes(run.replace("+", " "))
    yield from _text(data)


def _inflated(chunks: Iterator[bytes], opener: Callable) -> Iterator[bytes]:
    """The unpacked bytes, up to the first fault; parts packed one by one follow each other."""
    unpacker = opener()
    try:
        for chunk in chunks:
            while chunk or not getattr(unpacker, "needs_input", True):
                if unpacker.eof:
                    unpacker = opener()
                yield unpacker.decompress(chunk, CHUNK)
                chunk = unpacker.unused_data if unpacker.eof else getattr(unpacker, "unconsumed_tail", b"")
                if unpacker.eof and not chunk:
                    break
        if hasattr(unpacker, "flush"):
            yield unpacker.flush()
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _unpacked(data: bytes) -> Iterator[bytes]:
    """``data`` in chunks, with one compression after the other undone."""
    chunks = iter([data])
    for _ in range(DEEPEST):
        first = b""
        for chunk in chunks:
            first += chunk
            if len(first) >= 6:
                break
        chunks = chain([first], chunks)
        opener = next((opener for start, opener in PACKED.items() if first.startswith(start)), None)
        if opener is None:
            break
        try:
            opener().decompress(first, 1)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        chunks = _inflated(chunks, opener)
    return chunks


def _text(data: bytes) -> Iterator[str]:
    """What ``data`` says, unpacked and piece by piece."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in _unpacked(data):
        yield decoder.decode(chunk)
    yield decoder.decode(b"", True)


def _unpack(run: str) -> Iterator[str]:
    """What a base64 run says, piece by piece; nothing if it isn't one."""
    run = re.sub(r"[\r\n=]", "", run).replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return
    yield from _text(data)


def _readable(text: str) -> bool:
    """Whether ``text`` is one, though some of its characters may be odd."""
    return len(ODD.findall(text)) <= 0.2 * len(text)


def _begins(text: str, start: int, end: int) -> bool:
    """Whether base64 that says something may begin at ``start``, by its first 48 bytes."""
    head = text[start : min(end, start + 64)].replace("-", "+").replace("_", "/").rstrip("=")
    data = base64.b64decode(head[: len(head) // 4 * 4])
    for first, opener in PACKED.items():
        if data.startswith(first):
            try:
                opener().decompress(data)
                return True
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                break
    return len(data) >= 12 and _readable(data.decode(errors="replace"))


def _said(pieces: Iterator[str], most: int) -> str | None:
    """All ``pieces`` as one text, or None if that isn't readable.  Raises OverflowError beyond ``most`` characters."""
    parts, length = [], 0
    for piece in pieces:
        parts.append(piece)
        length += len(piece)
        if length > most:
            raise OverflowError
    text = "".join(parts)
    return text if text and _readable(text) else None


def _in_pieces(layer: Layer, span: tuple[int, int], decode: Callable, most: int) -> Iterator[Layer]:
    """What the run at ``span`` says, as overlapping layers of about ``most`` characters."""
    text, overlap = "", min(OVERLAP, most // 4)
    for piece in chain(decode(layer.text[slice(*span)]), [None]):
        text += piece or ""
        if text and (piece is None or len(text) > most):
            if _readable(text):
                yield Layer(text, layer, layer.depth + 1, [0], [len(text)], [span])
            text = text[-overlap:]


def _readings(text: str, start: int, end: int, decode: Callable, most: int) -> list[tuple[int, int, str | None]]:
    """``(start, end, said)`` for the run from ``start`` to ``end``, where ``said`` is None beyond ``most``
    characters.  Of several lines, the last may be prose, and each may stand for itself."""

    def read(start: int, end: int) -> list[tuple[int, int, str | None]]:
        try:
            said = _said(decode(text[start:end]), most)
        except OverflowError:
            return [(start, end, None)]
        if said:
            return [(start, end, said)]
        if decode is _unpack and text.find("\n", start, end) < 0:
            for joint in JOINT.finditer(text, start, end - 16):
                if _begins(text, joint.end(), end):
                    last = end - (len(text[joint.end() : end].rstrip("=")) % 4 == 1)
                    try:
                        said = _said(decode(text[joint.end() : last]), most)
                    except OverflowError:
                        return [(joint.end(), last, None)]
                    if said:
                        return [(joint.end(), last, said)]
        return []

    whole = read(start, end)
    last = text.rfind("\n", start, end)
    if last < 0 or (whole and not ODD.search(whole[0][2] or "")):
        return whole
    # What follows the last full line may not belong to it.
    head = read(start, last)
    if head and (not whole or not ODD.search(head[0][2] or "")):
        return head + read(last + 1, end)
    if whole:
        return whole
    lines = [(m.start() + start, m.end() + start) for m in re.finditer(r"[^\r\n]+", text[start:end])]
    return [found for line in lines for found in read(*line)]


def _decoded(layer: Layer, pattern: re.Pattern, decode: Callable, most: int) -> tuple[Layer | None, list[tuple[int, int]]]:
    """The layer with every run of ``pattern`` decoded (None if nothing could be), and the runs that
    say too much for that."""
    new, parts, at, length, large = Layer("", layer, layer.depth + 1), [], 0, 0, []
    for m in pattern.finditer(layer.text):
        for start, end, said in _readings(layer.text, *m.span(), decode, most - length):
            if said is None:
                large.append((start, end))
                continue
            parts += [layer.text[at:start], said]
            length += start - at
            new.starts.append(length)
            length += len(said)
            new.ends.append(length)
            new.sources.append((start, end))
            at = end
    if not parts:
        return None, large
    new.text = "".join([*parts, layer.text[at:]])
    return new, large


def scan(text: str, max_layer: int = 16 << 20) -> tuple[list[tuple[str, int, int, int]], bool]:
    """``(kind, start, end, layer)`` of every secret, and whether a layer was so large that it was
    searched in pieces.

    A secret found again in a deeper layer is listed once, unless more of it shows there.
    """
    most = max_layer + 8 * len(text)
    spans = {kind: [] for kind in KINDS}
    work, seen, later, too_large = deque([Layer(text)]), {_digest(text)}, deque(), False
    while work or later:
        if not work:  # one piece of a large layer at a time
            piece = next(later[0], None)
            if piece is None:
                later.popleft()
            elif (digest := _digest(piece.text)) not in seen:
                seen.add(digest)
                work.append(piece)
            continue
        layer = work.popleft()
        # A span lies inside an earlier one if any that begins no later reaches its end.
        begins = {kind: [start for start, _, _ in found] for kind, found in spans.items()}
        reach = {kind: list(accumulate((end for _, end, _ in found), max)) for kind, found in spans.items()}
        for kind, start, end in search(layer.text):
            start, end = layer.original(start, end)
            k = bisect_right(begins[kind], start)
            if k == 0 or reach[kind][k - 1] < end:
                spans[kind].append((start, end, layer.depth))
        spans = {kind: sorted(set(found)) for kind, found in spans.items()}
        for pattern, decode in ((ESCAPES, _unescape), (BASE64, _unpack)):
            new, large = _decoded(layer, pattern, decode, most)
            too_large |= bool(large)
            later.extend(_in_pieces(layer, span, decode, most) for span in large)
            if new is not None and (digest := _digest(new.text)) not in seen:
                seen.add(digest)
                work.append(new)
    found = [(start, KINDS.index(kind), end, depth) for kind in KINDS for start, end, depth in spans[kind]]
    return [(KINDS[k], start, end, depth) for start, k, end, depth in sorted(found)], too_large


def find_secrets(docs: DataFrame, text_col: str = "text", to: str = "secrets", max_layer: int = 16 << 20) -> DataFrame:
    """``docs`` with a struct ``to``: the secrets ``found`` in ``text_col`` (positions in characters,
    end exclusive; ``layer`` says how many encodings were undone) and ``too_large``."""
    small_batches(docs.sparkSession)

    @F.arrow_udf(FINDINGS)
    def find(texts: pa.Array) -> pa.Array:
        names, rows = ("kind", "start", "end", "layer"), []
        for text in texts:
            found, too_large = scan(text.as_py() or "", max_layer)
            rows.append({"found": [dict(zip(names, f)) for f in found], "too_large": too_large})
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())])
        return pa.array(rows, pa.struct([("found", pa.list_(kind)), ("too_large", pa.bool_())]))

    return docs.withColumn(to, find(F.col(text_col)))


def listed(findings: Column) -> Column:
    """The findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets that stand in the text itself, by kind and as a digest, and the places of all."""
    found = find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    plain = F.filter("secrets.found", lambda f: f["layer"] == 0)
    kinds = F.transform("plain", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    found = found.select("doc_id", "secrets", plain.alias("plain"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(F.col("secrets.found")).alias("spans"), F.col("secrets.too_large").alias("too_large"))
