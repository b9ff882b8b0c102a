"""Repair of conversations: the cheapest edits after which roles alternate.

A conversation is in order if the initials of its roles read ``s?(ua)+``, or if it is empty.  Rows
may be kept (K), given the role user or assistant (R) or deleted (D), and rows of either role
without text may be inserted (I).  Blank rows and rows seen before must go; a row whose text breaks
off costs extra for as long as it stays.

The rows are parsed as by Cocke, Younger and Kasami.  The grammar is in Chomsky normal form: its
symbol ``(p, q)`` stands for rows that lead from role state ``p`` to ``q``, and ``(p, q)`` becomes
``(p, r) (r, q)``.  A span of rows has a cell for each symbol with the least (cost, audit), where the
audit lists the edits; insertions are closed over in the cells of single rows.  Spans are joined with
their neighbours, shorter ones first.  As the rule holds for every place where a span can be cut,
each span needs only one cut.  So tasks parse the parts of a long conversation independently, and the
spans of these parts are joined like any others.

Edge cases: a NULL role or text counts as empty.  Rows are taken by turn, NULL first, and rows of one
turn by role and a hash of the text.  Repeated rows are duplicates.  Without rows there are no
results.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3

#: What follows each role state: nothing yet, after the system's row, after the user's, after the assistant's.
NEXT = {"-": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

SPACE = "\x20\t\n\x0b\x0c\r"
#: Spans of up to so many rows are remembered by each Python worker.
REMEMBERED_ROWS = 12

Cells = dict[str, tuple[int, str]]


def _less(cells: Cells, symbol: str, cost: int, audit: str) -> None:
    have = cells.get(symbol)
    if have is None or (cost, audit) < have:
        cells[symbol] = (cost, audit)


def _closure() -> Cells:
    """The cells of no rows at all: insertions only."""
    cells: Cells = {p + p: (0, "") for p in NEXT}
    for _ in NEXT:
        for (p, q), (cost, audit) in list(cells.items()):
            for role, state in NEXT[q].items():
                if role in ROLES:
                    _less(cells, p + state, cost + INSERT, audit + "I")
    return cells


INSERTED = _closure()
#: (p, r), (r, q) and (p, q) for all states that can follow each other.
RULES = [(a, b, a[0] + b[1]) for a in [*INSERTED, "-s"] for b in [*INSERTED, "-s"] if a[1] == b[0]]


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    cells: Cells = {}
    for a, b, both in RULES:
        if a in left and b in right:
            x, y = left[a], right[b]
            cost = x[0] + y[0]
            have = cells.get(both)
            if have is None or cost < have[0] or cost == have[0] and x[1] + y[1] < have[1]:
                cells[both] = (cost, x[1] + y[1])
    return cells


@lru_cache(maxsize=None)
def row_cells(row: str) -> Cells:
    """The cells of one row: ``x`` if it must go, else the initial of its role (``o`` for any other
    role), in upper case if its text breaks off."""
    cells: Cells = {p + p: (DELETE, "D") for p in NEXT}
    if row != "x":
        extra = BROKEN_OFF if row.isupper() else 0
        for p, follows in NEXT.items():
            for role, state in follows.items():
                if role == row.lower():
                    _less(cells, p + state, KEEP + extra, "K")
                elif role in ROLES:
                    _less(cells, p + state, REROLE + extra, "R")
    return join_spans(join_spans(INSERTED, cells), INSERTED)


def parse(rows: str) -> Cells:
    """The cells of a span of rows, from single rows upwards."""
    return _parse_short(rows) if len(rows) <= REMEMBERED_ROWS else _parse(rows)


def _parse(rows: str) -> Cells:
    spans = [row_cells(r) for r in rows]
    while len(spans) > 1:
        odd = spans[-1:] if len(spans) % 2 else []
        spans = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])] + odd
    return spans[0] if spans else INSERTED


_parse_short = lru_cache(maxsize=100_000)(_parse)


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    return min(cells[s] for s in ("--", "-a") if s in cells)


@dataclass
class Part:
    """Consecutive rows of a conversation: faults, turns at both ends, and cells."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    first_role: str
    last_role: str
    first_turn: int | None
    last_turn: int | None
    turns: int
    cells: Cells

    def __add__(self, other: Part) -> Part:
        return Part(
            self.blank + other.blank,
            self.duplicate + other.duplicate,
            self.truncated + other.truncated,
            self.illegal + other.illegal + (self.last_role + other.first_role not in LEGAL),
            self.first_role,
            other.last_role,
            other.first_turn if self.first_turn is None else self.first_turn,
            self.last_turn if other.last_turn is None else other.last_turn,
            self.turns + other.turns - (self.last_turn is not None and self.last_turn == other.first_turn),
            join_spans(self.cells, other.cells),
        )


def read_part(roles: str, faults: str, turns: list[int | None]) -> Part:
    """The part that has these role initials, faults (``b``, ``d``, ``t`` or ``-``) and turns."""
    known = (r if r in NEXT else "o" for r in roles)
    rows = "".join("x" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(known, faults))
    numbers = [t for t in turns if t is not None]
    return Part(
        faults.count("b"),
        faults.count("d"),
        faults.count("t"),
        sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])),
        roles[0],
        roles[-1],
        numbers[0] if numbers else None,
        numbers[-1] if numbers else None,
        len(set(numbers)),
        parse(rows),
    )


PART_FIELDS = "blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, first_turn long, last_turn long, turns long, cells map<string, struct<cost: long, audit: string>>"


def _runs(column: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Each run of equal values with its start and end."""
    values, at = column.to_pylist(), 0
    for i in range(1, len(values) + 1):
        if i == len(values) or values[i] != values[at]:
            yield values[at], at, i
            at = i


def _parse_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId()
    key, part = None, None
    for batch in batches:
        roles, faults, turns = ("".join(batch["initial"].to_pylist()), "".join(batch["fault"].to_pylist()), batch["turn"].to_pylist())
        done = []
        for conv, start, end in _runs(batch["conv_id"]):
            new = read_part(roles[start:end], faults[start:end], turns[start:end])
            if part is not None and conv == key:
                part += new
                continue
            if part is not None:
                done.append((key, number, part))
            key, part = conv, new
        yield _part_batch(done)
    if part is not None:
        yield _part_batch([(key, number, part)])


def _part_batch(parts: list[tuple[int | None, int, Part]]) -> pa.RecordBatch:
    columns = {"conv_id": pa.array([p[0] for p in parts], pa.int64()), "part": pa.array([p[1] for p in parts], pa.int32())}
    for name in list(Part.__dataclass_fields__)[:-1]:
        kind = pa.string() if name.endswith("role") else pa.int64()
        columns[name] = pa.array([getattr(p[2], name) for p in parts], kind)
    cell = pa.struct([("cost", pa.int64()), ("audit", pa.string())])
    cells = [[(s, {"cost": c, "audit": a}) for s, (c, a) in p[2].cells.items()] for p in parts]
    columns["cells"] = pa.array(cells, pa.map_(pa.string(), cell))
    return pa.RecordBatch.from_pydict(columns)


def _join_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(conv: int | None, part: Part) -> dict:
        cost, audit = cheapest(part.cells)
        gaps = 0 if part.first_turn is None else part.last_turn - part.first_turn + 1 - part.turns
        faults = {n: getattr(part, n) for n in ("blank", "duplicate", "truncated", "illegal")}
        return {"conv_id": conv, "gaps": gaps, **faults, "cost": cost, "audit": audit}

    schema = pa.schema([("conv_id", pa.int64())] + [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
    key, part = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            cells = {s: (c["cost"], c["audit"]) for s, c in row["cells"]}
            new = Part(**{n: row[n] for n in Part.__dataclass_fields__ if n != "cells"}, cells=cells)
            if part is not None and row["conv_id"] == key:
                part += new
                continue
            if part is not None:
                done.append(result(key, part))
            key, part = row["conv_id"], new
        yield pa.RecordBatch.from_pylist(done, schema)
    if part is not None:
        yield pa.RecordBatch.from_pylist([result(key, part)], schema)


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns used, without NULL texts, and ``text_hash``, which orders rows of one turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("text_hash"))


def _fault(text: Column, copies: Column) -> Column:
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(end == "", "b").when(copies > 1, "d").when(~end.isin(*".!?"), "t").otherwise("-")


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id; gaps (missing turn numbers); the rows that are blank, duplicate or truncated, by
    their first fault; illegal (neighbours whose roles don't follow each other); cost; and audit, one
    letter for each edit in order.  Of equally cheap repairs, that with the least audit is taken.
    """
    # Whether a text ends well is decided before the shuffle, which leaves the texts behind.
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1)).alias("end")
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1))).alias("initial")
    rows = _ordered(turns).select("conv_id", "turn", "role", "text_hash", end, initial)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text_hash").orderBy("turn"))
    rows = rows.withColumn("copy", copy).withColumn("fault", _fault(F.col("end"), F.col("copy")))
    order = ["conv_id", "turn", "role", "text_hash"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "initial", "fault")
    parts = ranged.mapInArrow(_parse_parts, f"conv_id long, part int, {PART_FIELDS}")
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _join_parts, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit, which comes ahead of the rows of its conversation."""
    audit, at, state, step = "", 0, "-", 0
    for batch in batches:
        out: dict[str, list] = {"conv_id": [], "step": [], "edit": [], "role": [], "text": []}

        def put(conv, edit, role, text):
            nonlocal state, step
            state, step = NEXT[state][role[0]], step + 1
            for column, value in zip(out.values(), (conv, step, edit, role, text)):
                column.append(value)

        def insert(conv):
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                put(conv, "I", ROLES[next(iter(NEXT[state].keys() & ROLES.keys()))], "")
                at += 1

        for conv, plan, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                audit, at, state, step = plan, 0, "-", 0
            else:
                edit = audit[at]
                at += 1
                if edit == "K":
                    put(conv, edit, role, text)
                elif edit == "R":
                    put(conv, edit, ROLES[next(iter(NEXT[state].keys() & ROLES.keys()))], text)
            insert(conv)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["conv_id"], pa.int64()), pa.array(out["step"], pa.int64()), *(pa.array(out[c], pa.string()) for c in ("edit", "role", "text"))],
            names=list(out),
        )


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows of each conversation after its repair: conv_id, step (from 1), edit, role, text.

    Each conversation's rows lie together and in order, and are handled one after the other, so a long
    conversation needs no more memory than a short one.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = repairs.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[1:-1]], "audit")
    together = plans.unionByName(rows).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_hash")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edit, "conv_id long, step long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the rows of :func:`repaired_turns` as they lie."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for conv, step, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "step", "role", "text"))):
                if step == 1:
                    if running is not None:
                        done.append((key, running.hexdigest()))
                    key, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield result(done)
        if running is not None:
            yield result([(key, running.hexdigest())])

    def result(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")
