"""Conversation repair, against a search over all edits.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from meterspark.llm.conversation_repair import cheapest, conversation_digests, find_repairs, parse, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def _all_repairs(rows):
    """(cost, audit) of every way to edit ``rows`` with up to two insertions in each gap."""
    inserts = ["", "I", "II"]
    for edits in itertools.product("KRD", repeat=len(rows)):
        for gaps in itertools.product(inserts, repeat=len(rows) + 1):
            audit = gaps[0] + "".join(e + g for e, g in zip(edits, gaps[1:]))
            kept = iter(zip(edits, rows))
            out, cost = "", 0
            for edit in audit:
                if edit == "I":
                    out, cost = out + "?", cost + 3
                    continue
                _, row = next(kept)
                if edit == "D":
                    cost += 4
                    continue
                if row == "x":
                    break
                cost += 3 * (edit == "R") + 3 * row.isupper()
                out += row.lower() if edit == "K" else "?"
            else:
                # Inserted and changed roles may be either, but never the system's.
                wanted = "s" * (len(out) % 2) + "ua" * (len(out) // 2)
                if wanted != "s" and all(c == w or c == "?" and w != "s" for c, w in zip(out, wanted)):
                    yield cost, audit


@pytest.mark.parametrize("seed", range(30))
def test_cheapest_repair_matches_all_repairs(seed):
    draw = random.Random(seed)
    rows = "".join(draw.choice("suaSUAox") for _ in range(draw.randrange(5)))
    assert cheapest(parse(rows)) == min(_all_repairs(rows))


def test_faults_and_repaired_rows(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "assistant", "I was about"),
        (1, 5, "user", " \n"),
        (1, 6, "user", "Go on."),
        (2, None, None, None),
        (3, 7, "user", "Anyone?"),
        (3, None, "assistant", "Yes."),
        (None, 1, "user", "Lost?"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", audit string, step int")
    repairs = find_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 14, "KKDKDKI"),
        2: (0, 1, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 0, 6, "IKKI"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = repaired_turns(turns, repairs)
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["conv_id"] or 0, r["step"])):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["system:Be brief.", "user:Hello?", "assistant:I was about", "user:Go on.", "assistant:"]
    assert lines[3] == ["user:", "assistant:Yes.", "user:Anyone?", "assistant:"] and 2 not in lines
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_a_long_conversation_is_parsed_in_parts(spark):
    draw = random.Random(3)
    rows = [(5, t, draw.choice(["user", "assistant", "tool"]), f"Line {t}" + draw.choice(".;")) for t in range(4000)]
    symbols = "".join((r[2][0] if r[2] != "tool" else "o").upper() if r[3][-1] == ";" else r[2][0] if r[2] != "tool" else "o" for r in rows)
    rows += [(6, 0, "user", "Short?")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in find_repairs(turns).collect()}
    assert (got[5]["cost"], got[5]["audit"]) == cheapest(parse(symbols))
    assert got[5]["truncated"] == sum(c.isupper() for c in symbols) and got[5]["gaps"] == 0
    assert repaired_turns(turns, find_repairs(turns)).where("conv_id = 5").count() == len(got[5]["audit"].replace("D", ""))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = find_repairs(turns)
    assert repairs.count() == 0 and conversation_digests(repaired_turns(turns, repairs)).count() == 0
