"""The manifest's roots and witnesses, against a tree built in one piece.  All records are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from meterspark.llm.merkle_manifest import BLOCK, fold, folded_root, record_digest, witnesses


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def test_roots_and_witnesses(spark):
    large = BLOCK * 3 + 5  # more than one run of blocks, the last one short
    rows = [(i, "large", f"text {i}") for i in range(large)] + [(i, "ünï", "same") for i in range(4)]
    rows += [(7, None, None), (8, "lone", ""), (9, "twice", "x"), (9, "twice", "x"), (None, "twice", "y")]
    records = spark.createDataFrame([(*r, "extra", 0) for r in rows], "id long, source string, text string, place string, size int")
    leaves = records.repartition(7).withColumn("leaf", record_digest(F.col("id"), F.col("source"), F.col("text")))
    got = witnesses(leaves, "source", "id")
    assert got.columns == ["id", "source", "text", "place", "size", "leaf", "subroot", "root", "proof", "steps"]
    found = got.withColumn("folded", folded_root("leaf", "proof", "steps")).collect()
    assert len(found) == len(rows) and {r["place"] for r in found} == {"extra"}
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(r[1], []).append(_leaf(*r))
    subroots = {s: _root(leaves) for s, leaves in groups.items()}
    root = _root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (_leaf(r["id"], r["source"], r["text"]), subroots[r["source"]], root, root)
        assert fold(_leaf(r["id"], r["source"], "forged"), r["proof"], r["steps"]) != root


def test_a_lone_record_is_the_root(spark):
    (row,) = witnesses(spark.createDataFrame([(1, "a", "leaf")], "id long, source string, leaf string"), "source", "id").collect()
    assert (row["subroot"], row["root"], row["proof"], row["steps"]) == ("leaf", "leaf", "", "")


def test_no_records(spark):
    assert witnesses(spark.createDataFrame([], "id long, source string, leaf string"), "source", "id").count() == 0
