"""The Merkle manifest against a plain tree over whole lists."""

from __future__ import annotations

import hashlib
import random

import pytest
from corpus import SCHEMA
from pyspark.sql import functions as F

from qa_analytics.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row) -> str:
    doc_id, text, lang, source, n_chars = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and for each node its neighbours on the way there."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            for leaf in below:
                paths[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def brute_force(rows: list[tuple]) -> set[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, row_hash(r))) for lang in langs]
    trees = [tree([row_hash(r) for r in g]) for g in groups]
    root, upper = tree([t for t, _ in trees])
    return {(r[0], row_hash(r), top, root, digest(*path, *above))
            for g, (top, paths), above in zip(groups, trees, upper) for r, path in zip(g, paths)}


@pytest.mark.parametrize("levels", [3, 10])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "WIDTH", 1 << levels)
    rng = random.Random(levels)
    langs = [None, "", "de", "en", "en", "en", "é"]
    rows = [(i, f"text é {i}", rng.choice(langs), "s.example", i) for i in rng.sample(range(-9, 300), 75)]
    rows += [(None, None, "xx", None, None), (None, "b", "de", "s", 1), (5000, "a", "de", "s", 1), (5000, "b", "de", "s", 1),
             (5001, "", "de", "", 0), (5001, "", "de", "", 0), (6000, "long " * 50_000, "en", "s", 250_000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 as place", "2 as node", "3 as tree")
    found = manifest.verified_documents(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:5] for r in found} == brute_force(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_rows_are_found(spark):
    rows = [(i, "same text", "en", "s", i if i % 5 else None) for i in range(40)]
    claim = manifest.record_hash(text=F.when(F.col("doc_id") % 3 == 0, F.lit("other")).otherwise(F.col("text")))
    found = manifest.verified_documents(spark.createDataFrame(rows, SCHEMA), claim).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 40, 3))
    assert all((r.folded_root == r.root) == r.verified for r in found)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_small_tables(spark, count):
    rows = [(i, "x", "en", "s", 1) for i in range(count)]
    found = manifest.verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r)[:5] for r in found} == (brute_force(rows) if rows else set())


def test_positions_follow_from_sizes():
    for nodes in range(1, 40):
        for height in range(manifest.tree_height(nodes), 7):
            log = manifest.append_log([str(i).encode() for i in range(nodes)], height)
            level_nodes, seen = [str(i).encode() for i in range(nodes)], 0
            for level in range(height + 1):
                for place, node in enumerate(level_nodes):
                    assert log[manifest.log_position(level, place, nodes)] == node
                seen += len(level_nodes)
                level_nodes = [manifest.parent(b"".join(level_nodes[i:i + 2])) for i in range(0, len(level_nodes), 2)]
            assert seen == len(log)
