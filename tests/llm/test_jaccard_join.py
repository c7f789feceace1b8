"""Groups of near copies against all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest
from corpus import SCHEMA, WORD, frame, settles, shuffle_files, with_repeats, words

from qa_analytics.llm import jaccard_join


def shingle_set(text: str | None) -> set[tuple]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = WORD.findall(low)
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def brute_force(texts: dict[int, str | None]) -> set[tuple]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def near_copies(seed: int) -> dict[int, str | None]:
    """Families of texts that differ from one another by zero to many words, so that chains form."""
    rng = random.Random(seed)
    texts: dict[int, str | None] = {}
    for _ in range(25):
        now = words(rng, rng.choice([3, 6, 30, 80, 200]))
        for _ in range(rng.randrange(1, 9)):
            texts[rng.randrange(10_000)] = " ".join(now)
            now = list(now)
            for _ in range(rng.choice([0, 1, 1, 3, 8])):
                now[rng.randrange(len(now))] = rng.choice(words(rng, 1))
    texts |= {10_001: None, 10_002: "", 10_003: " \n", 10_004: "One two", 10_005: "one TWO", 10_006: "É two", 10_007: "é two"}
    return texts


@pytest.mark.parametrize("block_shingles", [jaccard_join.BLOCK_SHINGLES, 200])
def test_groups(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    texts = near_copies(5)
    got = {tuple(r) for r in jaccard_join.similar_documents(frame(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_search_finds_every_similar_set(spark):
    import numpy as np

    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint64)) for _ in range(200)]
    index = jaccard_join.InvertedIndex(sets)
    for wanted in sets[:50]:
        similar = [i for i, s in enumerate(sets)
                   if 100 * len(np.intersect1d(s, wanted)) >= 80 * len(np.union1d(s, wanted))]
        assert sorted(index.search(wanted, np.arange(len(sets)))) == similar


def test_rows_without_ids_or_with_shared_ones(spark):
    """All pairs of rows, with ids that are missing or occur several times."""
    rng = random.Random(8)
    rows = [(rng.choice([None, None, 3, 4, 5, i + 10]), t) for i, t in enumerate(near_copies(9).values())]
    groups = {i: c for i, _, c in brute_force(dict(enumerate(t for _, t in rows)))}
    ids = {g: min((rows[i][0] for i, c in groups.items() if c == g and rows[i][0] is not None), default=None) for g in groups.values()}
    docs = frame(spark, rows).selectExpr("*", "1 as component_id", "2 as shingles", "3 as own", "4 as node", "5 as text_key")
    got = sorted((tuple(r) for r in jaccard_join.similar_documents(docs).collect()), key=str)
    assert got == sorted(((rows[i][0], len(shingle_set(rows[i][1])), ids[c]) for i, c in groups.items()), key=str)
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    wordless = [i for i, (_, t) in enumerate(rows) if not shingle_set(t)]
    assert len(kept) == len(set(groups.values())) and set(kept) <= set(rows)
    assert sum(not shingle_set(t) for _, t in kept) == len(wordless)


def test_odd_rows(spark):
    rows = [(4, "a b c d e f"), (4, "other words of the same id"), (5, "a b c d e f"), (5, "a b c d e f"), (7, None), (None, "x " * 90_000)]
    got = sorted((tuple(r) for r in jaccard_join.similar_documents(frame(spark, rows)).collect()), key=str)
    assert got == sorted([(4, 2, 4), (4, 2, 4), (5, 2, 4), (5, 2, 4), (7, 0, 7), (None, 1, None)], key=str)
    assert sorted(r.doc_id or 0 for r in jaccard_join.one_of_each_group(frame(spark, rows)).collect()) == [0, 4, 4, 7]
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_documents(empty).count() == jaccard_join.one_of_each_group(empty).count() == 0


def test_a_shared_passage_does_not_bring_all_texts_together(spark, tmp_path):
    """Texts of many sizes quote one passage and differ otherwise; candidates stay in small groups."""
    rng = random.Random(10)
    passage, texts = words(rng, 12, 10**6), {}
    for i in range(0, 120, 2):
        own = words(rng, int(20 * 1.05 ** i), 10**6)
        texts |= {i: " ".join(own + passage), i + 1: " ".join(own + passage + words(rng, 1, 10**6))}
    rows = jaccard_join.shingle_sets(frame(spark, texts), str(tmp_path / "sets"))
    sets = rows.where("shingles is not null").selectExpr("node as doc_id", "n_shingles", "shingles")
    links = jaccard_join._candidate_links(sets, jaccard_join._frequencies(sets))
    groups = jaccard_join.connected_components(links).groupBy("component").count().collect()
    assert len(groups) >= 50 and max(r["count"] for r in groups) < 10


def test_steps_leave_no_shuffle_files(spark):
    docs = frame(spark, with_repeats(1))
    before = shuffle_files(spark)
    jaccard_join.one_of_each_group(docs)
    assert settles(lambda: shuffle_files(spark) <= before)
