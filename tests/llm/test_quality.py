"""Text statistics against plain Python, and robust limits on a population with outliers."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from corpus import SCHEMA, WORD, frame, with_repeats, words

from qa_analytics.llm.quality import quality_verdicts, text_counts


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    own = WORD.findall(text)
    windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts():
    rng = random.Random(1)
    texts = [*with_repeats(1).values(), "a #b\n\na #b\n c\na #b", "\n".join(words(rng, 5, 3) * 9), "\x0b\x0c x"]
    got = list(zip(*(c.tolist() for c in text_counts(pa.array(texts, pa.string())))))
    assert got == [plain_counts(t) for t in texts]


def test_outliers_of_a_group_go(spark):
    rng = random.Random(2)
    texts = {i: " ".join(words(rng, rng.randrange(80, 120))) for i in range(300)}
    strange = {i: " ".join(w + "#*$%" * 9 for w in words(rng, 100)) for i in range(1000, 1060)}
    rows = {r.doc_id: r for r in quality_verdicts(frame(spark, {**texts, **strange, 2000: "too short"})).collect()}
    assert not any(rows[i].kept for i in strange)
    assert all(rows[i].kept for i in texts)
    assert rows[2000].base_failed and not rows[2000].kept


def test_copies_of_junk_are_no_core(spark):
    """A third of the group is one made-up junk text."""
    rng = random.Random(4)
    texts = {i: " ".join(words(rng, rng.randrange(60, 140))) for i in range(200)}
    junk = " ".join(w + "#*" for w in words(rng, 100))
    kept = {r.doc_id for r in quality_verdicts(frame(spark, {**texts, **{i: junk for i in range(1000, 1100)}})).collect() if r.kept}
    assert kept == set(texts)


def test_nearly_half_junk(spark):
    """45 % of the group are made-up junk texts, all different, or copies of one."""
    rng = random.Random(7)
    texts = {i: " ".join(words(rng, rng.randrange(60, 140))) for i in range(220)}
    different = [" ".join(w + "#*" * rng.randrange(1, 4) for w in words(rng, rng.randrange(60, 140))) for _ in range(180)]
    for junk in (different, different[:1] * 180):
        rows = quality_verdicts(frame(spark, {**texts, **dict(enumerate(junk, 1000))})).collect()
        assert {r.doc_id for r in rows if r.kept} == set(texts)


def test_repeated_lines_alone_reject(spark):
    """Made-up pages of a few short lines in random order, with words like those of all others."""
    rng = random.Random(5)
    texts = {i: "\n".join(" ".join(words(rng, 10)) for _ in range(rng.randrange(8, 16))) for i in range(300)}
    for i in range(1000, 1003):
        lines = [" ".join(words(rng, 2)) for _ in range(12)]
        texts[i] = "\n".join(rng.choice(lines) for _ in range(60))
    rows = {r.doc_id: r for r in quality_verdicts(frame(spark, texts)).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {i for i, r in rows.items() if not r.kept} == {1000, 1001, 1002}


def test_small_groups_are_judged(spark):
    """Forty hosts with eight documents each; some of them hold made-up junk, and one holds nothing else."""
    rng = random.Random(6)
    rows, junk = [], set()
    for i in range(320):
        host = i // 8
        bad = host == 0 or (host < 12 and i % 8 == 0)
        text = " ".join(w + "#*$%" * 3 * bad for w in words(rng, rng.randrange(60, 140)))
        rows.append((i, text, "xa" if host % 4 else "xb", f"h{host}.example", 0))
        junk |= {i} if bad else set()
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.kept} == junk


def test_odd_rows(spark):
    """A handful of equal documents is kept, and null keys form groups too."""
    rng = random.Random(3)
    good = " ".join(words(rng, 50))
    rows = [(1, good, None, None, 1), (None, good, "en", "a", 1), (2, None, "en", "a", None), (2, "", None, "a", 0), (3, good, "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "2 as centre", "3 as kept", "4 as x0")
    got = quality_verdicts(docs).collect()
    assert sorted((str(r.doc_id), r.kept) for r in got) == [("1", True), ("2", False), ("2", False), ("3", True), ("None", True)]
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
