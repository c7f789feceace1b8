"""Source mixing: limits and targets hold, and no document is lost."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from corpus import SCHEMA, words

from qa_analytics.llm.mixing import mix_sources, source_repeats

SIZES = {"big": 400, "mid": 150, "small": 40, None: 10}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows, at = [], 0
    for source, n in SIZES.items():
        for _ in range(n):
            text = " ".join(words(rng, rng.randrange(1, 60)))
            rows.append((at, text, "en", source, len(text)))
            at += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_every_document_is_used_up_to_the_limit(docs):
    uses = Counter(r.doc_id for r in mix_sources(docs, max_repeats=3.5).collect())
    assert len(uses) == docs.count()
    assert max(uses.values()) == 4 and uses[0] == 1


def test_budgets_follow_the_weights(docs):
    tokens = lambda rows: {s: sum(len(r.text.split()) + 1 for r in rows if r.source == s) for s in SIZES}
    before, mixed = tokens(docs.collect()), tokens(mix_sources(docs, max_repeats=2.0).collect())
    largest, smallest = max(before.values()), min(before.values())
    exponent = 1 - math.log(2.0) / math.log(largest / smallest)
    for source, n in before.items():
        assert abs(mixed[source] / n - (largest / n) ** (1 - exponent)) < 0.01 + 120 / n


def test_entropy_target(spark):
    totals = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100)], "mix_source string, tokens long")
    repeats = {r.mix_source: r.repeats for r in source_repeats(totals, max_repeats=1000.0, min_entropy=0.9).collect()}
    used = {s: n * repeats[s] for s, n in (("a", 9000), ("b", 900), ("c", 100))}
    shares = [n / sum(used.values()) for n in used.values()]
    assert -sum(p * math.log(p) for p in shares) == pytest.approx(0.9, abs=0.01)


def test_training_order_alternates_sources(docs):
    rows = mix_sources(docs, max_repeats=1.0).orderBy("mix_order").collect()
    first = Counter(r.source for r in rows[:len(rows) // 2])
    assert first["big"] == pytest.approx(SIZES["big"] / 2, rel=0.25)


def test_odd_rows(spark):
    rows = [(None, None, "en", None, 0), (None, None, "en", None, 0), (1, "", None, "a", 0)]
    given = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as repeats", "2 as cut", "3 as _place", "4 as mix_order")
    got = mix_sources(given, max_repeats=1.0)
    assert got.columns == [*SCHEMA.replace(",", "").split()[::2], "repeats", "cut", "_place", "mix_epoch", "mix_order"]
    assert [tuple(r)[5:8] for r in got.collect()] == [(1, 2, 3)] * 3
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("with_ids", [True, False])
def test_budgets_hold_without_ids(spark, with_ids):
    """The smaller source is used three and a half times, whether or not its rows have ids."""
    rng = random.Random(4)
    rows = [(i if with_ids else None, " ".join(words(rng, 20)), "en", "small" if i < 200 else "big", 1) for i in range(900)]
    used = Counter(r.source for r in mix_sources(spark.createDataFrame(rows, SCHEMA), max_repeats=3.5).collect())
    assert used["big"] == 700 and used["small"] == pytest.approx(700, abs=3)
