"""Secret scans against plain patterns, all tag sequences and held-out texts.  All credentials are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from corpus import SCHEMA, frame, words

from qa_analytics.llm import secret_scan
from qa_analytics.llm.secret_scan import Field


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Every pattern as it is worded, tried from each match's end on."""
    rules = [(0, "assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
             (1, "access", r"(AKIA[A-Z0-9]+)", 18), (2, "hex", r"([0-9a-f]+)", 16)]
    return [(m.start(), order, f"{name}:{m.start()}:{m.end()}") for order, name, rule, least in rules
            for m in re.finditer(rule, text, re.A) if len(m[1]) >= least]


def secret(rng: random.Random, alphabet: str = "0123456789abcdef", size: int = 40) -> str:
    return "".join(rng.choices(alphabet, k=size))


def made_up_texts(seed: int, count: int) -> dict[int, str]:
    """Prose, of which every third text holds a credential that is assigned to a known name."""
    rng = random.Random(seed)
    texts = {}
    for i in range(count):
        own = words(rng, rng.randrange(5, 60))
        if i % 3 == 0:
            own.insert(rng.randrange(len(own)), f'{rng.choice(["token", "Password", "api_key"])} = "{secret(rng)}"')
        texts[i] = " ".join(own)
    return texts


def test_patterns(spark):
    rng = random.Random(1)
    texts = made_up_texts(2, 60) | {
        100: None, 101: "", 102: " \n", 103: "é" * 9 + "secret:'abc=-/+_.xyz' AKIA" + "Z9" * 8, 104: "AKIAAKIA" + "A" * 9 + " AKIA" + "B" * 14,
        105: "token=short password=token=" + secret(rng), 106: "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop", 107: "f" * 15 + "g" + "f" * 16,
        108: "word " * 60_000 + "PASSWD: " + secret(rng)}
    found = {r.doc_id: r for r in secret_scan.scan_secrets(frame(spark, texts).selectExpr("*", "1 as spans")).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [s for _, _, s in sorted(plain_spans(text or ""))]
        row = found[i]
        assert [s for s in row.spans.split(",") if s and not s.startswith("learned")] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]


def test_other_names_are_learned(spark):
    """Held-out credentials in capitals, under names that no pattern knows."""
    rng = random.Random(3)
    docs, hidden = made_up_texts(4, 900), {}
    for i in range(1000, 1200):
        own, key = words(rng, 30), secret(rng, "0123456789ABCDEF")
        own.insert(rng.randrange(30), f'credential = "{key}"')
        docs[i] = " ".join(own)
        hidden[i] = f"learned:{docs[i].index(key)}:{docs[i].index(key) + 40}"
    spans = {r.doc_id: r.spans for r in secret_scan.scan_secrets(frame(spark, docs)).collect()}
    assert sum(spans[i] == s for i, s in hidden.items()) > 0.9 * len(hidden)
    assert sum("learned" in s for i, s in spans.items() if i not in hidden) < 10


@pytest.mark.parametrize("seed", range(4))
def test_best_tags(seed):
    rng = np.random.default_rng(seed)
    field = Field(np.zeros((1, 2)), rng.normal(0, 1.5, (3, 3)))
    first = np.array([0, 0, 6, 7, 7, 13])
    scores = np.concatenate([np.zeros((13, 1)), rng.normal(-3, 4, (13, 2))], 1)
    tags = field.decode(scores, first)
    for a, b in itertools.pairwise(first):
        value = lambda s: sum(scores[a + i, x] for i, x in enumerate(s)) + sum(field.change[p] for p in itertools.pairwise(s))
        assert value(tuple(tags[a:b])) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))))


def test_no_documents(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "x"), (4, "token: abcdefghijklmnop"), (4, "token: abcdefghijklmnop")]
    assert sorted(r.n_assign for r in secret_scan.scan_secrets(frame(spark, rows)).collect()) == [0, 1, 1]
