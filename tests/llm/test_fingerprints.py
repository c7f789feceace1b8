"""Fingerprints: updates piece by piece, and the edited copies against a plain loop."""

from __future__ import annotations

import hashlib
import random

import pytest
from corpus import SCHEMA, frame, with_repeats, words

from qa_analytics.llm.fingerprints import combine, edited_fingerprints, fingerprint_texts, likeness


def test_paragraphs_can_be_added_removed_and_reordered():
    rng = random.Random(1)
    parts = [" ".join(words(rng, n)) for n in (0, 1, 5, 40)]
    whole, turned, *single = fingerprint_texts(["\n".join(parts), "\n".join(reversed(parts)), *parts])
    assert whole == turned
    total = single[0]
    for one in single[1:]:
        total = combine(total, one)
    assert total == whole
    assert combine(whole, single[3], -1) == fingerprint_texts(["\n".join(parts[:3])])[0]
    assert len(set(single)) == 4


def test_likeness_follows_the_shared_part():
    rng = random.Random(2)
    base = words(rng, 400)
    texts = [" ".join(base[:400 - n] + words(rng, n)) for n in (0, 0, 40, 200, 400)]
    prints = fingerprint_texts(texts)
    near = likeness([prints[0]] * 5, prints)
    assert near[0] == near[1] == 1
    assert near[2] > near[3] > near[4] and near[2] > 0.75 and near[4] < 0.4


@pytest.mark.parametrize("parts", [1, 5])
def test_edited_copies(spark, parts):
    texts = with_repeats(7)
    ids = sorted(texts)
    rows = {r.doc_id: r for r in edited_fingerprints(frame(spark, texts), parts).collect()}
    assert sorted(rows) == ids
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, after = texts[i] or "", texts[following] or ""
        n = len(text) // 4
        edited = text[:len(text) - n] + after[:n]
        own, changed, other = fingerprint_texts([text, edited, after])
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (own.hex(), changed.hex())
        assert (r.near_edited, r.near_next) == (likeness([own], [changed])[0], likeness([own], [other])[0])


def test_odd_rows(spark):
    docs = frame(spark, [(None, "a"), (None, None), (2, "b"), (2, "b")]).selectExpr("*", "1 as part", "2 as place", "3 as guest")
    rows = edited_fingerprints(docs, 3).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["2", "2", "None", "None"]
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA), 3).count() == 0
    assert [r.edited_sha256 for r in edited_fingerprints(frame(spark, {1: "abcd"}), 3).collect()] \
        == [hashlib.sha256(b"abca").hexdigest()]


def test_very_long_texts_stay_alike():
    same = "word " * 70_000
    prints = fingerprint_texts([same, same + "other", "quite different words here " * 20_000])
    near = likeness([prints[0]] * 2, prints[1:])
    assert near[0] > 0.99 and near[1] < 0.6
