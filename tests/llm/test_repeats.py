"""Removal of repeated passages and strings against a plain set of seen windows."""

from __future__ import annotations

import hashlib

import pytest
from corpus import SCHEMA, WORD, frame, settles, shuffle_files, with_repeats, words

from qa_analytics.llm import substring_dedup, suffix_dedup
from qa_analytics.llm.repeats import repeated_segments
from qa_analytics.llm.rows import keyed_rows


def first_seen(texts: dict[int, list], window: int) -> dict[int, list[bool]]:
    """For each document, which symbols a window covers that occurs earlier."""
    seen, gone = set(), {}
    for i in sorted(texts):
        own = texts[i]
        gone[i] = [False] * len(own)
        for at in range(len(own) - window + 1):
            key = tuple(own[at:at + window])
            if key in seen:
                gone[i][at:at + window] = [True] * window
            seen.add(key)
    return gone


def expected_words(texts: dict) -> set[tuple]:
    split = {i: WORD.findall(t or "") for i, t in texts.items()}
    return {(i, len(split[i]), sum(gone), " ".join(w for w, g in zip(split[i], gone) if not g))
            for i, gone in first_seen(split, 20).items()}


def expected_bytes(texts: dict) -> set[tuple]:
    data = {i: list((t or "").encode()) for i, t in texts.items()}
    return {(i, len(data[i]), sum(gone), sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone)),
             hashlib.sha256(bytes(b for b, g in zip(data[i], gone) if not g)).hexdigest())
            for i, gone in first_seen(data, 100).items()}


@pytest.mark.parametrize("search_bytes", [substring_dedup.SEARCH_BYTES, 3000])
def test_passages(spark, monkeypatch, search_bytes):
    monkeypatch.setattr(substring_dedup, "SEARCH_BYTES", search_bytes)
    texts = with_repeats(1)
    got = {tuple(r) for r in substring_dedup.deduplicated(frame(spark, texts)).collect()}
    assert got == expected_words(texts)


@pytest.mark.parametrize("shard_bytes", [suffix_dedup.SHARD_BYTES, 3000])
def test_strings(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    texts = with_repeats(2)
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in suffix_dedup.deduplicated(frame(spark, texts)).collect()}
    assert got == expected_bytes(texts)


def test_passage_in_most_documents(spark, monkeypatch):
    """One passage that fills several searches is still found everywhere but in its first place."""
    import random

    monkeypatch.setattr(substring_dedup, "SEARCH_BYTES", 4000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 4000)
    rng = random.Random(3)
    shared = words(rng, 30)
    texts = {i: " ".join([*words(rng, rng.randrange(9)), *shared, *words(rng, rng.randrange(9))]) for i in range(200)}
    docs = frame(spark, texts)
    assert {tuple(r) for r in substring_dedup.deduplicated(docs).collect()} == expected_words(texts)
    got = {(r.doc_id, r.n_removed) for r in suffix_dedup.deduplicated(docs).collect()}
    assert got == {(i, removed) for i, _, removed, _, _ in expected_bytes(texts)}


def test_equal_segments_are_sorted_once(monkeypatch):
    """Of many copies only the first is searched; the others go as a whole."""
    import random

    import pyarrow as pa

    text = " ".join(words(random.Random(6), 40)).encode()
    rows = [{"anchor": 1, "doc_id": i, "row_key": i, "start": 5 * i, "segment": text} for i in range(50)]
    rows.append({"anchor": 2, "doc_id": 3, "row_key": 3, "start": 900, "segment": text[::-1]})
    sizes, plain = [], suffix_dedup.suffix_array
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda t: sizes.append(len(t)) or plain(t))
    found = suffix_dedup._search()(pa.Table.from_pylist(rows))
    assert [tuple(r.values()) for r in found.to_pylist()] == [(i, 5 * i, 5 * i + len(text)) for i in range(1, 50)]
    assert sum(sizes) < 3 * len(text)


def test_counts_are_off_the_disk_before_segments_are_cut(spark):
    rows = keyed_rows(frame(spark, with_repeats(1)))
    before = shuffle_files(spark)
    repeated_segments(rows, suffix_dedup.BYTES)
    assert settles(lambda: shuffle_files(spark) <= before)


def test_cut_texts_keep_their_layout(spark):
    import random

    rng = random.Random(4)
    shared = " ".join(words(rng, 25))
    texts = [(1, f"one\n{shared}\nend"), (2, f"two\n\n{shared} tail  x"), (3, shared), (4, None), (5, ""), (None, "no id"),
             (6, "a b"), (6, "a b")]
    docs = frame(spark, texts).selectExpr("*", "doc_id as _id", "'mine' as _ranges", "1 as starts")
    cut = substring_dedup.without_passages(docs)
    assert cut.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text, r.n_chars, r._ranges) for r in cut.collect() if r.text is not None)
    want = [(0, "no id"), (1, texts[0][1]), (2, "two\n\ntail  x"), (5, ""), (6, "a b"), (6, "a b")]
    assert got == [(i, t, len(t), "mine") for i, t in want]


def test_rows_without_an_id_of_their_own(spark):
    """Only the row that repeats a passage loses it, and of equal rows all but one do."""
    import random

    rng = random.Random(5)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    for i in (None, 7):
        twice = " ".join([*a[:30], *a[:30]])
        texts = [(i, twice), (i, " ".join(b)), (i, " ".join(c)), (i, " ".join(c)), (9, " ".join(d))]
        docs = frame(spark, texts)
        want = sorted([" ".join(a[:30]), " ".join(b), " ".join(c), " ".join(d)])
        assert sorted(r.kept_text for r in substring_dedup.deduplicated(docs).collect() if r.kept_text) == want
        assert sorted(r.text.strip() for r in substring_dedup.without_passages(docs).collect()) == want
        kept = sorted(bytes(r.kept).decode().strip() for r in suffix_dedup.deduplicated(docs).collect() if r.n_removed < r.n_bytes)
        assert len(kept) == 4 and {" ".join(b), " ".join(c), " ".join(d)} < set(kept)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.deduplicated(none).count() == 0
    assert substring_dedup.without_passages(none).count() == 0
    assert suffix_dedup.deduplicated(none).count() == 0
