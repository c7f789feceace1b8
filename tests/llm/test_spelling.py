"""Spelling variants against all pairs of words.  All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from corpus import frame

from qa_analytics.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def brute_force(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    root = {}
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_words(seed: int) -> list[str]:
    rng = random.Random(seed)
    letters, words = "abceéÿ", []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randrange(4, 10)))
        count = rng.choice([64, 100])
        while count and word:
            words += [word] * count
            at, count = rng.randrange(len(word)), count // rng.choice([2, 3])
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
    return words + ["aaaaa"] * 3 + ["aaaaaa"] * 6 + ["aaaaaaa"] * 12 + ["abcde"] * 5 + ["edcba"] * 50


def test_forms(spark):
    words = made_up_words(3)
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, None, ""]], "word string, n int").repartition(4)
    found = spelling.spelling_forms(rows).collect()
    assert {tuple(r) for r in found} == brute_force(words)
    assert len(found) == len({r.word for r in found})
    assert max(r.n_near for r in found) > 3


def test_words_of_texts(spark):
    texts = {1: "Straße STRASSE d'Écoles x²y abcd\nabcdefà4Ünique×", 2: None, 3: "", 4: " \t ", 5: "Long" * 40_000}
    found = {(r.doc_id, r.word) for r in spelling.text_words(frame(spark, texts)).collect()}
    assert found == {(1, "straße"), (1, "strasse"), (1, "Écoles"), (1, "abcdefà"), (1, "Ünique×"), (5, "long" * 40_000)}


def test_no_words(spark):
    assert spelling.spelling_forms(spelling.text_words(frame(spark, {1: None, 2: "to be"}))).count() == 0


def test_signatures_are_not_broadcast(spark, tmp_path, capsys):
    # The stored words are small, their signatures many times larger.
    rows = spark.createDataFrame([("letter", 3), ("latter", 9)], "word string, n long")
    rows.write.parquet(str(tmp_path / "words"))
    near = spelling.near_words(spark.read.parquet(str(tmp_path / "words")))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in near.collect()} == {("letter", 3, "latter", 9), ("latter", 9, "letter", 3)}
