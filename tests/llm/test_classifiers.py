"""Language identification and toxicity scores on texts whose labels are known."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import SCHEMA, frame
from pyspark.sql import functions as F

from qa_analytics.llm import language_id
from qa_analytics.llm.language_id import identify_languages
from qa_analytics.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from qa_analytics.sources.tables import load_table

#: Two invented languages.
SYLLABLES = {"xa": ["ka", "ro", "min", "tu"], "xb": ["schl", "üb", "ert", "en"]}


def sentence(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n))


def test_languages_by_text_markup_and_host(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        true = "xa" if i % 2 else "xb"
        declared = true if i % 10 else ("xb" if i % 4 else "xa")
        rows.append((i, sentence(rng, true, 30), declared, f"{true}.example", 0))
    # Too little text to tell: the host decides.
    rows += [(1000, "9a", None, "xa.example", 0), (1001, "9a", None, "xb.example", 0)]
    rows += [(1002, None, "xa", "xa.example", 0), (1003, "12 34", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' as _host", "5 as language")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(got[i].language == ("xa" if i % 2 else "xb") and got[i].kept for i in range(400))
    assert (got[1000].language, got[1001].language) == ("xa", "xb")
    assert not got[1002].kept and not got[1003].kept
    assert {r._host for r in got.values()} == {"mine"}


def test_every_declared_text_counts(spark):
    """Twelve of 11,012 rows hold a made-up word of their own, and the model knows the letters of each."""
    odd = [f"{a}{b}{a}" for a in "qxyz" for b in "jvw"]
    texts = ["kamin"] * 11_000 + odd
    names, model, _ = language_id.fit_text_model(frame(spark, list(enumerate(texts))), F.lit("xa"))
    codes, _, _ = language_id._triples(pa.array(odd))
    assert names == ["xa"] and len(codes) == 12
    assert (model[codes, 0] > model.min() + 1).all()


def test_rare_languages_are_known(spark):
    """A language that six of 600 rows declare is told apart."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, "xb" if i % 100 == 0 else "xa", 30), "xb" if i % 100 == 0 else "xa", None, 0) for i in range(600)]
    rows.append((1000, sentence(rng, "xb", 30), None, None, 0))
    got = {r.doc_id: r.language for r in identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, language in got.items() if language == "xb"} == {0, 100, 200, 300, 400, 500, 1000}


def test_unknown_languages_are_rejected(spark):
    """Made-up letter junk and a language that no row declares have no name."""
    rng = random.Random(4)
    rows = [(i, sentence(rng, "xa" if i % 2 else "xb", 30), "xa" if i % 2 else "xb", None, 0) for i in range(200)]
    rows += [(1000 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)), None, None, 0) for i in range(20)]
    rows += [(2000, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", None, None, 0)]
    got = identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(200))
    assert all(r.language is None for r in got if r.doc_id >= 1000)


def test_languages_of_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert identify_languages(none).count() == 0
    same = identify_languages(frame(spark, [(None, "word"), (None, "word"), (1, "")])).collect()
    assert len(same) == 3


def test_pairs_of_terms_count_more_than_each_alone(spark):
    """Made-up texts are labelled only where two marker words meet, which no sum of word weights can express."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(3000):
        kind = i % 4
        marks = [[], ["zorg"], ["blin"], ["zorg", "blin"]][kind]
        text = [*(f"w{rng.randrange(50)}" for _ in range(8)), *marks]
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(kind == 3)))
    docs, marked = frame(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(docs, marked.where("doc_id < 2400"))
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = np.mean([(score[i] >= 0.5) == (label == 1) for i, label in labels[2400:]])
    assert right > 0.97


def test_toxicity_of_held_out_documents(spark, data_root):
    sf_large = f"{data_root}/sf0.1"  # the smaller tables hold out fewer than ten toxic documents
    labels = {r.doc_id: r.toxic for r in load_table(spark, sf_large, "labels").collect()}
    rows = [r for r in document_toxicity(spark, sf_large).collect() if r.held_out and labels.get(r.doc_id) is not None]
    bad, good = ([r.score for r in rows if labels[r.doc_id] == k] for k in (1, 0))
    wins = np.mean([(b > g) + (b == g) / 2 for b in bad for g in good])
    assert wins > 0.9


def test_toxicity_without_labels(spark):
    docs = frame(spark, {1: None, 2: "", 3: "word"})
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score < 0.5 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(spark.createDataFrame([], SCHEMA), model).count() == 0


@pytest.mark.parametrize("text", ["", None])
def test_empty_texts_have_a_score(spark, text):
    docs = frame(spark, {i: "bad one" if i % 2 else "fine" for i in range(60)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert 0 <= score_toxicity(frame(spark, {1: text}), model).first().score <= 1


def test_words_that_are_neutral_alone(spark):
    """The label depends on one of two made-up words without the other, so neither tells anything by itself."""
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(3000):
        one, two = rng.random() < 0.5, rng.random() < 0.5
        text = [f"w{rng.randrange(60)}" for _ in range(12)] + ["plonk"] * one + ["zarf"] * two
        rows.append((i, " ".join(rng.sample(text, len(text))), "en", "s", 0))
        labels.append((i, int(one != two)))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_toxicity(docs, spark.createDataFrame(labels[:2000], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == toxic for i, toxic in labels[2000:]) > 950


def test_missing_hosts_say_nothing(spark):
    """Many texts of one language without a host don't sway another one without a host."""
    rng = random.Random(13)
    rows = [(i, sentence(rng, "xa" if i % 2 else "xb", 30), "xa" if i % 2 else "xb", None, 0) for i in range(200)]
    more = [(1000 + i, sentence(rng, "xa", 30), None, None, 0) for i in range(400)]
    short = (5000, "9a", None, None, 0)
    language = lambda given: next(r.language for r in identify_languages(spark.createDataFrame(given, SCHEMA)).collect() if r.doc_id == 5000)
    assert language([*rows, short]) == language([*rows, *more, short])


def test_terms_of_fitting_rows_are_no_python_objects(spark, monkeypatch):
    """The terms of all fitting rows would take the driver many times their size as lists of Python numbers."""
    docs = frame(spark, {i: "bad one" if i % 2 else "fine" for i in range(60)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    collected, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: collected.append(self.columns) or collect(self))
    model = fit_toxicity(docs, labels)
    assert len(model.terms) and not any("terms" in columns for columns in collected)
