"""The pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import SCHEMA, frame, words

from qa_analytics.sources.tables import load_table


def test_stages(spark, sf_small, tmp_path):
    docs = load_table(spark, sf_small, "documents")
    columns, total = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        stage(spark, docs, sf_small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert docs.select("doc_id").distinct().join(before, "doc_id", "left_anti").count() == 0
        assert docs.select("doc_id").distinct().count() > total / 3
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.where("start = 0").count() == docs.count()


def test_no_documents(spark, sf_small):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0


def test_one_row_of_each_group_stays(spark, sf_small):
    """Rows without an id and rows that share one are documents of their own."""
    rng = random.Random(5)
    a, b, c, d = (" ".join(words(rng, 40)) for _ in range(4))
    rows = [(None, a), (None, b), (4, b), (3, b + " end"), (7, c), (7, c), (7, d), (None, None), (8, "")]
    got = corpus_pipeline.one_of_each_group(spark, frame(spark, rows), sf_small).collect()
    want = [(None, a), (3, b + " end"), (7, c), (7, d), (None, None), (8, "")]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(want, key=str)
