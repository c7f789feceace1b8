"""Models: held-out accuracy of the accepted-answer model, shape of the factor model."""

from __future__ import annotations

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from qa_analytics import jobs
from qa_analytics.functions.snapshots import latest_posts
from qa_analytics.sources.tables import load_table


def test_accepted_answer_model_holds_out_and_ranks_well(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    pred = jobs.accepted_answer_model(spark, sf).cache()
    posts = load_table(spark, sf, "posts")
    questions = (latest_posts(posts, ["Id", "PostTypeId", "AcceptedAnswerId"])
                 .where(F.col("PostTypeId") == 1)
                 .select("Id", F.col("AcceptedAnswerId").isNotNull().cast("double").alias("label")))
    held = questions.where(F.pmod("Id", F.lit(5)) == 0)
    assert pred.count() == held.count() == pred.select("Id").distinct().count()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    scored = pred.join(held, "Id")
    assert scored.count() >= 500
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc >= 0.75, auc


def test_engagement_factors_are_ranked(spark, sf_mid):
    rows = jobs.engagement_factor_model(spark, sf_mid).collect()
    assert sorted(r.importance_rank for r in rows) == list(range(1, len(rows) + 1))
    assert len({r.factor for r in rows}) == len(rows) >= 10
    by_rank = sorted(rows, key=lambda r: r.importance_rank)
    sizes = [abs(r.coefficient) for r in by_rank]
    assert sizes == sorted(sizes, reverse=True)
    assert all(math.isfinite(r.coefficient) for r in rows)
    assert 0.0 <= rows[0].r2 <= 1.0
