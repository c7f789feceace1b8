"""Joins on a key that half of all rows share are split over several tasks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from qa_analytics.operators import checks, graphs, joins, quantiles

SPLIT = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
         "spark.sql.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}


@pytest.fixture()
def eager_splits(spark):
    old = {k: spark.conf.get(k, None) for k in SPLIT}
    for k, v in SPLIT.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def hot_rows(spark, n=40_000):
    """Made-up rows, half of which name post 1."""
    at = F.lit(datetime(2020, 1, 1)).cast("timestamp_ntz")
    return spark.range(n, numPartitions=8).select(
        F.col("id").alias("Id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("PostId"),
        at.alias("CreationDate"), F.col("id").alias("UserId"))


def posts(spark, n=1000):
    at = F.lit(datetime(2021, 1, 1)).cast("timestamp_ntz")
    null = F.lit(None).cast("bigint")
    return spark.range(n).select(
        F.col("id").alias("Id"), F.lit(1).cast("bigint").alias("PostTypeId"), at.alias("CreationDate"),
        at.alias("LastActivityDate"), at.alias("LastEditDate"), null.alias("ParentId"),
        null.alias("Score"), null.alias("CommentCount"), null.alias("ViewCount"))


def test_comments_of_a_hot_post(spark, eager_splits):
    assert "skew=true" in final_plan(joins.comments_with_post_type(hot_rows(spark), posts(spark)))


def test_comments_older_than_a_hot_post(spark, eager_splits):
    found = checks.date_order_check(posts(spark), hot_rows(spark))
    assert "skew=true" in final_plan(found)
    assert found.where("check = 'comment_before_post'").count() == 20_000 + 500


def test_links_to_a_hot_post(spark, eager_splits):
    links = hot_rows(spark).select("Id", F.col("UserId").alias("PostId"), F.col("PostId").alias("RelatedPostId"),
                                   F.lit(3).cast("bigint").alias("LinkTypeId"))
    assert "skew=true" in final_plan(checks.link_types_summary(links, posts(spark)))


def test_star_around_a_hot_node(spark, eager_splits):
    edges = hot_rows(spark).select(F.col("PostId").alias("a"), (F.col("Id") + 100_000).alias("b"))
    assert "skew=true" in final_plan(graphs._large_star(edges))


def test_median_of_a_large_group(spark):
    values = spark.range(250_001).select(F.lit(2020).alias("year"), ((F.col("id") * 7919) % 250_001).alias("v"))
    small = spark.createDataFrame([(2021, 1), (2021, 4), (2022, None)], "year int, v long")
    found = quantiles.exact_median(values.unionByName(small), "year", "v").collect()
    assert {r["year"]: (r["n"], r["median"]) for r in found} == {2020: (250_001, 125_000.0), 2021: (2, 2.5)}


def test_ranks_that_do_not_settle(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (1, 3, 1)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError):
        graphs.pagerank(edges, max_iter=1)


def test_empty_child_tables_are_reported(spark, sf_small):
    from qa_analytics.sources.tables import load_tables

    tables = load_tables(spark, sf_small)
    tables["votes"] = tables["votes"].limit(0)
    found = {r["relationship"]: tuple(r)[1:] for r in checks.relationship_check(tables).collect()}
    assert len(found) == len(checks.RELATIONSHIPS)
    assert found["votes.PostId"] == found["votes.UserId"] == (0, 0, 0)
