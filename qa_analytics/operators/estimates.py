"""Estimates for very large sites: sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import UNKNOWN
from ..functions.measures import year
from ..functions.snapshots import latest_posts
from .joins import post_types


def approx_users_per_year(posts: DataFrame, comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct posters and commenters per year from HyperLogLog++ sketches
    (relative standard deviation ``rsd``).  Sketches merge map-side, so the
    shuffle carries one small sketch per year and task."""
    p = (latest_posts(posts, ["Id", "CreationDate", "OwnerUserId"])
         .where(F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull())
         .select(year("CreationDate").alias("year"), F.col("OwnerUserId").alias("poster"),
                 F.lit(None).cast("bigint").alias("commenter")))
    c = (comments.where(F.col("UserId").isNotNull() & F.col("CreationDate").isNotNull())
         .select(year("CreationDate").alias("year"), F.lit(None).cast("bigint").alias("poster"),
                 F.col("UserId").alias("commenter")))
    return (p.unionByName(c).groupBy("year")
            .agg(F.approx_count_distinct("poster", rsd).cast("double").alias("posters"),
                 F.approx_count_distinct("commenter", rsd).cast("double").alias("commenters")))


def bernoulli_keep(key: str, fraction: float, seed: int) -> "F.Column":
    """Keep a key with probability ``fraction``, decided by a seeded hash of
    the key: every copy of a row gets the same decision on any executor,
    and a retried task decides the same way."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sampled_comments_by_post_type(comments: DataFrame, posts: DataFrame, fraction: float = 0.1,
                                  seed: int = 17) -> DataFrame:
    """Comments per post type estimated from a Bernoulli sample of distinct
    comment Ids: sampled count and sampled / fraction."""
    s = (comments.where(bernoulli_keep("Id", fraction, seed))
         .groupBy("PostId").agg(F.count_distinct("Id").alias("n")))
    p = post_types(posts).withColumnRenamed("Id", "_pid")
    j = s.join(p, s["PostId"] == p["_pid"], "left").withColumn(
        "post_type", F.coalesce("post_type", F.lit(UNKNOWN)))
    return (j.groupBy("post_type").agg(F.sum("n").cast("bigint").alias("sampled"))
            .select("post_type", "sampled", (F.col("sampled") / F.lit(fraction)).alias("estimated")))
