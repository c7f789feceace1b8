"""Comparing sites loaded from their raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import ratio
from ..sources import dump_xml


def site_engagement_summary(lines: DataFrame) -> DataFrame:
    """Per site: questions, answers, comments, users, votes and comments per post.

    Rows repeated with the same Id count once within a site.  The four tables
    are parsed from one pass over the lines and counted together: every
    parsed row yields one ``(site, kind, Id)`` triple, and a single distinct
    aggregation per (site, kind) does the counting, so the plan has one
    shuffle whatever the number of tables.
    """
    parsed = dump_xml.parse_lines(lines.where(F.col("file_name").isin(
        "Posts.xml", "Comments.xml", "Users.xml", "Votes.xml")))
    rows = parsed.where(F.col("status") == "row")
    post_type = F.col("attrs")["PostTypeId"].cast("bigint")
    kind = (F.when(F.col("file_name") == "Posts.xml",
                   F.when(post_type == 1, "questions").when(post_type == 2, "answers"))
            .when(F.col("file_name") == "Comments.xml", "comments")
            .when(F.col("file_name") == "Users.xml", "users")
            .when(F.col("file_name") == "Votes.xml", "votes"))
    ids = (rows.select("site", kind.alias("kind"), F.col("attrs")["Id"].cast("bigint").alias("Id"))
           .where(F.col("kind").isNotNull() & F.col("Id").isNotNull())
           .distinct())
    counts = (ids.groupBy("site").agg(*[
        F.count(F.when(F.col("kind") == k, 1)).alias(k)
        for k in ("questions", "answers", "comments", "users", "votes")]))
    sites = lines.select("site").distinct()
    out = sites.join(counts, "site", "left").select(
        "site", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                  for k in ("questions", "answers", "comments", "users", "votes")])
    return out.withColumn("comments_per_post", ratio("comments", F.col("questions") + F.col("answers")))
