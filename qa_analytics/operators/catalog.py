"""Reports on the site's badge and tag catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import BADGE_CLASSES, label
from ..functions.snapshots import latest_posts


def badge_name_counts(badges: DataFrame) -> DataFrame:
    """Awards and distinct holders per badge name, class and tag-based flag.

    A badge name can exist in more than one class (tag badges come in gold,
    silver and bronze), so the class is part of the key.  The distinct
    holder count is planned by Spark as an aggregation on (key, UserId)
    with a map-side partial step, so a badge that a third of all users hold
    is spread over as many tasks as its holders.
    """
    keys = [F.col("Name").alias("badge_name"), F.col("TagBased").alias("tag_based"),
            F.col("Class").alias("class")]
    agg = (badges.select("Id", "UserId", "Name", "Class", "TagBased", "Date")
           .groupBy(*keys)
           .agg(F.count("Id").alias("awards"), F.count_distinct("UserId").alias("holders"),
                F.min("Date").alias("first_awarded"), F.max("Date").alias("last_awarded")))
    return agg.select("badge_name", "tag_based", "class", label("class", BADGE_CLASSES).alias("class_label"),
                      "awards", "holders", "first_awarded", "last_awarded")


def tag_wiki_coverage(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tag: whether its excerpt and wiki posts are named and present, and
    when each was last edited (LastEditDate, else CreationDate, of the newest
    snapshot).

    Both post references are stacked into one (tag, kind, post) column so
    the posts table is joined once, not once per reference.
    """
    t = tags.select("Id", "TagName", "Count", "ExcerptPostId", "WikiPostId")
    refs = (t.select(F.col("Id").alias("_tag"),
                     F.expr("stack(2, 'excerpt', ExcerptPostId, 'wiki', WikiPostId) AS (_kind, _post)"))
            .where(F.col("_post").isNotNull()))
    p = latest_posts(posts, ["Id", "LastEditDate", "CreationDate"])
    p = p.select(F.col("Id").alias("_pid"), F.coalesce("LastEditDate", "CreationDate").alias("_edit"))
    found = (refs.join(p, refs["_post"] == p["_pid"])
             .groupBy("_tag")
             .agg(F.max(F.when(F.col("_kind") == "excerpt", F.col("_edit"))).alias("excerpt_last_edit"),
                  F.max(F.when(F.col("_kind") == "wiki", F.col("_edit"))).alias("wiki_last_edit"),
                  F.max(F.when(F.col("_kind") == "excerpt", F.lit(1))).alias("_ex"),
                  F.max(F.when(F.col("_kind") == "wiki", F.lit(1))).alias("_wk")))
    j = t.join(found, t["Id"] == found["_tag"], "left")
    return j.select(F.col("Id").alias("tag_id"), F.col("TagName").alias("tag_name"),
                    F.col("Count").alias("question_count"),
                    F.col("ExcerptPostId").alias("excerpt_post_id"), F.col("WikiPostId").alias("wiki_post_id"),
                    F.col("_ex").isNotNull().alias("has_excerpt"), F.col("_wk").isNotNull().alias("has_wiki"),
                    "excerpt_last_edit", "wiki_last_edit")
