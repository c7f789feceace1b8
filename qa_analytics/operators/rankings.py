"""Top-k reports with ties at the cut kept.

``rank() <= k`` is planned by Spark as a group limit: each map task keeps
only its own top rows (ties included) before the shuffle, so the final
window sees a bounded number of rows per group however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..functions.labels import post_type
from ..functions.measures import count_if, sum_or_zero, year
from ..functions.snapshots import latest_posts
from ..functions.tags import tag_array, tag_pairs
from .joins import flag_accepted


def top_answerers_per_year(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per answer year, the users who wrote the most answers (ties kept)."""
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate",
                                  "AcceptedAnswerId", "OwnerUserId"])
    a = (flag_accepted(latest, ["OwnerUserId"])
         .where(F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull()))
    per_user = (a.groupBy(year("CreationDate").alias("year"), "OwnerUserId")
                .agg(F.count("*").alias("answers"), count_if(F.col("is_accepted")).alias("accepted")))
    w = Window.partitionBy("year").orderBy(F.col("answers").desc())
    return (per_user.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_commented_posts(comments: DataFrame, posts: DataFrame, k: int = 20) -> DataFrame:
    """The stored posts with the most distinct comments (ties kept)."""
    counts = comments.groupBy("PostId").agg(F.count_distinct("Id").alias("comments"))
    p = latest_posts(posts, ["Id", "PostTypeId"])
    joined = counts.join(p, counts["PostId"] == p["Id"])
    w = Window.orderBy(F.col("comments").desc())
    return (joined.select("PostId", post_type("PostTypeId").alias("post_type"), "comments")
            .withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def question_tags(posts: DataFrame) -> DataFrame:
    """(question Id, CreationDate, AcceptedAnswerId, tags array) for questions."""
    q = latest_posts(posts, ["Id", "PostTypeId", "CreationDate", "AcceptedAnswerId", "Tags"])
    return (q.where(F.col("PostTypeId") == 1)
            .select("Id", "CreationDate", "AcceptedAnswerId", tag_array("Tags").alias("tags")))


def related_tag_pairs(posts: DataFrame, k: int = 100) -> DataFrame:
    """The tag pairs found together on the most questions (ties kept)."""
    pairs = (question_tags(posts)
             .select("Id", F.explode(tag_pairs(F.col("tags"))).alias("p"))
             .select("Id", "p.tag_a", "p.tag_b"))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("questions"))
    w = Window.orderBy(F.col("questions").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def tag_usage_per_year(posts: DataFrame) -> DataFrame:
    """Per question year and tag: questions, the answer rows they drew, and
    how many were accepted.  Answers are counted per question first, so the
    join to questions is one-to-one; hot tags are absorbed by the partial
    aggregate of the final group-by."""
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId"])
    answers = (latest.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
               .groupBy(F.col("ParentId").alias("_qid")).agg(F.count("*").alias("_answers")))
    q = question_tags(posts).where(F.col("CreationDate").isNotNull())
    q = q.join(answers, q["Id"] == answers["_qid"], "left")
    exploded = q.select(year("CreationDate").alias("year"), F.explode("tags").alias("tag"),
                        F.coalesce("_answers", F.lit(0)).alias("_answers"), "AcceptedAnswerId")
    return (exploded.groupBy("year", "tag")
            .agg(F.count("*").alias("questions"), F.sum("_answers").cast("bigint").alias("answers"),
                 F.count("AcceptedAnswerId").alias("accepted")))


def tag_experts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the users whose answers earned the highest total score (ties kept).

    An answer counts for each tag of its question; users whose total is not
    above zero are left out.  Answers are summed per question and user before tags multiply them.
    """
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "OwnerUserId", "Score"])
    q = question_tags(posts)
    accepted = q.select(F.col("Id").alias("ParentId"), F.col("AcceptedAnswerId").alias("Id"), F.lit(1).alias("_accepted"))
    answers = (latest.where((F.col("PostTypeId") == 2) & F.col("OwnerUserId").isNotNull())
               .join(accepted, ["Id", "ParentId"], "left")
               .groupBy("ParentId", "OwnerUserId")
               .agg(F.count("*").alias("_answers"), sum_or_zero(F.col("Score")).alias("_score"),
                    F.count("_accepted").alias("_accepted")))
    per_user = (answers.join(q.select("Id", "tags"), same_key(F.col("ParentId"), F.col("Id")))
                .select(F.explode("tags").alias("tag"), "OwnerUserId", "_answers", "_score", "_accepted")
                .groupBy("tag", "OwnerUserId")
                .agg(F.sum("_answers").alias("answers"), F.sum("_score").alias("score"),
                     F.sum("_accepted").alias("accepted"))
                .where(F.col("score") > 0))
    w = Window.partitionBy("tag").orderBy(F.col("score").desc())
    return per_user.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
