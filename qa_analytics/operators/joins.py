"""The equi-joins the engagement reports are built on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..functions.labels import post_type
from ..functions.snapshots import distinct_rows, latest_posts


def post_types(posts: DataFrame) -> DataFrame:
    """(Id, post_type) for the newest snapshot of every stored post."""
    return (latest_posts(posts, ["Id", "PostTypeId"])
            .select("Id", post_type("PostTypeId").alias("post_type")))


def comments_with_post_type(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Each distinct comment with the type of the post it belongs to.

    A comment on a post that is not stored, or whose code has no label, gets
    ``Unknown``.  A post that draws very many comments makes one join partition
    large; AQE splits it at run time.
    """
    c = distinct_rows(comments, ["Id", "PostId", "CreationDate", "UserId"])
    p = post_types(posts).withColumnRenamed("Id", "_post_id")
    return (c.join(p, same_key(c["PostId"], p["_post_id"]), "left")
            .select("Id", "PostId", "CreationDate", "UserId",
                    F.coalesce("post_type", F.lit("Unknown")).alias("post_type")))


def posts_with_owner(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post (newest snapshot) whose owner is a stored user, with the
    owner's sign-up time.  Posts with NULL or unknown owners are dropped."""
    p = latest_posts(posts, ["Id", "PostTypeId", "CreationDate", "OwnerUserId"])
    u = users.select(F.col("Id").alias("_user_id"), F.col("CreationDate").alias("owner_created"))
    return (p.join(u, p["OwnerUserId"] == u["_user_id"], "inner")
            .select("Id", "PostTypeId", "CreationDate", "OwnerUserId", "owner_created"))


def accepted_answer_ids(latest: DataFrame) -> DataFrame:
    """Distinct AcceptedAnswerId values of the questions among ``latest``
    (newest post snapshots with PostTypeId and AcceptedAnswerId)."""
    return (latest.where((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull())
            .select(F.col("AcceptedAnswerId").alias("_accepted_id")).distinct())


def flag_accepted(latest: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The answers among ``latest`` with ``is_accepted``: true when some
    question names the answer as its AcceptedAnswerId.  Both sides come
    from the same snapshot selection, so the posts are shuffled once."""
    a = latest.where(F.col("PostTypeId") == 2)
    acc = accepted_answer_ids(latest)
    cols = ["Id", "ParentId", "CreationDate", *(extra or [])]
    return (a.join(acc, a["Id"] == acc["_accepted_id"], "left")
            .select(*cols, F.col("_accepted_id").isNotNull().alias("is_accepted")))


def answers_with_acceptance(posts: DataFrame) -> DataFrame:
    """Each answer with a flag: is it the accepted answer of some question?"""
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate", "AcceptedAnswerId"])
    return flag_accepted(latest)
