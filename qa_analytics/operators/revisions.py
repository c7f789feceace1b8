"""The revisions of posts: the latest body, and every version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.snapshots import latest_posts

BODY_REVISION_TYPES = (2, 5, 8)  # Initial Body, Edit Body, Rollback Body


def body_revisions(post_history: DataFrame) -> DataFrame:
    """Body revisions: history rows of the body types that carry text."""
    return (post_history.where(F.col("PostHistoryTypeId").isin(*BODY_REVISION_TYPES)
                               & F.col("Text").isNotNull() & F.col("PostId").isNotNull())
            .select("PostId", "Id", "CreationDate", "Text"))


def newest_revision(revisions: DataFrame) -> DataFrame:
    """Per PostId the revision with the latest CreationDate (ties: larger Id).

    ``max_by`` aggregates partially on the map side, so a post with
    thousands of revisions contributes one row per task to the shuffle.
    Repeated rows are harmless: they carry the same ordering key and text.
    """
    keys = ["site", "PostId"] if "site" in revisions.columns else ["PostId"]
    best = F.max_by(F.struct("Id", "CreationDate", "Text"), F.struct("CreationDate", "Id"))
    return (revisions.groupBy(*keys).agg(best.alias("_r"))
            .select(*keys, F.col("_r.Id").alias("revision_id"),
                    F.col("_r.CreationDate").alias("revised_at"), F.col("_r.Text").alias("body")))


def latest_revisions(post_history: DataFrame, posts: DataFrame) -> DataFrame:
    """Latest body per post and whether the stored post Body equals it."""
    rev = newest_revision(body_revisions(post_history))
    p = latest_posts(posts, ["Id", "Body"]).select(F.col("Id").alias("_pid"), F.col("Body").alias("_stored"))
    j = rev.join(p, rev["PostId"] == p["_pid"], "left")
    same = F.when(F.col("_stored").isNotNull(), F.col("_stored") == F.col("body"))
    return j.select("PostId", "revision_id", "revised_at", "body", same.alias("matches_post"))


# History types that set a post's title, body and tags: initial, edited and rolled back.
VERSIONED = {"title": (1, 4, 7), "body": BODY_REVISION_TYPES, "tags": (3, 6, 9)}


def post_versions(post_history: DataFrame) -> DataFrame:
    """Every version of each post: its title, body and tags, and from when to when they stood so.

    The rows of one revision share a RevisionGUID; a row without one is a revision by itself.  A
    revision sets some of the texts, the larger Id last if one is set twice, and the others carry over
    from the version before.  Repeated rows change nothing, since the texts are picked by ``max_by``.
    """
    keys = ["site", "PostId"] if "site" in post_history.columns else ["PostId"]
    kind = F.col("PostHistoryTypeId")
    rows = post_history.where(kind.isin([t for types in VERSIONED.values() for t in types])
                              & F.col("PostId").isNotNull() & F.col("Text").isNotNull())
    alone = F.when(F.col("RevisionGUID").isNull(), F.col("Id")).alias("alone")
    revisions = rows.groupBy(*keys, "RevisionGUID", alone).agg(
        F.min("CreationDate").alias("revised_at"), F.min("Id").alias("first_id"),
        *[F.max_by("Text", F.when(kind.isin(*types), F.col("Id"))).alias(name) for name, types in VERSIONED.items()])
    order = Window.partitionBy(*keys).orderBy("revised_at", "first_id")
    return revisions.select(
        *keys, F.row_number().over(order).alias("version"), "revised_at", F.lead("revised_at").over(order).alias("valid_until"),
        *[F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(name)
          for name in VERSIONED])
