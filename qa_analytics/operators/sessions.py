"""Activity sessions: bursts of a user's posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import micros_between
from ..functions.snapshots import distinct_rows, latest_posts


def user_events(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(user_id, at, is_post) for every post (newest snapshot) and distinct comment."""
    p = (latest_posts(posts, ["Id", "CreationDate", "OwnerUserId"])
         .where(F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull())
         .select(F.col("OwnerUserId").alias("user_id"), F.col("CreationDate").alias("at"),
                 F.lit(1).alias("is_post")))
    c = (distinct_rows(comments, ["Id", "UserId", "CreationDate"])
         .where(F.col("UserId").isNotNull() & F.col("CreationDate").isNotNull())
         .select(F.col("UserId").alias("user_id"), F.col("CreationDate").alias("at"),
                 F.lit(0).alias("is_post")))
    return p.unionByName(c)


def activity_sessions(posts: DataFrame, comments: DataFrame, gap_minutes: int = 30,
                      day_buckets: int = 1) -> DataFrame:
    """Split each user's events into sessions separated by more than
    ``gap_minutes`` of silence (a gap of exactly ``gap_minutes`` continues).

    Events are first reduced to (user, time, posts, comments) so that
    simultaneous events cost one row.  Sessions are then cut in two levels
    so a hot user (the housekeeping account may own a third of all rows) is
    not one task: within each (user, day) partition a window marks session
    starts and folds events into partial sessions; the partial sessions --
    far fewer rows -- are chained across day boundaries by a second window
    over (user) that merges a partial session into the previous one when the
    gap between them is within the limit.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = (user_events(posts, comments).groupBy("user_id", "at")
          .agg(F.sum("is_post").alias("posts"), F.sum(1 - F.col("is_post")).alias("comments")))
    ev = ev.withColumn("day", F.to_date("at"))
    w = Window.partitionBy("user_id", "day").orderBy("at")
    prev = F.lag("at").over(w)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (micros_between(prev, "at") > gap), 1).otherwise(0))
    ev = ev.withColumn("_part", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    parts = (ev.groupBy("user_id", "day", "_part")
             .agg(F.min("at").alias("start"), F.max("at").alias("end"),
                  F.sum("posts").alias("posts"), F.sum("comments").alias("comments")))
    wu = Window.partitionBy("user_id").orderBy("start")
    prev_end = F.lag("end").over(wu)
    parts = parts.withColumn(
        "_new", F.when(prev_end.isNull() | (micros_between(prev_end, "start") > gap), 1).otherwise(0))
    parts = parts.withColumn("_session", F.sum("_new").over(wu.rowsBetween(Window.unboundedPreceding, 0)))
    return (parts.groupBy("user_id", "_session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("posts").cast("bigint").alias("posts"),
                 F.sum("comments").cast("bigint").alias("comments"))
            .select("user_id", "session_start", "session_end",
                    (F.col("posts") + F.col("comments")).alias("events"), "posts", "comments"))
