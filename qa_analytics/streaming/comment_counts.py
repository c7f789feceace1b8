"""Running comment counts per post type while comments arrive as a stream.

Comments are de-duplicated on Id in the streaming state, so a copy of a
comment that arrives in a later batch adds nothing.  Each comment then gets
its post's type from the static posts table (newest snapshot per Id), and
the per-type counts are kept as a streaming aggregation.  The posts' types are
stored once a run, so that no batch looks for the newest snapshots again.  After every batch
the full count table (one row per type, so tiny) overwrites the result
folder: rewriting a batch after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import post_types
from ..session import fresh_dir
from .common import prefer_rocksdb_state, run_available


def comment_counts(comments: DataFrame, types: DataFrame) -> DataFrame:
    """Streaming ``(post_type, comments)`` from a comment stream and static ``types (Id, post_type)``."""
    c = comments.select("Id", "PostId").dropDuplicates(["Id"])
    # Merged, since a broadcast would send the types of all posts through the driver for every batch.
    p = types.withColumnRenamed("Id", "_post_id").hint("merge")
    return (c.join(p, c["PostId"] == p["_post_id"], "left")
            .groupBy(F.coalesce("post_type", F.lit("Unknown")).alias("post_type"))
            .agg(F.count(F.lit(1)).alias("comments")))


def run_comment_counts(comments: DataFrame, posts: DataFrame, checkpoint: str,
                       target: str) -> StreamingQuery:
    """Bring the count table at ``target`` up to date with all comments so far."""
    spark = comments.sparkSession
    prefer_rocksdb_state(spark)
    stored = f"{fresh_dir(spark, 'post-types')}/types"
    post_types(posts).write.parquet(stored)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A shuffle to one file; coalesce would put the counts' whole state into one task.
        batch.repartition(1).write.mode("overwrite").parquet(target)

    writer = (comment_counts(comments, spark.read.parquet(stored)).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return run_available(writer)


def read_comment_counts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("post_type string, comments bigint").parquet(target)
