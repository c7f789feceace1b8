"""Daily vote counts per vote type while votes arrive as a stream.

There is deliberately no watermark: a vote that arrives long after newer
days have been counted still updates its own day.  Votes are de-duplicated
on Id in the streaming state, so copies in later batches add nothing.  The
count table is bounded by days times vote types (a few thousand rows a
decade), so every batch rewrites it whole; rewriting a batch after a
failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .common import prefer_rocksdb_state, run_available


def daily_vote_counts(votes: DataFrame) -> DataFrame:
    """Streaming ``(day, vote_type_id, votes)``; a NULL vote type counts as 0."""
    v = votes.select("Id", "CreationDate", "VoteTypeId").dropDuplicates(["Id"])
    return (v.groupBy(F.to_date("CreationDate").alias("day"),
                      F.coalesce("VoteTypeId", F.lit(0).cast("bigint")).alias("vote_type_id"))
            .agg(F.count(F.lit(1)).alias("votes")))


def run_daily_vote_counts(votes: DataFrame, checkpoint: str, target: str) -> StreamingQuery:
    prefer_rocksdb_state(votes.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(target)

    writer = (daily_vote_counts(votes).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return run_available(writer)


def read_daily_vote_counts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("day date, vote_type_id bigint, votes bigint").parquet(target)
