"""The latest body revision of every post, kept current from a history stream.

Each micro-batch is reduced to one newest revision per post, then merged
into a keyed Parquet table partitioned by a hash bucket of ``PostId``:
only the buckets the batch touches are read and rewritten (dynamic
partition overwrite), after a checkpoint that cuts the lineage back to the
files being replaced.  The newest revision is the one with the latest
``CreationDate`` (ties: larger ``Id``), so a revision that arrives late but
is dated earlier never replaces a newer one, and replaying a batch after a
failure leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.revisions import body_revisions, newest_revision
from ..plans.upsert import path_exists
from ..session import ensure_checkpoint_dir
from .common import run_available

BUCKET = "post_bucket"
COLUMNS = ["PostId", "revision_id", "revised_at", "body"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("PostId")), F.lit(buckets)).cast("int")


def merge_revisions(spark: SparkSession, winners: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge ``(PostId, revision_id, revised_at, body)`` rows into the keyed table."""
    ensure_checkpoint_dir(spark)
    incoming = winners.select(*COLUMNS).withColumn(BUCKET, _bucket(buckets))
    if path_exists(spark, target):
        touched = incoming.select(BUCKET).distinct()
        current = (spark.read.parquet(target).join(touched, BUCKET, "left_semi")
                   .select(*COLUMNS, BUCKET))
        incoming = incoming.unionByName(current)
    best = F.max_by(F.struct("revision_id", "revised_at", "body", BUCKET),
                    F.struct("revised_at", "revision_id"))
    merged = (incoming.groupBy("PostId").agg(best.alias("_r"))
              .select("PostId", "_r.revision_id", "_r.revised_at", "_r.body", f"_r.{BUCKET}")
              .checkpoint())
    if merged.isEmpty():
        return
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target))


def run_latest_revisions(post_history: DataFrame, checkpoint: str, target: str,
                         buckets: int = 64) -> StreamingQuery:
    """Bring the keyed table at ``target`` up to date with the history so far."""
    spark = post_history.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_revisions(spark, newest_revision(body_revisions(batch)), target, buckets)

    writer = (post_history.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return run_available(writer)


def read_latest_revisions(spark: SparkSession, target: str) -> DataFrame:
    schema = f"PostId bigint, revision_id bigint, revised_at timestamp_ntz, body string, {BUCKET} int"
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema).select(*COLUMNS)
    return spark.read.schema(schema).parquet(target).select(*COLUMNS)
