"""A keyed posts table that keeps the newest snapshot of every post.

The target is stored as Parquet partitioned by a hash bucket of ``Id``.
Merging a batch

1. finds the buckets the batch touches,
2. reads only those buckets of the target (partition pruning),
3. keeps, per Id, the newest copy among target and batch rows (latest
   ``LastActivityDate``, then higher ``Score``, ``CommentCount``,
   ``ViewCount``; a full-row tie-break makes the choice deterministic),
4. checkpoints the result to the shared checkpoint folder, which cuts the
   lineage back to the files about to be replaced, and
5. overwrites just those buckets (dynamic partition overwrite).

An older copy arriving later never wins, and merging the same batch twice
leaves the table as it was.  The work per merge is one shuffle on ``Id``
over the batch plus the touched buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.snapshots import snapshot_order
from ..session import ensure_checkpoint_dir

BUCKET = "id_bucket"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("Id")), F.lit(buckets)).cast("int")


def _newest(rows: DataFrame, columns: list[str]) -> DataFrame:
    tie_break = [F.col(c).asc_nulls_last() for c in columns if c not in ("Id",)]
    w = Window.partitionBy("Id").orderBy(*snapshot_order(), *tie_break)
    return (rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def merge_posts(spark: SparkSession, batch: DataFrame, target_path: str, buckets: int = 64) -> None:
    """Merge a batch of post snapshots into the keyed table at ``target_path``."""
    ensure_checkpoint_dir(spark)
    columns = batch.columns
    incoming = batch.where(F.col("Id").isNotNull()).withColumn(BUCKET, _bucket(buckets))
    if path_exists(spark, target_path):
        touched = incoming.select(BUCKET).distinct()
        current = (spark.read.parquet(target_path)
                   .join(touched, BUCKET, "left_semi")
                   .select(*columns, BUCKET))
        incoming = incoming.unionByName(current)
    merged = _newest(incoming, columns).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target_path))


def read_posts(spark: SparkSession, target_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target_path).select(*columns)
