"""Storage listings: archive sizes and unpacked site folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MB = 1048576
GB = 1073741824


def _size_bytes(size: str = "size"):
    """Archive size text (decimal digits, may exceed 32 bits) as bigint."""
    return F.trim(F.col(size)).try_cast("bigint")


def manifest_sizes(archives: DataFrame) -> DataFrame:
    """Archives that list a size, in megabytes rounded half-even to 2 places."""
    return (archives.where(F.col("size").isNotNull())
            .select("name", F.bround(_size_bytes() / F.lit(float(MB)), 2).alias("size_mb")))


def manifest_total_size(archives: DataFrame) -> DataFrame:
    """One row: archives with a size, their total bytes and gigabytes."""
    sized = archives.where(F.col("size").isNotNull()).select(_size_bytes().alias("b"))
    return sized.agg(F.count(F.lit(1)).alias("files"),
                     F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("total_bytes")) \
        .withColumn("total_gb", F.bround(F.col("total_bytes") / F.lit(float(GB)), 2))


def directory_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per folder directly under ``root``: files directly inside it, bytes, gigabytes.

    The listing uses the ``binaryFile`` source with only ``path`` and
    ``length`` selected, so file contents are never read; the listing itself
    is spread over tasks for large folder trees.
    """
    root = root.rstrip("/")
    parts = F.split(F.col("path"), "/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
             .load(f"{root}/*/*")
             .select("path", "length")
             # A glob match that is itself a folder is listed recursively; keep
             # only files whose grandparent is the root folder.
             .where(F.element_at(parts, -3) == F.lit(root.split("/")[-1])))
    site = F.element_at(parts, -2)
    return (files.groupBy(site.alias("site"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
            .withColumn("size_gb", F.col("bytes") / F.lit(float(GB))))
