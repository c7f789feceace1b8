"""The eight typed dump tables, stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_TABLES = ("posts", "comments", "users", "votes", "badges", "tags",
               "post_links", "post_history")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table.  Callers select columns right away so that the
    scan reads only those (Body and Text stay out of report scans)."""
    return spark.read.parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str,
                names: tuple[str, ...] = DUMP_TABLES) -> dict[str, DataFrame]:
    return {n: load_table(spark, base_dir, n) for n in names}
