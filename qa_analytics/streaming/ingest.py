"""Streaming ingestion of raw dump lines into the eight typed tables.

Lines are judged and parsed one by one, exactly as in the batch ETL, so a
micro-batch needs no state.  Each batch is parsed once (persisted for the
length of the batch) and then

* appends the good rows of every table under ``<out>/parquet/<table>/``,
* appends its bad lines to the quarantine ``<out>/quarantine/``,
* records the sites and files it saw in ``<out>/ingest_log/``,

all partitioned by ``site`` and ``batch_id``.  The writes use dynamic
partition overwrite, so if a batch is replayed after a failure it replaces
its own partitions instead of adding the rows a second time; together with
the query's checkpoint this gives every line exactly one load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.dump_etl import quarantine_dir, table_dir
from ..sources import dump_xml
from ..sources.tables import DUMP_TABLES
from .common import run_available


def ingest_log_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/ingest_log"


def _append(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("site", "batch_id").parquet(path))


def load_batch(parsed: DataFrame, out_dir: str, batch_id: int,
               tables: Iterable[str] = DUMP_TABLES) -> None:
    """Write one parsed micro-batch: typed rows, quarantine and file log."""
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    for table in tables:
        _append(dump_xml.typed_rows(parsed, table).select("*", tag), table_dir(out_dir, "parquet", table))
    _append(dump_xml.bad_lines(parsed).select("*", tag), quarantine_dir(out_dir))
    _append(parsed.groupBy("site", "file_name").agg(F.count(F.lit(1)).alias("lines")).select("*", tag),
            ingest_log_dir(out_dir))


def run_dump_ingest(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Ingest all dump lines that have arrived so far, then stop."""

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = dump_xml.parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_batch(parsed, out_dir, batch_id)
        finally:
            parsed.unpersist()

    writer = (lines.select("site", "file_name", "line_no", "line").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(load))
    return run_available(writer)


def ingested_row_counts(spark: SparkSession, out_dir: str,
                        tables: Iterable[str] = DUMP_TABLES) -> DataFrame:
    """``(site, table_name, rows)`` for every site seen, 0 for a file with no rows."""
    tables = tuple(tables)
    sites = (spark.read.schema("site string, file_name string, lines bigint, batch_id bigint")
             .parquet(ingest_log_dir(out_dir)).select("site").distinct())
    counts = None
    for table in tables:
        ddl = dump_xml.declared_schema_ddl(table) + ", batch_id bigint"
        c = (spark.read.schema(ddl).parquet(table_dir(out_dir, "parquet", table))
             .groupBy("site").agg(F.count(F.lit(1)).alias("rows"))
             .select("site", F.lit(table).alias("table_name"), "rows"))
        counts = c if counts is None else counts.unionByName(c)
    names = F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name")
    return (sites.select("site", names).join(counts, ["site", "table_name"], "left")
            .select("site", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
