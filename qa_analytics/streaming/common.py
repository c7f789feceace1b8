"""Pieces shared by the streaming jobs: sources, state store choice, running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The de-duplication state of a large site holds one entry per row id;
    RocksDB keeps it on executor disk instead of the JVM heap.  The choice
    is recorded in the query's checkpoint on its first run.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                   ) -> DataFrame:
    """New Parquet files landing in ``path``, as a stream with a fixed schema.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in several batches instead of one huge one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything that has arrived so far, in as many batches as the
    source's limits give, then stop.  Progress is in the query's checkpoint,
    so a later call picks up exactly where this one ended."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
