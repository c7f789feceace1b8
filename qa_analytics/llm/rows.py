"""Keys for rows whose ids may be missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``(row_key, row)``: a number of its own for every row of ``docs``, and the row as a struct.

    The rows are stored with their numbers, so that every later read finds the same ones.
    """
    path = fresh_dir(docs.sparkSession, "rows")
    (docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row"))
     .write.mode("append").option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)
