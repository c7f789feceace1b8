"""Exporting a table as delimited text and JSON Lines, and proving the round trip.

Text columns of the dump hold quotes, ``&``, ``<``, LF, CRLF, U+001E and
leading or trailing blanks, so the CSV writer quotes every value, keeps
blanks, and the reader reads multi-line records back under the stored
schema.  The proof is a multiset difference (``exceptAll``) between the
stored rows and the rows read back: a distributed hash aggregate over both
sides, so it holds at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .dump_etl import read_csv, read_jsonl, write_csv, write_jsonl


def _empty_as_null(df: DataFrame) -> DataFrame:
    """CSV cannot tell an empty string from NULL in every reader; compare both as NULL."""
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def round_trip(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as CSV and JSON Lines under ``out_dir``, read both back,
    and report ``(format, rows, mismatched)`` per format.

    ``rows`` is the number of rows read back; ``mismatched`` the number of
    stored rows with no equal row read back, counted as a multiset.
    """
    ddl = df.schema.toDDL()
    csv_path, json_path = f"{out_dir}/csv", f"{out_dir}/jsonl"
    write_csv(df, csv_path, partition_by_site=False)
    write_jsonl(df, json_path, partition_by_site=False)
    csv_back = read_csv(spark, csv_path, ddl)
    json_back = read_jsonl(spark, json_path, ddl)
    reports = []
    for fmt, back, stored in (("csv", _empty_as_null(csv_back), _empty_as_null(df)),
                              ("jsonl", json_back, df)):
        missing = stored.exceptAll(back).agg(F.count(F.lit(1)).alias("mismatched"))
        read = back.agg(F.count(F.lit(1)).alias("rows"), F.lit(fmt).alias("format"))
        # Both sides are one-row aggregates; the join on the constant key pairs them.
        reports.append(read.join(missing.withColumn("format", F.lit(fmt)), "format")
                       .select("format", "rows", "mismatched"))
    return reports[0].unionByName(reports[1])
