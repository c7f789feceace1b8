"""Spark's own XML source, for dump files whose layout or columns are unknown.

The line reader in :mod:`dump_xml` is the default: it splits a file across
tasks, checks each line against the row grammar and quarantines bad lines.
These readers serve files that do not keep one row per line, or whose
attributes are not known in advance.  Both infer the schema, which costs
one extra pass over the files, and both read a file in a single task,
since the XML source does not split files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_site(df: DataFrame) -> DataFrame:
    """Add ``site``: the name of the folder the file was read from."""
    return df.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("site"), "*")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``<row .../>`` elements with names and types inferred from the data.

    Attribute columns keep the source's ``_`` prefix (``_Id``, ``_PostId``);
    a record that does not parse lands in ``_corrupt_record``.
    """
    df = (spark.read.format("xml").option("rowTag", "row")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
          .load(path))
    return _with_site(df)


def read_generic(spark: SparkSession, path: str) -> DataFrame:
    """Rows of any dump file with bare attribute names and inferred types.

    Surrounding blanks in values are kept, as the dump writes them.
    """
    df = (spark.read.format("xml").option("rowTag", "row").option("attributePrefix", "")
          .option("ignoreSurroundingSpaces", "false")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
          .load(path))
    return _with_site(df)
