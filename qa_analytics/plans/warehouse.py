"""Loading the typed dump tables into catalog tables.

Each table becomes a managed table of the same name in one database, with
its stored columns and types, so reports can be written in SQL against
``<database>.posts`` and so on.  Writes overwrite: a rerun replaces a table,
it never appends to it.

:func:`load_by_year` stores the tables in partitions by calendar year instead, and
:func:`create_views` puts SQL views over loaded tables that show each record once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snapshots import SNAPSHOT_ORDER
from ..sources.dump_xml import FILLED, LABELLED

#: The column that dates a table's rows; a table without one belongs to no year.
DATE_COLUMNS = {"posts": "CreationDate", "comments": "CreationDate", "users": "CreationDate", "votes": "CreationDate",
                "badges": "Date", "post_links": "CreationDate", "post_history": "CreationDate"}
VIEW_PREFIX = "current_"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def load_catalog_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str) -> None:
    """Write every table as ``database.name`` (Parquet, overwrite)."""
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")


def catalog_summary(spark: SparkSession, names: list[str], database: str) -> DataFrame:
    """``(table_name, rows, columns)`` read back from the catalog by name."""
    parts = [spark.table(f"`{database}`.`{n}`")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows",
                     F.lit(len(spark.table(f"`{database}`.`{n}`").columns)).cast("bigint").alias("columns"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_load(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                   location: str | None = None) -> DataFrame:
    ensure_database(spark, database, location)
    load_catalog_tables(spark, tables, database)
    return catalog_summary(spark, list(tables), database)


def load_by_year(spark: SparkSession, tables: Mapping[str, DataFrame], database: str) -> None:
    """Write every table as ``database.name``, partitioned by ``year``.

    Rebalancing gathers a year's rows in as few tasks as the session's advisory partition size
    allows, and splits large years: few files a year, none of them huge.  Rows without a
    date are stored under the NULL year.
    """
    for name, df in tables.items():
        date = F.year(DATE_COLUMNS[name]) if name in DATE_COLUMNS else F.lit(None)
        (df.withColumn("year", date.cast("int")).hint("rebalance", "year")
         .write.mode("overwrite").format("parquet").partitionBy("year").saveAsTable(f"`{database}`.`{name}`"))


def partitioned_load(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                     location: str | None = None) -> DataFrame:
    """Load the tables by year; return ``(table_name, year, rows)`` as they are stored."""
    ensure_database(spark, database, location)
    load_by_year(spark, tables, database)
    return reduce(DataFrame.unionByName, [
        spark.table(f"`{database}`.`{n}`").groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("table_name"), "year", "rows") for n in tables])


def view_sql(name: str, columns: list[str], database: str) -> str:
    """The SQL that (re)creates the view of one loaded table.

    The view numbers the copies of each Id and keeps the first: of posts the newest snapshot, elsewhere
    any, since they are equal.  A report that names few columns reads only those.
    """
    order = ", ".join(f"`{c}` DESC NULLS LAST" for c in SNAPSHOT_ORDER) if name == "posts" else "`Id`"
    shown = [f"coalesce(`{c}`, 0) AS `{c}`" if FILLED.get(name) == c else f"`{c}`" for c in columns]
    if name in LABELLED:
        code, label, labels = LABELLED[name]
        cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
        shown.append(f"CASE `{code}` {cases} END AS `{label}`")
    return (f"CREATE OR REPLACE VIEW `{database}`.`{VIEW_PREFIX}{name}` AS SELECT {', '.join(shown)} FROM "
            f"(SELECT *, row_number() OVER (PARTITION BY `Id` ORDER BY {order}) AS copy_number FROM `{database}`.`{name}`) "
            "WHERE copy_number = 1")


def create_views(spark: SparkSession, names: Iterable[str], database: str) -> None:
    """One lasting view per loaded table, ``database.current_<name>``, with each record once and its code's label."""
    for name in names:
        spark.sql(view_sql(name, spark.table(f"`{database}`.`{name}`").columns, database))


def reporting_views(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                    location: str | None = None) -> DataFrame:
    """Load the tables, create their views, and count ``(table_name, rows, labelled)`` through them."""
    ensure_database(spark, database, location)
    load_catalog_tables(spark, tables, database)
    create_views(spark, tables, database)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows, {f'count(`{LABELLED[n][1]}`)' if n in LABELLED else 'CAST(NULL AS BIGINT)'} AS labelled "
        f"FROM `{database}`.`{VIEW_PREFIX}{n}`" for n in tables))
