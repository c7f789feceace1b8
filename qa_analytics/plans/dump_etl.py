"""The dump ETL: raw dump lines in, typed site-partitioned tables out.

For every site and each of its eight dump files the job writes

* the typed table as Parquet,            ``<out>/parquet/<table>/site=<site>/``
* a CSV export (header, U+001E between fields), ``<out>/csv/<table>/site=<site>/``
* a JSON Lines export with explicit nulls, ``<out>/jsonl/<table>/site=<site>/``
* the quarantine of bad lines,           ``<out>/quarantine/site=<site>/file_name=<file>/``
* the table's column names and types,    ``<out>/columns/<table>/``

and reports good rows and bad lines per site and table.

All writes use dynamic partition overwrite: loading a set of sites replaces
exactly those sites' partitions and leaves every other site untouched, so a
rerun never doubles a table; a partition that gets no rows this time is
emptied.  Every line of the wanted files is parsed once, into a table in the
shared scratch folder that the typed tables and the quarantine are taken
from, with no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import schema_report
from ..session import fresh_dir
from ..sources import dump_xml
from ..sources.tables import DUMP_TABLES

CSV_SEPARATOR = "\u001e"
FORMATS = ("parquet", "csv", "jsonl")
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PARSED = "site string, line_no bigint, line string, status string, attrs map<string,string>, file_name string"
QUARANTINE = "site string, file_name string, line_no bigint, line string"


def table_dir(out_dir: str, fmt: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{fmt}/{table}"


def quarantine_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/quarantine"


def _writer(df: DataFrame, *keys: str):
    return (df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("site", *keys))


def _empty_partitions(spark: SparkSession, path: str, fmt: str, partitions: Iterable[str]) -> None:
    """Overwrite each of the given partitions (``site=a``) that is stored with one that has no rows."""
    jvm = spark.sparkContext._jvm
    for partition in partitions:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{partition}")
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            spark.createDataFrame([], "line_no bigint").write.mode("overwrite").format(fmt).save(f"{path}/{partition}")


def write_csv(df: DataFrame, path: str, partition_by_site: bool = True) -> None:
    """CSV with a header row and U+001E between fields.

    Values holding the separator, quotes or line breaks are quoted, and every
    value is written as is (no trimming), so text survives a read back with
    ``multiLine``.
    """
    w = _writer(df) if partition_by_site else df.write.mode("overwrite")
    (w.option("header", "true").option("sep", CSV_SEPARATOR)
     .option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("timestampNTZFormat", TIMESTAMPS)
     .csv(path))


def write_jsonl(df: DataFrame, path: str, partition_by_site: bool = True) -> None:
    """JSON Lines with every column on every line (NULL as ``null``)."""
    w = _writer(df) if partition_by_site else df.write.mode("overwrite")
    w.option("ignoreNullFields", "false").option("timestampNTZFormat", TIMESTAMPS).json(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read back a CSV export with the stored types."""
    return (spark.read.schema(ddl).option("header", "true").option("sep", CSV_SEPARATOR)
            .option("multiLine", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", TIMESTAMPS)
            .option("mode", "FAILFAST").csv(path))


def read_jsonl(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return (spark.read.schema(ddl).option("timestampNTZFormat", TIMESTAMPS)
            .option("mode", "FAILFAST").json(path))


def export_table(rows: DataFrame, out_dir: str, table: str,
                 formats: Iterable[str] = FORMATS, sites: list[str] | None = None) -> None:
    """Write one typed table (with a ``site`` column) in the chosen formats.

    When Parquet is among the formats and the loaded ``sites`` are known,
    the rows are parsed once into Parquet and the text exports are written
    from those stored partitions (read back with partition pruning), so the
    raw lines are not parsed again for every format.
    """
    formats = tuple(formats)
    for fmt in formats:
        if fmt not in FORMATS:
            raise ValueError(f"unknown export format {fmt!r}")
    source = rows
    if "parquet" in formats:
        path = table_dir(out_dir, "parquet", table)
        _writer(rows).parquet(path)
        if sites is not None:
            source = (rows.sparkSession.read.schema(rows.schema).parquet(path)
                      .where(F.col("site").isin(sites)).select(*[F.col(f"`{c}`") for c in rows.columns]))
    if "csv" in formats:
        write_csv(source, table_dir(out_dir, "csv", table))
    if "jsonl" in formats:
        write_jsonl(source, table_dir(out_dir, "jsonl", table))


def load_sites(lines: DataFrame, out_dir: str, tables: Iterable[str] = DUMP_TABLES,
               formats: Iterable[str] = FORMATS) -> DataFrame:
    """Parse the given dump lines and (re)write the sites they contain; return the judged lines.

    ``lines`` is ``(site, file_name, line_no, line)``; filter it to the sites
    to load.  Bad lines of the loaded files go to the quarantine.  The site
    names (one per dump archive, so a short list) are read first so that
    later reads of the stored tables touch only those sites' partitions.
    """
    spark, tables, formats = lines.sparkSession, tuple(tables), tuple(formats)
    sites = sorted(r.site for r in lines.select("site").distinct().collect())
    parsed = parse_once(lines, tables)
    seen = {(r.site, r.file_name, r.status) for r in parsed.select("site", "file_name", "status").distinct().collect()}
    for table in tables:
        file_name = dump_xml.TABLE_FILES[table]
        rows = dump_xml.typed_rows(parsed, table, dump_xml.extra_attribute_columns(parsed, table))
        export_table(rows, out_dir, table, formats, sites)
        schema_report(spark, {table: rows}).coalesce(1).write.mode("overwrite").parquet(table_dir(out_dir, "columns", table))
        gone = [f"site={s}" for s in sites if (s, file_name, "row") not in seen]
        for fmt in formats:
            _empty_partitions(spark, table_dir(out_dir, fmt, table), fmt.removesuffix("l"), gone)
        _empty_partitions(spark, quarantine_dir(out_dir), "parquet", [
            f"site={s}/file_name={file_name}" for s in sites if (s, file_name, "bad") not in seen])
    write_quarantine(parsed, out_dir, tables)
    return parsed


def read_columns(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """``(table_name, position, column_name, data_type)`` of a table as it was last loaded."""
    return spark.read.parquet(table_dir(out_dir, "columns", table)).orderBy("position")


def undeclared_attributes(lines: DataFrame, out_dir: str, tables: Iterable[str] = DUMP_TABLES) -> DataFrame:
    """Load every site in ``lines`` and report the attributes that no schema declares.

    Each becomes a string column of its own name in the stored table and both exports, NULL where
    a row lacks it.  The result has one row per site, file and attribute: ``rows`` that carry it, and
    its ``distinct_values``.  Names that differ in case alone only stay apart in a session
    that tells them apart (``session.case_sensitive``).
    """
    tables = tuple(tables)
    found = dump_xml.undeclared_attributes(load_sites(lines, out_dir, tables), tables)
    return (found.groupBy("site", "file_name", "attribute")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("distinct_values")))


def parse_once(lines: DataFrame, tables: Iterable[str] = DUMP_TABLES) -> DataFrame:
    """The judged rows and bad lines of the tables' files, stored so that each line is parsed once."""
    files = [dump_xml.TABLE_FILES[t] for t in tables]
    path = fresh_dir(lines.sparkSession, "parsed") + "/lines"
    parsed = dump_xml.parse_lines(lines.where(F.col("file_name").isin(files))).where(F.col("status") != "skip")
    parsed.write.partitionBy("file_name").parquet(path)
    return lines.sparkSession.read.schema(PARSED).parquet(path)


def write_quarantine(parsed: DataFrame, out_dir: str, tables: Iterable[str] = DUMP_TABLES) -> None:
    """Write the bad lines of the given tables' files, partitioned by site and file."""
    files = [dump_xml.TABLE_FILES[t] for t in tables]
    _writer(dump_xml.bad_lines(parsed).where(F.col("file_name").isin(files)), "file_name") \
        .parquet(quarantine_dir(out_dir))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(quarantine_dir(out_dir)).where(F.col("line_no").isNotNull())


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A loaded table, columns in declared order with ``site`` first.

    Sites loaded at different times are matched by column name; a column
    one site lacks reads as NULL.
    """
    path = table_dir(out_dir, "parquet", table)
    stored = spark.read.schema("site string").parquet(path)
    if stored.isEmpty():
        return dump_xml.typed_rows(spark.createDataFrame([], PARSED), table)
    df = spark.read.option("mergeSchema", "true").parquet(path).drop("line_no")
    declared = ["site", *(c for c, _ in dump_xml.DECLARED[table])]
    if table in dump_xml.LABELLED:
        declared.append(dump_xml.LABELLED[table][1])
    extra = [c for c in df.columns if c not in declared]
    return df.select(*declared, *[F.col(f"`{c}`") for c in extra])


def _site_tables(sites: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Every (site, table_name) pair: each site row exploded over the names."""
    return sites.select("site", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))


def loaded_row_counts(spark: SparkSession, out_dir: str, sites: DataFrame,
                      tables: Iterable[str] = DUMP_TABLES) -> DataFrame:
    """``(site, table_name, rows)`` read from the stored tables; 0 for empty files."""
    tables = tuple(tables)
    counts = None
    for table in tables:
        c = (spark.read.schema("site string, Id bigint").parquet(table_dir(out_dir, "parquet", table))
             .groupBy("site").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("table_name", F.lit(table)))
        counts = c if counts is None else counts.unionByName(c)
    return (_site_tables(sites, tables).join(counts, ["site", "table_name"], "left")
            .select("site", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def dump_etl(spark: SparkSession, lines: DataFrame, out_dir: str,
             tables: Iterable[str] = DUMP_TABLES, formats: Iterable[str] = FORMATS) -> DataFrame:
    """Load every site in ``lines`` and report ``(site, table_name, rows, bad_lines)``."""
    tables = tuple(tables)
    load_sites(lines, out_dir, tables, formats)
    sites = lines.select("site").distinct()
    bad = (read_quarantine(spark, out_dir).join(sites, "site", "left_semi")
           .withColumn("table_name", _file_table(F.col("file_name")))
           .groupBy("site", "table_name").agg(F.count(F.lit(1)).alias("bad_lines")))
    return (loaded_row_counts(spark, out_dir, sites, tables)
            .join(bad, ["site", "table_name"], "left")
            .select("site", "table_name", "rows",
                    F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines")))


def _file_table(file_name):
    mapping = F.create_map(*[x for f, t in dump_xml.DUMP_FILES.items() for x in (F.lit(f), F.lit(t))])
    return F.try_element_at(mapping, file_name)


def multi_site_load(spark: SparkSession, lines: DataFrame, out_dir: str,
                    reload_site: str | None = None,
                    tables: Iterable[str] = DUMP_TABLES) -> DataFrame:
    """Load all sites into shared tables, then reload one site.

    The reload replaces only that site's partitions.  ``reload_site``
    defaults to the alphabetically first site.  Returns the rows held per
    site and table afterwards.
    """
    tables = tuple(tables)
    load_sites(lines, out_dir, tables, formats=("parquet",))
    if reload_site is None:
        reload_site = lines.agg(F.min("site")).first()[0]
    if reload_site is not None:
        load_sites(lines.where(F.col("site") == reload_site), out_dir, tables, formats=("parquet",))
    sites = lines.select("site").distinct()
    return loaded_row_counts(spark, out_dir, sites, tables)
