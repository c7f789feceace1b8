"""Loading tables into the catalog: by name, by year, and behind views."""

from __future__ import annotations

from qa_analytics.plans import warehouse
from qa_analytics.sources.tables import load_tables

COMMENTS = "Id long, PostId long, CreationDate timestamp_ntz"


def comments(spark, *rows):
    return spark.sql(" UNION ALL ".join(f"SELECT {i}L AS Id, {p} AS PostId, CAST({d} AS timestamp_ntz) AS CreationDate" for i, p, d in rows))


def test_a_reload_replaces_the_table(spark, tmp_path):
    rows = comments(spark, (1, "5L", "'2020-01-01'"), (1, "5L", "'2020-01-01'"), (2, "NULL", "NULL"))
    for _ in range(2):
        found = warehouse.warehouse_load(spark, {"comments": rows}, "loaded", str(tmp_path))
        assert [tuple(r) for r in found.collect()] == [("comments", 3, 3)]
    assert spark.table("loaded.comments").dtypes == rows.dtypes
    assert spark.sql("SELECT sum(Id) FROM loaded.comments").first()[0] == 4


def test_a_year_is_read_from_its_own_files(spark, sf_mid, tmp_path):
    tables = load_tables(spark, sf_mid, ("comments", "tags"))
    for _ in range(2):
        stored = warehouse.partitioned_load(spark, tables, "by_year", str(tmp_path)).collect()
        assert sum(r.rows for r in stored if r.table_name == "comments") == tables["comments"].count()
        assert [(r.year, r.rows) for r in stored if r.table_name == "tags"] == [(None, tables["tags"].count())]
    one_year = spark.table("by_year.comments").where("year = 2015")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "(year#" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    files = {r.path for r in one_year.selectExpr("_metadata.file_path AS path").distinct().collect()}
    assert len(files) == 1 and all("/year=2015/" in f for f in files)
    assert one_year.drop("year").exceptAll(tables["comments"].where("year(CreationDate) = 2015")).count() == 0


def test_views_show_each_record_once_with_its_label(spark, tmp_path):
    posts = spark.sql("""SELECT * FROM VALUES (1L, 1L, timestamp_ntz'2020-01-01', 5L, 0L, 0L), (1L, 2L, timestamp_ntz'2021-01-01', 1L, 0L, 0L),
                         (2L, NULL, NULL, 1L, 0L, 0L), (3L, 99L, NULL, 1L, NULL, 0L), (3L, 3L, NULL, 1L, 0L, 0L)
                         AS t(Id, PostTypeId, LastActivityDate, Score, CommentCount, ViewCount)""")
    tables = {"posts": posts, "comments": comments(spark, (1, "5L", "'2020-01-01'"), (1, "5L", "'2020-01-01'"))}
    for _ in range(2):
        found = warehouse.reporting_views(spark, tables, "reporting", str(tmp_path)).collect()
        assert [tuple(r) for r in found] == [("posts", 3, 2), ("comments", 1, None)]
    shown = spark.sql("SELECT Id, PostTypeId, PostType FROM reporting.current_posts ORDER BY Id").collect()
    assert [tuple(r) for r in shown] == [(1, 2, "Answer"), (2, 0, None), (3, 3, "Orphaned tag wiki")]
