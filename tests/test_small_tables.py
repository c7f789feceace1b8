"""Listings, checks and loads with known answers on a few hand-made rows.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from qa_analytics.operators import checks, sites, storage
from qa_analytics.plans import dump_etl, upsert
from qa_analytics.sources import xml_files

LINES = "site string, file_name string, line_no bigint, line string"
SNAPSHOTS = "Id long, LastActivityDate timestamp_ntz, Score long, CommentCount long, ViewCount long"


def lines(spark, *rows):
    return spark.createDataFrame([(s, f, i + 1, f"<row {x} />") for i, (s, f, x) in enumerate(rows)], LINES)


def test_archive_sizes(spark):
    archives = spark.createDataFrame([("a", "1572864"), ("b", None), ("c", "5368709120"), ("d", "5243")], "name string, size string")
    assert {tuple(r) for r in storage.manifest_sizes(archives).collect()} == {("a", 1.5), ("c", 5120.0), ("d", 0.01)}
    assert tuple(storage.manifest_total_size(archives).first()) == (3, 5370287227, 5.0)


def test_columns_nulls_and_figures(spark):
    table = spark.createDataFrame([(1, None, "a"), (3, 2.0, None), (None, None, None)], "Id long, Score double, Text string")
    assert [tuple(r) for r in checks.schema_report(spark, {"t": table}).collect()] == [
        ("t", 1, "Id", "bigint"), ("t", 2, "Score", "double"), ("t", 3, "Text", "string")]
    assert {tuple(r) for r in checks.null_counts({"t": table}).collect()} == {("t", "Id", 3, 1), ("t", "Score", 3, 2), ("t", "Text", 3, 2)}
    figures = {r.column_name: tuple(r)[1:] for r in checks.describe_table(table, ["Id", "Score"]).collect()}
    assert figures["Id"] == (2, 2.0, pytest.approx(2 ** 0.5), 1.0, 3.0)
    assert figures["Score"] == (1, 2.0, None, 2.0, 2.0)


def test_repeated_ids(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, None), (2, None), (3, "b"), (None, "c"), (None, "c")], "Id long, Text string")
    unique = spark.createDataFrame([(1, "a")], "Id long, Text string")
    assert {tuple(r) for r in checks.duplicate_ids({"t": table, "u": unique}).collect()} == {("t", 3, 4, 3), ("u", 0, 0, 0)}


def test_the_newest_snapshot_stays(spark, tmp_path):
    day = lambda d: datetime(2020, 1, d)
    merge = lambda *rows: upsert.merge_posts(spark, spark.createDataFrame(list(rows), SNAPSHOTS), str(tmp_path / "posts"))
    stored = lambda: {tuple(r) for r in upsert.read_posts(spark, str(tmp_path / "posts"), ["Id", "Score"]).collect()}
    merge((1, day(2), 5, 0, 0), (1, day(1), 9, 0, 0), (2, None, 1, 0, 0))
    assert stored() == {(1, 5), (2, 1)}
    for _ in range(2):
        merge((1, day(1), 7, 0, 0), (2, day(1), 0, 0, 0), (3, day(1), 3, 0, 0), (3, day(1), 4, 0, 0))
        assert stored() == {(1, 5), (2, 0), (3, 4)}


def test_a_site_is_reloaded_alone(spark, tmp_path):
    dump = lines(spark, ("a", "Tags.xml", 'Id="1"'), ("a", "Tags.xml", 'Id="2"'), ("b", "Tags.xml", 'Id="1"'), ("b", "Votes.xml", 'Id="x"'))
    found = dump_etl.multi_site_load(spark, dump, str(tmp_path), reload_site="a", tables=("tags", "votes"))
    assert {tuple(r) for r in found.collect()} == {("a", "tags", 2), ("b", "tags", 1), ("a", "votes", 0), ("b", "votes", 0)}


def test_sites_side_by_side(spark):
    dump = lines(spark, ("a", "Posts.xml", 'Id="1" PostTypeId="1"'), ("a", "Posts.xml", 'Id="1" PostTypeId="1"'), ("a", "Posts.xml", 'Id="2" PostTypeId="2"'),
                 ("a", "Comments.xml", 'Id="1"'), ("a", "Votes.xml", 'Id="1"'), ("b", "Users.xml", 'Id="1"'), ("b", "Users.xml", 'Id="1.5"'))
    found = {r.site: tuple(r)[1:] for r in sites.site_engagement_summary(dump).collect()}
    assert found == {"a": (1, 1, 1, 0, 1, 0.5), "b": (0, 0, 0, 1, 0, None)}


def test_sparks_own_xml_source(spark, tmp_path):
    folder = tmp_path / "a.example"
    folder.mkdir()
    (folder / "Votes.xml").write_text('<?xml version="1.0"?>\n<votes>\n<row Id="1" VoteTypeId="2" Note=" x " />\n<row Id="2" />\n</votes>\n')
    bare = xml_files.read_generic(spark, str(folder / "Votes.xml"))
    assert dict(bare.dtypes) == {"site": "string", "Id": "bigint", "VoteTypeId": "bigint", "Note": "string"}
    assert {(r.site, r.Id, r.VoteTypeId, r.Note) for r in bare.collect()} == {("a.example", 1, 2, " x "), ("a.example", 2, None, None)}
    marked = xml_files.read_inferred(spark, str(folder / "Votes.xml"))
    assert {(r._Id, r._VoteTypeId) for r in marked.collect()} == {(1, 2), (2, None)}
