"""The dump ETL on small hand-made dumps.  All lines, broken ones included, are made up for the tests."""

from __future__ import annotations

import pytest

from qa_analytics.plans import dump_etl, exports
from qa_analytics.session import case_sensitive

LINES = "site string, file_name string, line_no bigint, line string"


def dump(spark, *lines):
    return spark.createDataFrame([(s, f, i + 1, x) for i, (s, f, x) in enumerate(lines)], LINES)


def test_reload_replaces_what_has_no_rows_any_more(spark, tmp_path):
    good, bad = '<row Id="1" />', '<row Id="x" />'
    first = dump(spark, ("a", "Tags.xml", good), ("a", "Tags.xml", bad), ("b", "Tags.xml", good), ("a", "Badges.xml", bad))
    report = lambda d, t: {tuple(r)[:1] + tuple(r)[2:] for r in dump_etl.dump_etl(spark, d, str(tmp_path), (t,)).collect()}
    assert report(first, "tags") == {("a", 1, 1), ("b", 1, 0)}
    dump_etl.load_sites(first, str(tmp_path), ("badges",))
    assert dump_etl.read_quarantine(spark, str(tmp_path)).count() == 2
    assert report(dump(spark, ("a", "Tags.xml", "<tags>")), "tags") == {("a", 0, 0)}
    assert [r.site for r in dump_etl.read_loaded(spark, str(tmp_path), "tags").collect()] == ["b"]
    assert [r.file_name for r in dump_etl.read_quarantine(spark, str(tmp_path)).collect()] == ["Badges.xml"]


def test_clean_dump_and_undeclared_attributes(spark, tmp_path):
    lines = dump(spark, ("a", "Tags.xml", '<row Id="1" Memo="x" id="7" />'), ("a", "Tags.xml", '<row Id="2" A.b="y" />'))
    assert {tuple(r) for r in dump_etl.dump_etl(spark, lines, str(tmp_path)).where("rows > 0").collect()} == {("a", "tags", 2, 0)}
    stored = dump_etl.read_loaded(spark, str(tmp_path), "tags")
    assert stored.columns[-3:] == ["A.b", "Memo", "id_2"]
    assert {(r.Id, r.Memo, r["A.b"]) for r in stored.collect()} == {(1, "x", None), (2, None, "y")}
    assert '"Memo":"x"' in "".join(r.value for r in spark.read.text(f"{tmp_path}/jsonl/tags").collect())


def test_exports_keep_microseconds(spark, tmp_path):
    rows = spark.sql("select 1L Id, timestamp_ntz'2020-01-02 03:04:05.123456' CreationDate, ' a\"b\n ' Text")
    assert {tuple(r) for r in exports.round_trip(spark, rows, str(tmp_path)).collect()} == {("csv", 1, 0), ("jsonl", 1, 0)}


def test_undeclared_attributes_keep_their_case(spark, tmp_path):
    lines = dump(spark, ("a", "Tags.xml", '<row Id="1" Memo=" x" memo="007" id="" />'), ("a", "Tags.xml", '<row Id="2" Memo="x" />'),
                 ("a", "Tags.xml", '<row Id="2" Memo="x" />'), ("b", "Tags.xml", '<row Id="1" site="y" />'), ("b", "Tags.xml", '<row Id="z" Extra="1" />'))
    lines.write.parquet(f"{tmp_path}/lines")
    session = case_sensitive(spark)
    found = dump_etl.undeclared_attributes(session.read.parquet(f"{tmp_path}/lines"), f"{tmp_path}/out", ("tags",)).collect()
    assert {tuple(r) for r in found} == {("a", "Tags.xml", "Memo", 3, 2), ("a", "Tags.xml", "memo", 1, 1), ("a", "Tags.xml", "id", 1, 1),
                                         ("b", "Tags.xml", "site", 1, 1)}
    stored = {(r.site, r.Id, r.Memo): r.asDict() for r in dump_etl.read_loaded(session, f"{tmp_path}/out", "tags").collect()}
    assert stored["a", 1, " x"]["memo"] == "007" and stored["a", 1, " x"]["id"] == "" and stored["b", 1, None]["site_2"] == "y"
    assert '"memo":"007"' in "".join(r.value for r in spark.read.text(f"{tmp_path}/out/jsonl/tags").collect())


def test_columns_are_reported(spark, tmp_path):
    dump_etl.load_sites(dump(spark, ("a", "Badges.xml", '<row Id="1" Class="3" Memo="x" />')), str(tmp_path), ("badges",))
    assert [tuple(r)[1:] for r in dump_etl.read_columns(spark, str(tmp_path), "badges").collect()] == [
        (1, "site", "string"), (2, "Id", "bigint"), (3, "UserId", "bigint"), (4, "Name", "string"), (5, "Date", "timestamp_ntz"),
        (6, "Class", "bigint"), (7, "TagBased", "boolean"), (8, "Memo", "string"), (9, "ClassType", "string")]
