"""Changes between two dumps of a table, and applying them."""

from __future__ import annotations

from qa_analytics.plans.changes import apply_changes, store_changes

SCHEMA = "Id long, Title string, `A.b` int"


def test_changes_lead_from_one_dump_to_the_other(spark, tmp_path):
    long = "x" * 5_000
    earlier = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "", 3), (4, long, 4), (5, long, None), (6, "gone", 6), (7, None, None)], SCHEMA)
    later = spark.createDataFrame([(1, "a", 1), (2, "", 2), (3, "A", None), (4, long + " ", 4), (5, long, None), (7, None, None), (8, "new", 8)], SCHEMA)
    changes = store_changes(earlier, later, str(tmp_path / "changes"))
    assert {r.Id: (r.change, r.changed_columns) for r in changes.collect()} == {
        2: ("changed", "Title"), 3: ("changed", "Title,A.b"), 4: ("changed", "Title"), 6: ("removed", None), 8: ("added", None)}
    assert sorted(apply_changes(earlier, changes).collect()) == sorted(later.collect())
    assert store_changes(later, later, str(tmp_path / "none")).count() == 0
