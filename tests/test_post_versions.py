"""Versions of posts from a small history with ties, empty texts and missing revision ids.  All texts are made up."""

from __future__ import annotations

from datetime import datetime

from qa_analytics.operators.revisions import post_versions

SCHEMA = "Id long, PostHistoryTypeId long, PostId long, RevisionGUID string, CreationDate timestamp_ntz, Text string"


def at(day: int) -> datetime:
    return datetime(2020, 1, day)


def test_texts_carry_over(spark):
    rows = [(1, 1, 7, "a", at(1), "Title"), (2, 2, 7, "a", at(1), "Body"), (3, 3, 7, "a", at(1), "<x>"), (3, 3, 7, "a", at(1), "<x>"),
            (5, 5, 7, None, at(2), ""), (6, 5, 7, None, at(2), "again"),            # without a revision id: two revisions
            (9, 4, 7, "b", at(3), "first"), (10, 7, 7, "b", at(4), "second"),       # set twice: the larger Id stays
            (11, 10, 7, "c", at(5), "closed"), (12, 4, 7, "d", at(6), None),        # no texts of the post
            (20, 5, 8, "a", at(9), "only a body"), (21, 5, None, "e", at(9), "no post")]
    found = sorted(tuple(r) for r in post_versions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [
        (7, 1, at(1), at(2), "Title", "Body", "<x>"), (7, 2, at(2), at(2), "Title", "", "<x>"), (7, 3, at(2), at(3), "Title", "again", "<x>"),
        (7, 4, at(3), None, "second", "again", "<x>"), (8, 1, at(9), None, None, "only a body", None)]
    assert post_versions(spark.createDataFrame([], SCHEMA)).count() == 0
