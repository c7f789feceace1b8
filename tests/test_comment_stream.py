"""The running comment counts, over several batches."""

from __future__ import annotations

from qa_analytics.streaming.comment_counts import read_comment_counts, run_comment_counts
from qa_analytics.streaming.common import parquet_stream


def test_posts_are_read_once_for_all_batches(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "Id long, PostTypeId int, LastActivityDate timestamp_ntz, Score int, CommentCount int, ViewCount int"
    posts = spark.createDataFrame([(1, 1, None, 0, 0, 0), (2, 2, None, 0, 0, 0)], schema).mapInArrow(counted, schema)
    comments = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (12, 2), (13, 9)], "Id long, PostId long")
    for _ in range(3):  # every comment comes three times, in batches of one file
        comments.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = parquet_stream(spark, str(tmp_path / "in"), comments.schema, max_files_per_trigger=1)
    run_comment_counts(stream, posts, str(tmp_path / "checkpoint"), str(tmp_path / "counts"))
    found = {tuple(r) for r in read_comment_counts(spark, str(tmp_path / "counts")).collect()}
    assert found == {("Question", 1), ("Answer", 2), ("Unknown", 1)}
    assert read.value == 2
