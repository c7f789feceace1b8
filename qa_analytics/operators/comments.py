"""Reports on where comments go: by post type, by year, and as a crosstab.

Comments are first counted per post (distinct comment Ids per PostId, with a
map-side partial aggregate), and only those per-post counts are joined to
the posts.  The join therefore sees one row per post on each side, however
many comments a popular post draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import POST_TYPES, UNKNOWN
from ..functions.measures import percent, year
from .joins import post_types

# Output column names of the crosstab, in label order, then Unknown.
CROSSTAB_COLUMNS = {
    "Question": "question", "Answer": "answer",
    "Orphaned tag wiki": "orphaned_tag_wiki", "Tag wiki excerpt": "tag_wiki_excerpt",
    "Tag wiki": "tag_wiki", "Moderator nomination": "moderator_nomination",
    "Wiki placeholder": "wiki_placeholder", "Privilege wiki": "privilege_wiki",
    UNKNOWN: "unknown",
}


def _per_post_counts(comments: DataFrame, by_year: bool) -> DataFrame:
    keys = ["PostId"]
    c = comments
    if by_year:
        c = c.where(F.col("CreationDate").isNotNull()).withColumn("year", year("CreationDate"))
        keys = ["year", "PostId"]
    return c.groupBy(*keys).agg(F.count_distinct("Id").alias("n"))


def _with_type(counts: DataFrame, posts: DataFrame) -> DataFrame:
    p = post_types(posts).withColumnRenamed("Id", "_post_id")
    return (counts.join(p, counts["PostId"] == p["_post_id"], "left")
            .withColumn("post_type", F.coalesce("post_type", F.lit(UNKNOWN))))


def comments_by_post_type(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct comments per post type and each type's share of all comments."""
    per_type = (_with_type(_per_post_counts(comments, False), posts)
                .groupBy("post_type").agg(F.sum("n").cast("bigint").alias("comments")))
    total = F.sum("comments").over(Window.partitionBy())
    return per_type.select("post_type", "comments", percent("comments", total).alias("pct"))


def comments_by_post_type_year(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct comments per comment year and post type (undated comments dropped)."""
    return (_with_type(_per_post_counts(comments, True), posts)
            .groupBy("year", "post_type").agg(F.sum("n").cast("bigint").alias("comments")))


def comments_crosstab(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments per year with one column per post type, row totals, and a
    grand-total row whose year is NULL."""
    by_year = comments_by_post_type_year(comments, posts)
    cells = [F.coalesce(F.sum(F.when(F.col("post_type") == label, F.col("comments"))), F.lit(0))
             .cast("bigint").alias(name) for label, name in CROSSTAB_COLUMNS.items()]
    table = by_year.rollup("year").agg(*cells)
    total = sum((F.col(n) for n in CROSSTAB_COLUMNS.values()), F.lit(0)).cast("bigint")
    return table.select("year", *CROSSTAB_COLUMNS.values(), total.alias("total"))


def missing_years(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Years, within the span of comment years, in which a known post type
    received no comment.  The (label, year) grid is generated from the span
    with ``sequence`` and ``explode``; only its gaps are kept."""
    counts = comments_by_post_type_year(comments, posts)
    span = counts.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    labels = F.array(*[F.lit(v) for _, v in sorted(POST_TYPES.items())])
    grid = (span.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("year"))
            .select(F.explode(labels).alias("post_type"), F.col("year").cast("int").alias("year")))
    return grid.join(counts, ["post_type", "year"], "left_anti")
