"""Data-quality checks against the entity model and the sites' own counters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..functions.measures import count_if, sum_or_zero
from ..functions.snapshots import distinct_rows, latest_posts

# Foreign keys of the entity model: (child table, child column, parent table).
RELATIONSHIPS = (
    ("posts", "ParentId", "posts"), ("posts", "AcceptedAnswerId", "posts"),
    ("comments", "PostId", "posts"), ("post_history", "PostId", "posts"),
    ("votes", "PostId", "posts"), ("post_links", "PostId", "posts"),
    ("post_links", "RelatedPostId", "posts"), ("tags", "ExcerptPostId", "posts"),
    ("tags", "WikiPostId", "posts"), ("posts", "OwnerUserId", "users"),
    ("posts", "LastEditorUserId", "users"), ("comments", "UserId", "users"),
    ("post_history", "UserId", "users"), ("votes", "UserId", "users"),
    ("badges", "UserId", "users"),
)


def _child_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(relationship, parent, child_id, key) for every foreign key.

    One row per child Id (posts: newest snapshot) and relationship.  Each child
    table is read and reduced once, with all of its key columns.
    """
    parts = []
    for child in dict.fromkeys(c for c, _, _ in RELATIONSHIPS):
        keys = [(col, parent) for c, col, parent in RELATIONSHIPS if c == child]
        cols = ["Id", *[col for col, _ in keys]]
        base = latest_posts(tables["posts"], cols) if child == "posts" else distinct_rows(tables[child], cols)
        links = F.array(*[F.struct(F.lit(f"{child}.{col}").alias("relationship"), F.lit(parent).alias("parent"),
                                   F.col(col).cast("bigint").alias("key")) for col, parent in keys])
        parts.append(base.select(F.col("Id").alias("child_id"), F.inline(links)))
    return reduce(DataFrame.unionByName, parts)


def _parent_ids(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("_parent"), F.col("Id").alias("_parent_id")).distinct()
        for parent in dict.fromkeys(p for _, _, p in RELATIONSHIPS)])


def relationship_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL keys and orphan keys per foreign key; zeros where the child table is empty.

    Child rows are first reduced to (relationship, key, rows) so that the
    join to the parent Ids sees one row per distinct key: a key held by a
    third of all rows (the housekeeping account, a popular post) costs no
    more than any other.
    """
    every = F.array(*[F.struct(F.lit(f"{child}.{col}").alias("relationship"), F.lit(parent).alias("parent"))
                      for child, col, parent in RELATIONSHIPS])
    none = (tables["posts"].sparkSession.range(1)
            .select(F.inline(every)).withColumns({"child_id": F.lit(None).cast("bigint"),
                                                  "key": F.lit(None).cast("bigint")}))
    keyed = (_child_keys(tables).unionByName(none).groupBy("relationship", "parent", "key")
             .agg(F.count_distinct("child_id").alias("n")))
    parents = _parent_ids(tables)
    joined = keyed.join(parents, (keyed["parent"] == parents["_parent"]) & (keyed["key"] == parents["_parent_id"]), "left")
    missing = F.col("key").isNotNull() & F.col("_parent_id").isNull()
    return joined.groupBy("relationship").agg(
        F.sum("n").cast("bigint").alias("rows"),
        sum_or_zero(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
        sum_or_zero(F.when(missing, F.col("n"))).alias("orphans"))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Each child row whose non-NULL key matches no parent row."""
    children = _child_keys(tables).where(F.col("key").isNotNull())
    parents = _parent_ids(tables)
    found = (children["parent"] == parents["_parent"]) & same_key(children["key"], parents["_parent_id"])
    return (children.join(parents, found, "left_anti")
            .select("relationship", "child_id", F.col("key").alias("value")))


def comment_count_check(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts whose stored CommentCount differs from the comments present."""
    p = latest_posts(posts, ["Id", "CommentCount"])
    c = comments.groupBy("PostId").agg(F.count_distinct("Id").alias("comments"))
    j = p.join(c, p["Id"] == c["PostId"], "left")
    n = F.coalesce("comments", F.lit(0)).cast("bigint")
    return (j.where(F.coalesce("CommentCount", F.lit(0)) != n)
            .select("Id", "CommentCount", n.alias("comments")))


def answer_count_check(posts: DataFrame) -> DataFrame:
    """Questions whose stored AnswerCount differs from the answer rows present."""
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "AnswerCount"])
    q = latest.where(F.col("PostTypeId") == 1)
    a = (latest.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
         .groupBy(F.col("ParentId").alias("_qid")).agg(F.count("*").alias("answers")))
    j = q.join(a, q["Id"] == a["_qid"], "left")
    n = F.coalesce("answers", F.lit(0)).cast("bigint")
    return (j.where(F.coalesce("AnswerCount", F.lit(0)) != n)
            .select("Id", "AnswerCount", n.alias("answers")))


def date_order_check(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Rows whose timestamps contradict the order of events."""
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate",
                                  "LastEditDate", "LastActivityDate"])
    q = latest.where(F.col("PostTypeId") == 1).select(F.col("Id").alias("_qid"),
                                                      F.col("CreationDate").alias("_q_at"))
    a = latest.where(F.col("PostTypeId") == 2)
    answer_first = (a.join(q, same_key(a["ParentId"], q["_qid"]))
                    .where(F.col("CreationDate") < F.col("_q_at"))
                    .select(F.lit("answer_before_question").alias("check"), "Id",
                            F.col("CreationDate").alias("at"), F.col("_q_at").alias("reference_at")))
    c = distinct_rows(comments, ["Id", "PostId", "CreationDate"])
    p = latest.select(F.col("Id").alias("_pid"), F.col("CreationDate").alias("_p_at"))
    comment_first = (c.join(p, same_key(c["PostId"], p["_pid"]))
                     .where(F.col("CreationDate") < F.col("_p_at"))
                     .select(F.lit("comment_before_post").alias("check"), "Id",
                             F.col("CreationDate").alias("at"), F.col("_p_at").alias("reference_at")))
    edit_first = (latest.where(F.col("LastEditDate") < F.col("CreationDate"))
                  .select(F.lit("edit_before_creation").alias("check"), "Id",
                          F.col("LastEditDate").alias("at"), F.col("CreationDate").alias("reference_at")))
    activity_first = (latest.where(F.col("LastActivityDate") < F.col("CreationDate"))
                      .select(F.lit("activity_before_creation").alias("check"), "Id",
                              F.col("LastActivityDate").alias("at"),
                              F.col("CreationDate").alias("reference_at")))
    return reduce(DataFrame.unionByName, [answer_first, comment_first, edit_first, activity_first])


def score_from_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Stored Score against up votes minus down votes, per stored post."""
    p = latest_posts(posts, ["Id", "Score"])
    v = (distinct_rows(votes.where(F.col("VoteTypeId").isin(2, 3)), ["Id", "PostId", "VoteTypeId"])
         .groupBy("PostId").agg(count_if(F.col("VoteTypeId") == 2).alias("_up"),
                                count_if(F.col("VoteTypeId") == 3).alias("_down")))
    j = p.join(v, p["Id"] == v["PostId"], "left")
    up, down = F.coalesce("_up", F.lit(0)).cast("bigint"), F.coalesce("_down", F.lit(0)).cast("bigint")
    return j.select("Id", up.alias("up"), down.alias("down"), (up - down).alias("vote_score"),
                    "Score", (F.col("Score") != (up - down)).alias("differs"))


def link_types_summary(post_links: DataFrame, posts: DataFrame) -> DataFrame:
    """Links, source and target posts, and links to missing posts, per link type."""
    from ..functions.labels import LINK_TYPES, label
    links = post_links.select("Id", "PostId", "RelatedPostId", "LinkTypeId")
    ids = posts.select(F.col("Id").alias("_pid")).distinct()
    j = links.join(ids, same_key(links["RelatedPostId"], ids["_pid"]), "left")
    agg = (j.groupBy(F.col("LinkTypeId").alias("link_type_id"))
           .agg(F.count_distinct("Id").alias("links"), F.count_distinct("PostId").alias("source_posts"),
                F.count_distinct("RelatedPostId").alias("target_posts"),
                F.count_distinct(F.when(F.col("_pid").isNull(), F.col("Id"))).alias("missing_targets")))
    return agg.select("link_type_id", label("link_type_id", LINK_TYPES).alias("link_type"),
                      "links", "source_posts", "target_posts", "missing_targets")


def duplicate_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: Ids stored more than once, extra rows, and exact copies.

    Ids are counted first; only the rows of repeated ones are then compared in full.
    """
    out = []
    for name, df in tables.items():
        repeated = df.groupBy("Id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
        ids = repeated.agg(F.lit(name).alias("table_name"), F.count("*").alias("ids_repeated"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
        again = df.join(repeated.select(F.col("Id").alias("again")), F.col("Id").eqNullSafe(F.col("again")), "left_semi")
        whole = again.distinct().agg(F.lit(name).alias("table_name"), F.count("*").alias("distinct_rows"))
        out.append(ids.join(whole, "table_name").select(
            "table_name", "ids_repeated",
            (F.col("rows") - F.col("ids_repeated")).cast("bigint").alias("extra_rows"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies")))
    return reduce(DataFrame.unionByName, out)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs for every column of every table, in one scan per table."""
    out = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("_rows")] + [
            count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])
        out.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                               F.inline(pairs))
                   .select("table_name", "column_name", "rows", "nulls"))
    return reduce(DataFrame.unionByName, out)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored column with its 1-based position and SQL type name.

    Read from the tables' schemas (file footers), not from their rows.
    """
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def describe_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, one
    aggregate pass, laid out one row per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                              F.col(f"m{i}").alias("mean"),
                              F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def distinct_values(df: DataFrame, column: str, fill: int = 0) -> DataFrame:
    """Distinct values of a code column after NULL is filled with ``fill``."""
    return df.select(F.coalesce(F.col(column), F.lit(fill)).cast("bigint").alias(column)).distinct()


def preview(df: DataFrame, n: int = 5, key: str = "Id") -> DataFrame:
    """The ``n`` distinct rows with the smallest ``key``.

    ``dense_rank() <= n`` is planned as a per-partition group limit, so only
    the few smallest keys of each partition (with their copies) reach the
    single final task; the copies are then collapsed.
    """
    from pyspark.sql import Window
    w = Window.orderBy(F.col(key).asc())
    return (df.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n)
            .drop("_r").distinct())
