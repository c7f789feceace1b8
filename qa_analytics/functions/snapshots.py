"""Choosing one row per key from tables that hold repeated rows.

Posts may be stored twice, as an older and a newer snapshot of the same Id.
The newest copy is the one with the latest ``LastActivityDate``; ties go to
the higher ``Score``, then ``CommentCount``, then ``ViewCount``.  Comments,
votes and edit history may hold exact copies of a row; there one row per Id
is simply the distinct rows of the projected columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_ORDER = ("LastActivityDate", "Score", "CommentCount", "ViewCount")


def snapshot_order() -> list[Column]:
    """Newest-first ordering of post snapshots; a NULL never beats a value."""
    return [F.col(c).desc_nulls_last() for c in SNAPSHOT_ORDER]


def _keys(df: DataFrame, keys: Iterable[str]) -> list[str]:
    keys = list(keys)
    if "site" in df.columns and "site" not in keys:
        keys = ["site", *keys]
    return keys


def latest_posts(posts: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per post Id: its newest snapshot, restricted to ``columns``.

    Only the requested columns and the four ordering columns are read, so a
    report that needs ``Id`` and ``PostTypeId`` never touches ``Body``.
    The plan is one shuffle on Id; Spark runs ``row_number() = 1`` as a
    group limit, and an Id holds at most a handful of snapshots, so the
    shuffle is not skewed.  When a ``site`` column is present it is part of
    the key, since ids are unique only within a site.
    """
    columns = list(posts.columns if columns is None else columns)
    keys = _keys(posts, ["Id"])
    wanted = list(dict.fromkeys([*keys, *columns]))
    read = list(dict.fromkeys([*wanted, *SNAPSHOT_ORDER]))
    w = Window.partitionBy(*keys).orderBy(*snapshot_order())
    return (posts.select(*read)
            .withColumn("_snapshot_rank", F.row_number().over(w))
            .where(F.col("_snapshot_rank") == 1)
            .select(*wanted if "site" in posts.columns else columns))


def distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per Id of a table whose rows equal in Id are exact copies.

    Projecting first and then taking distinct rows is a hash aggregate with a
    map-side partial step, so copies collapse before the shuffle.
    """
    return df.select(*_keys(df, []), *columns).distinct()


def posts_of_type(posts: DataFrame, type_id: int, columns: Iterable[str]) -> DataFrame:
    """Newest snapshots of the posts of one type, with ``columns``."""
    columns = list(columns)
    latest = latest_posts(posts, list(dict.fromkeys([*columns, "PostTypeId"])))
    return latest.where(F.col("PostTypeId") == type_id).select(*columns)
