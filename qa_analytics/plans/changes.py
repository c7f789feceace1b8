"""What changed between two dumps of a table, stored so that it can be applied to the earlier one.

Dumps of a large site differ in few rows, so the two are not compared value by value: each row is cut down
to its key and a digest of each longer text, and only rows that differ are read again in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Texts of this many characters or more are compared by SHA-256, whose 64 digits no shorter text can equal.
LONG_TEXT = 64


def _comparable(df: DataFrame, key: str) -> DataFrame:
    def value(name: str, is_text: bool) -> Column:
        column = F.col(f"`{name}`")
        return (F.when(F.length(column) >= LONG_TEXT, F.sha2(column, 256)).otherwise(column) if is_text else column).alias(name)

    return df.select(F.col(key).alias("key"), F.struct(*[
        value(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields if f.name != key]).alias("row"))


def find_changes(earlier: DataFrame, later: DataFrame, key: str = "Id") -> DataFrame:
    """``(key, change, changed_columns)`` for every key whose rows differ.

    ``change`` is ``added``, ``removed`` or ``changed``; the columns that changed are joined by commas
    in stored order.  Both dumps have the same columns and at most one row per key.  Two NULLs are equal.
    """
    old, new = _comparable(earlier, key).alias("old"), _comparable(later, key).alias("new")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.row.`{c}`").eqNullSafe(F.col(f"new.row.`{c}`")), c) for c in earlier.columns if c != key]))
    change = (F.when(F.col("old.key").isNull(), "added").when(F.col("new.key").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (old.join(new, F.col("old.key") == F.col("new.key"), "full")
            .select(F.coalesce("old.key", "new.key").alias(key), change.alias("change"),
                    F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def store_changes(earlier: DataFrame, later: DataFrame, path: str, key: str = "Id") -> DataFrame:
    """Write the changes to ``path``, each with the later dump's row in ``values`` (NULL if removed)."""
    values = later.select(F.col(key).alias("later_key"), F.struct(*[F.col(f"`{c}`") for c in later.columns]).alias("values"))
    (find_changes(earlier, later, key).join(values, F.col(key) == F.col("later_key"), "left").drop("later_key")
     .write.mode("overwrite").parquet(path))
    return earlier.sparkSession.read.parquet(path)


def apply_changes(earlier: DataFrame, changes: DataFrame, key: str = "Id") -> DataFrame:
    """The later dump, from the earlier one and the stored changes."""
    return (earlier.join(changes.select(key), key, "left_anti").select(*[F.col(f"`{c}`") for c in earlier.columns])
            .unionByName(changes.where(F.col("change") != "removed").select("values.*")))
