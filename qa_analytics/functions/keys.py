"""Join conditions that keep a hot key from ending up in one task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_key(left: Column, right: Column) -> Column:
    """``left = right``, as a join condition under which AQE can split a hot key.

    AQE splits a skewed join partition only if the join shuffles both of its sides itself.  A side
    that was grouped by the key before is not shuffled again, which rules the split out.
    Comparing the keys' hashes too makes Spark shuffle it once more; the result is the same.
    """
    return (left == right) & (F.xxhash64(left) == F.xxhash64(right))
