"""Parsing the ``Tags`` column (``<a><b>``) into tag names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_array(tags: Column | str) -> Column:
    """Distinct, trimmed, lower-cased tag names of a post; empty names dropped.

    NULL ``Tags`` gives an empty array.
    """
    tags = F.col(tags) if isinstance(tags, str) else tags
    raw = F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit(r"<([^<>]*)>"), 1)
    cleaned = F.transform(raw, lambda t: F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")))
    return F.array_distinct(F.filter(cleaned, lambda t: F.length(t) > 0))


def tag_pairs(tags: Column) -> Column:
    """All pairs (tag_a < tag_b in code-point order) of a tag array.

    Built with array functions inside one row, so no join is needed; the
    work is quadratic only in the tags of a single question, which sites cap
    at a handful.
    """
    ordered = F.array_sort(tags)
    n = F.size(ordered)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.filter(
        F.flatten(F.transform(idx, lambda i: F.transform(
            F.slice(ordered, i + 2, F.greatest(n - i - 1, F.lit(1))),
            lambda b: F.struct(F.try_element_at(ordered, i + 1).alias("tag_a"), b.alias("tag_b"))))),
        lambda p: p["tag_a"] < p["tag_b"])
