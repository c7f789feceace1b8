"""Mix corpus sources by temperature, with DataFrame functions only.

A source with share ``p`` of all tokens gets the weight ``p ** exponent``.  An
exponent of 1 keeps the corpus as it is and 0 gives every source the same
weight.  A bisection finds the exponent that meets an entropy target or a limit
on how often a document may repeat.  The largest source is used once and the
others as often as their weights ask, so no document is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import load_table

MAX_REPEATS = 2.0
#: Documents in one block of a source's permutation, on average over all sources.
BLOCK_ROWS = 2000
_HASH_BITS = 62


def token_count(text: Column) -> Column:
    """Words of a text, and one for its end mark (null: only that)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def _bisect(shares: DataFrame, holds: Column, rising: bool, points: int = 16, rounds: int = 5) -> float:
    """The exponent in 0..1 where ``holds`` turns true (``rising``) or stops being true.

    ``holds`` is an aggregate over all sources.  One job tries ``points``
    exponents at a time, which narrows the range by as much as four bisections.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * i / points for i in range(points + 1)]
        verdict = {r["exponent"]: r["ok"] for r in
                   shares.withColumn("exponent", F.explode(F.array(*map(F.lit, tried))))
                   .groupBy("exponent").agg(holds.alias("ok")).collect()}
        good = [e for e in tried if verdict.get(e)]
        if not good:
            return 1.0 if rising else 0.0
        edge = min(good) if rising else max(good)
        low, high = (max(low, edge - (high - low) / points), edge) if rising else \
            (edge, min(high, edge + (high - low) / points))
    return high if rising else low


def source_repeats(totals: DataFrame, max_repeats: float = MAX_REPEATS,
                   min_entropy: float | None = None) -> DataFrame:
    """``(mix_source, tokens, repeats)``: how often each source is to be used.

    ``min_entropy`` is in nats.  The repetition limit wins where both can't hold.
    """
    top = totals.agg(F.max("tokens"), F.sum("tokens")).first()
    if top[0] is None:
        return totals.withColumn("repeats", F.lit(1.0))
    largest, total = top
    ratio = F.lit(float(largest)) / F.col("tokens")
    shares = totals.select("tokens")
    exponent = _bisect(shares, F.max(F.pow(ratio, 1 - F.col("exponent"))) <= max_repeats * (1 + 1e-9), True)
    if min_entropy is not None:
        weight = F.pow(F.col("tokens") / F.lit(float(total)), F.col("exponent"))
        entropy = F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)
        exponent = max(exponent, _bisect(shares, entropy >= min_entropy, False))
    return totals.withColumn("repeats", F.pow(ratio, F.lit(1 - exponent)))


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None,
                seed: int = 1) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks, and ``mix_epoch``, ``mix_order``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A null source counts as the
    empty name.  Whole epochs repeat every document of a source; the rest of its
    budget takes documents in the order of a seeded permutation, block by block,
    until the tokens are used up.  Sorting by ``mix_order`` gives a
    training order in which sources alternate evenly.  Rows without an id, or with a shared one, are told
    apart by their texts; only rows that agree in both are taken or left together.  Columns of these two names in
    ``docs`` are replaced.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # The given columns travel in one struct, apart from the plan's, whose names they may share.
    docs = (docs.drop("mix_epoch", "mix_order")
            .select(F.struct("*").alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "source"))
    name = F.coalesce(F.col("source").cast("string"), F.lit(""))
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    place = F.shiftrightunsigned(drawn, 64 - _HASH_BITS)
    path = fresh_dir(spark, "mix")
    (docs.select(name.alias("mix_source"), place.alias("place"), token_count(F.col("text")).alias("tokens"))
     .write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    repeats = source_repeats(rows.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")),
                             max_repeats, min_entropy)
    repeats = repeats.select("mix_source", F.floor("repeats").alias("epochs"),
                             ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("budget"), "repeats")
    shift = _HASH_BITS - max(0, math.ceil(math.log2(max(1, rows.count() / BLOCK_ROWS))))
    rows = rows.withColumn("block", F.shiftright("place", shift))
    in_order = Window.partitionBy("mix_source").orderBy("block")
    blocks = (rows.groupBy("mix_source", "block").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens")))
    # In each source, one block holds the end of the budget; there the documents decide.
    last = (blocks.join(repeats, "mix_source")
            .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("tokens")))
            .select("mix_source", "block", "before", "budget"))
    running = Window.partitionBy("mix_source").orderBy("place")
    cut = (rows.join(last, ["mix_source", "block"])
           .withColumn("used", F.col("before") + F.sum("tokens").over(running))
           .groupBy("mix_source").agg(F.min(F.when(F.col("used") > F.col("budget"), F.col("place"))).alias("cut")))
    repeats.join(cut, "mix_source", "left").write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan")
    taken = (F.col("epochs") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)).cast("int")
    mixed = (docs.select("row", drawn.alias("drawn"), name.alias("mix_source"), place.alias("place")).join(plan, "mix_source")
             .withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), taken))))
    spread = F.shiftrightunsigned(F.xxhash64(F.col("drawn"), F.col("mix_epoch")), 11) / float(1 << 53)
    return (mixed.withColumn("mix_order", (F.col("mix_epoch") - 1 + spread) / F.col("repeats"))
            .select("row.*", "mix_epoch", "mix_order"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every use of every stored document in the mixed corpus."""
    return (mix_sources(load_table(spark, base_dir, "documents"))
            .select("doc_id", "source", "n_chars", "mix_epoch", "mix_order"))
