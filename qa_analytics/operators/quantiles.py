"""Exact grouped medians without gathering a group into one task.

``percentile`` in Spark is exact but buffers every value of a group in one
task.  Here the median of each group is found in three distributed passes:

1. per group: ``n``, ``min``, ``max`` and approximate quantiles just below
   and above the median (``percentile_approx``, whose rank error is bounded
   by ``n / accuracy``);
2. per group: how many values fall below the lower bound, and how many fall
   inside the window; a group whose window does not cover the middle ranks
   (possible only for small groups) widens it to ``[min, max]``;
3. the values inside the window are reduced to distinct (value, count)
   pairs -- a bounded set per group even when one value repeats a third of
   all rows -- and the middle ranks are read off a running count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..session import ensure_checkpoint_dir

ACCURACY = 100_000


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = ACCURACY) -> DataFrame:
    """(group, n, median) with the mean of the two middle values for even n.

    NULL values are ignored; groups with no value are absent.  The values and the bounds
    are computed once and stored: merged in another order, approximate bounds may differ.
    """
    ensure_checkpoint_dir(df.sparkSession)
    v = (df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
         .where(F.col("v").isNotNull()).checkpoint())
    delta = 3.0 / accuracy
    stats = (v.groupBy("g").agg(
        F.count("*").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("q"))
        .select("g", "n", "vmin", "vmax", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"),
                F.floor((F.col("n") + 1) / 2).cast("bigint").alias("k1"),
                F.floor(F.col("n") / 2 + 1).cast("bigint").alias("k2")).checkpoint())
    # Pass 2: check that [lo, hi] brackets ranks k1..k2, else use [min, max].
    probe = (v.join(stats.select(F.col("g").alias("_g"), "lo", "hi"), same_key(F.col("g"), F.col("_g")))
             .groupBy("g").agg(F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("below"),
                               F.count(F.when(F.col("v") <= F.col("hi"), 1)).alias("upto")))
    ok = (F.col("below") < F.col("k1")) & (F.col("upto") >= F.col("k2"))
    bounds = (stats.join(probe, "g")
              .select("g", "n", "k1", "k2",
                      F.when(ok, F.col("lo")).otherwise(F.col("vmin")).alias("lo"),
                      F.when(ok, F.col("hi")).otherwise(F.col("vmax")).alias("hi"),
                      F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below")).checkpoint())
    # Pass 3: distinct values inside the window with their multiplicities.
    window_vals = (v.join(bounds.select(F.col("g").alias("_g"), "lo", "hi"), same_key(F.col("g"), F.col("_g")))
                   .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
                   .groupBy("g", "v").agg(F.count("*").alias("c")))
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (window_vals.join(bounds.select("g", "k1", "k2", "below"), "g")
              .withColumn("upto", F.col("below") + F.sum("c").over(w))
              .withColumn("from", F.col("upto") - F.col("c") + 1))
    hit1 = (F.col("from") <= F.col("k1")) & (F.col("upto") >= F.col("k1"))
    hit2 = (F.col("from") <= F.col("k2")) & (F.col("upto") >= F.col("k2"))
    picked = ranked.groupBy("g").agg(F.max(F.when(hit1, F.col("v"))).alias("v1"),
                                     F.max(F.when(hit2, F.col("v"))).alias("v2"))
    return (bounds.select("g", "n").join(picked, "g")
            .select(F.col("g").alias(group), "n", ((F.col("v1") + F.col("v2")) / 2).alias("median")))
