"""Graph jobs over posts and links: duplicate clusters and user PageRank.

Both are iterative DataFrame jobs.  Every round is a join plus a partial
aggregation keyed by node, and each round's result is written with a
reliable ``checkpoint()`` into the session's shared checkpoint folder, so
the plan stays one round deep and a lost executor re-runs only the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..functions.snapshots import latest_posts
from ..session import ensure_checkpoint_dir

DUPLICATE_LINK = 3


def duplicate_edges(post_links: DataFrame) -> DataFrame:
    """Undirected duplicate-link edges ``(a, b)`` with ``a < b``, each once,
    plus ``(a, a)`` for a self-link so that its post still counts as a node."""
    e = (post_links.where((F.col("LinkTypeId") == DUPLICATE_LINK)
                          & F.col("PostId").isNotNull() & F.col("RelatedPostId").isNotNull())
         .select(F.least("PostId", "RelatedPostId").alias("a"),
                 F.greatest("PostId", "RelatedPostId").alias("b")))
    return e.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest id around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(low, same_key(F.col("a"), F.col("node")))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    joined = down.join(low, "a")
    return (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(low.select("a", F.col("m").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge ``(a, b)`` links a leaf ``a`` to its only centre ``b``
    and no centre is itself a leaf.

    Small-star output links each node to the smallest id around it, so a
    star forest means every component is one star around its minimum: the
    loop is done.  One aggregation by node decides it.
    """
    roles = (edges.select(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("leaf"),
                                       F.lit(1).alias("centre"))))
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return per_node.where((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("centre") == 1))).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of
    the node's connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    shrink every component to a star around its smallest id in
    O(log^2 n) rounds, whatever the diameter; the loop ends once the edges
    form a star forest.  Nodes of very high degree only appear
    as grouping keys of ``min`` (partially aggregated before the shuffle)
    and as the key of an equi-join that AQE's skew handling splits.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = (edges.select(F.col("a").alias("node"))
             .unionByName(edges.select(F.col("b").alias("node"))).distinct())
    current = edges.where(F.col("a") != F.col("b")).select("a", "b").checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # The settled edges point every non-minimal node at its component's minimum.
    pointer = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.join(pointer, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def duplicate_question_clusters(post_links: DataFrame) -> DataFrame:
    """``(PostId, cluster_id, cluster_size)`` for every post on a duplicate link.

    Clusters are the connected components of the undirected duplicate links,
    named by their smallest post Id.  Posts need not be stored.
    """
    comp = connected_components(duplicate_edges(post_links))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("PostId"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def asker_answerer_edges(posts: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: answers by ``dst`` to questions asked by ``src``.

    Posts stored twice count once (newest snapshot).  Self-answers and posts
    without an owner are left out.
    """
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "OwnerUserId"])
    q = latest.where(F.col("PostTypeId") == 1).select(F.col("Id").alias("_qid"),
                                                      F.col("OwnerUserId").alias("src"))
    a = latest.where(F.col("PostTypeId") == 2).select(F.col("ParentId").alias("_parent"),
                                                      F.col("OwnerUserId").alias("dst"))
    return (a.join(q, same_key(F.col("_parent"), F.col("_qid")))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def _next_ranks(shares: DataFrame, ranks: DataFrame, damping: float, base: float) -> DataFrame:
    """``ranks (node, dangling, rank)`` one step on, with the rank before it as ``_old``.

    Both joins merge shuffled sides: broadcasts would send every node through the driver in every step.
    """
    inflow = (shares.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
              .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("_in")))
    return (ranks.join(inflow.hint("merge"), "node", "left")
            .select("node", "dangling",
                    (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"),
                    F.col("rank").alias("_old")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank ``(node, rank)`` over ``(src, dst, weight)`` edges.

    Every step gives each node ``(1 - damping) / N`` plus ``damping`` times
    its in-flow, where a node passes rank along its out-edges in proportion
    to their weight and a node with no out-edges spreads its rank evenly
    over all ``N`` nodes.  Ranks start uniform and the loop ends when the
    summed absolute change drops below ``tol``.

    Per step: one join of the (node-partitioned) edge shares with the
    current ranks, one partial-then-final sum by destination, one join back
    onto all nodes, then one aggregate that yields the two scalars reaching
    the driver (the change and the next step's dangling mass).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = (edges.join(out_w, "src")
              .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
              .checkpoint())
    nodes = (edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
             .distinct().join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                              "node", "left")
             .select("node", F.col("dangling").isNull().alias("dangling"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = _next_ranks(shares, ranks, damping, base).checkpoint()
        change, dangling_mass = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        ranks = nxt.drop("_old")
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} steps")
    return ranks.select("node", "rank")


def user_interaction_rank(posts: DataFrame) -> DataFrame:
    """``(user_id, rank)``: PageRank over the asker-to-answerer graph."""
    return (pagerank(asker_answerer_edges(posts))
            .select(F.col("node").alias("user_id"), "rank"))
