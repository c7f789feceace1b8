"""Graph jobs: duplicate clusters and PageRank, against brute-force answers."""

from __future__ import annotations

import numpy as np

from qa_analytics import jobs
from qa_analytics.operators import graphs

from util import duck, rows_of


def test_clusters_on_built_links(spark):
    # A long chain (large diameter), a self-link, a reversed repeat, a link of
    # another type and NULL ends.
    chain = [(i, 100 + i, 101 + i, 3) for i in range(30)]
    odd = [(50, 7, 7, 3), (51, 101, 100, 3), (52, 5, 6, 1), (53, None, 9, 3),
           (54, 9, None, 3), (55, 300, 200, 3), (56, 200, 250, 3)]
    links = spark.createDataFrame(chain + odd, "Id long, PostId long, RelatedPostId long, LinkTypeId long")
    got = rows_of(graphs.duplicate_question_clusters(links).collect())
    want = [(p, 100, 31) for p in range(100, 131)] + [(7, 7, 1)] \
        + [(200, 200, 3), (250, 200, 3), (300, 200, 3)]
    assert got == rows_of(want)


def _pagerank_brute(edges: dict[tuple[int, int], int], damping=0.85, tol=1e-10):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (s, d), c in edges.items():
        w[idx[s], idx[d]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    while True:
        flow = np.zeros(n)
        has_out = out > 0
        flow += (rank[has_out, None] * w[has_out] / out[has_out, None]).sum(axis=0)
        new = (1 - damping) / n + damping * (flow + rank[~has_out].sum() / n)
        change = np.abs(new - rank).sum()
        rank = new
        if change < tol:
            break
    return {nodes[i]: rank[i] for i in range(n)}


def test_pagerank_matches_brute_force(spark, sf_mid):
    con = duck(sf_mid)
    edge_rows = con.execute("""
        WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id
              ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST,
                       CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) rn FROM posts) WHERE rn = 1)
        SELECT q.OwnerUserId, a.OwnerUserId, count(*) FROM p a JOIN p q ON a.ParentId = q.Id
        WHERE a.PostTypeId = 2 AND q.PostTypeId = 1 AND a.OwnerUserId IS NOT NULL
          AND q.OwnerUserId IS NOT NULL AND a.OwnerUserId <> q.OwnerUserId
        GROUP BY 1, 2""").fetchall()
    want = _pagerank_brute({(s, d): c for s, d, c in edge_rows})
    got = {r.user_id: r.rank for r in jobs.user_interaction_rank(spark, sf_mid).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9, k


def test_pagerank_dangling_and_weights(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (1, 3, 1), (4, 3, 2)], "src long, dst long, weight long")
    got = {r.node: r.rank for r in graphs.pagerank(edges).collect()}
    want = _pagerank_brute({(1, 2): 3, (2, 1): 1, (1, 3): 1, (4, 3): 2})
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_steps_send_no_ranks_to_the_driver(spark, capsys):
    shares = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5)], "src long, dst long, share double")
    ranks = spark.createDataFrame([(1, False, 0.5), (2, False, 0.25), (3, True, 0.25)], "node long, dangling boolean, rank double")
    step = graphs._next_ranks(shares, ranks, 0.5, 0.25)
    assert {r.node: r.rank for r in step.collect()} == {1: 0.3125, 2: 0.5, 3: 0.3125}
    step.explain()  # the plan that ran, with joins chosen by measured sizes
    assert "Broadcast" not in capsys.readouterr().out
