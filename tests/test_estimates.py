"""Sketches and samples stay within their stated error of the exact answer."""

from __future__ import annotations

import math
from collections import defaultdict

from qa_analytics import jobs
from qa_analytics.operators import estimates, response

from util import duck

LATEST_POSTS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
"""


def test_quantile_sketch_ranks_within_error(spark, sf_mid):
    accuracy = 100
    exact = defaultdict(list)
    for r in jobs.question_response_times(spark, sf_mid).collect():
        if r.first_answer_at is not None:
            exact[r.asked_at.year].append(r.hours_to_first)
    posts = spark.read.parquet(f"{sf_mid}/posts.parquet")
    got = response.approx_response_time_quantiles(posts, accuracy).collect()
    assert {r.year for r in got} == set(exact)
    for r in got:
        values = exact[r.year]
        n = len(values)
        assert r.answered == n
        slack = n / accuracy + 1
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < est for v in values)
            upto = sum(v <= est for v in values)
            assert est in values
            assert below <= p * n + slack and upto >= p * n - slack, (r.year, p, below, upto, n)


def test_distinct_user_sketch_close_to_exact(spark, sf_mid):
    con = duck(sf_mid)
    posters = dict(con.execute(f"""
        SELECT year(CreationDate), count(DISTINCT OwnerUserId) FROM ({LATEST_POSTS})
        WHERE OwnerUserId IS NOT NULL GROUP BY 1""").fetchall())
    commenters = dict(con.execute("""
        SELECT year(CreationDate), count(DISTINCT UserId) FROM comments
        WHERE UserId IS NOT NULL GROUP BY 1""").fetchall())
    got = jobs.approx_users_per_year(spark, sf_mid).collect()
    assert {r.year for r in got} == set(posters) | set(commenters)
    for r in got:
        for est, want in ((r.posters, posters.get(r.year, 0)), (r.commenters, commenters.get(r.year, 0))):
            assert abs(est - want) <= max(2.0, 0.05 * want), (r.year, est, want)


def test_comment_sample_is_a_fair_stable_bernoulli_sample(spark, sf_mid):
    con = duck(sf_mid)
    total = con.execute("SELECT count(DISTINCT Id) FROM comments").fetchone()[0]
    fraction = 0.2
    comments = spark.read.parquet(f"{sf_mid}/comments.parquet")
    posts = spark.read.parquet(f"{sf_mid}/posts.parquet")
    first = estimates.sampled_comments_by_post_type(comments, posts, fraction, seed=5).collect()
    again = estimates.sampled_comments_by_post_type(comments, posts, fraction, seed=5).collect()
    assert sorted(first) == sorted(again)
    sampled = sum(r.sampled for r in first)
    spread = 4 * math.sqrt(total * fraction * (1 - fraction))
    assert abs(sampled - fraction * total) <= spread, (sampled, total)
    for r in first:
        assert math.isclose(r.estimated, r.sampled / fraction)
    # Copies of a comment Id are kept or dropped together, so the sampled
    # count is a count of distinct Ids.
    kept = (comments.where(estimates.bernoulli_keep("Id", fraction, 5))
            .select("Id").distinct().count())
    assert kept == sampled
