-- Stored Score against up votes minus down votes, per stored post.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
v AS (SELECT PostId, count(*) FILTER (VoteTypeId = 2) AS up, count(*) FILTER (VoteTypeId = 3) AS down
      FROM (SELECT DISTINCT Id, PostId, VoteTypeId FROM votes) GROUP BY 1)
SELECT p.Id, coalesce(v.up, 0) AS up, coalesce(v.down, 0) AS down,
       coalesce(v.up, 0) - coalesce(v.down, 0) AS vote_score, p.Score,
       p.Score <> coalesce(v.up, 0) - coalesce(v.down, 0) AS differs
FROM latest_posts p LEFT JOIN v ON v.PostId = p.Id
