-- Posts whose stored CommentCount differs from the distinct comments present.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
counts AS (SELECT PostId, count(DISTINCT Id) AS comments FROM comments GROUP BY 1)
SELECT p.Id, p.CommentCount, coalesce(c.comments, 0) AS comments
FROM latest_posts p LEFT JOIN counts c ON c.PostId = p.Id
WHERE coalesce(p.CommentCount, 0) <> coalesce(c.comments, 0)
