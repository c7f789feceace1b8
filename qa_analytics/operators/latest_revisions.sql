-- The newest body revision per post, and whether the stored Body equals it.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
revs AS (SELECT DISTINCT Id, PostId, CreationDate, Text FROM post_history
         WHERE PostHistoryTypeId IN (2, 5, 8) AND Text IS NOT NULL AND PostId IS NOT NULL),
newest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY PostId ORDER BY CreationDate DESC, Id DESC) AS rn FROM revs)
    WHERE rn = 1)
SELECT n.PostId, n.Id AS revision_id, n.CreationDate AS revised_at, n.Text AS body,
       CASE WHEN p.Body IS NULL THEN NULL ELSE p.Body = n.Text END AS matches_post
FROM newest n LEFT JOIN latest_posts p ON p.Id = n.PostId
