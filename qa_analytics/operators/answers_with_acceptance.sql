-- Every answer flagged by whether any question accepted it.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
accepted AS (SELECT DISTINCT AcceptedAnswerId AS Id FROM latest_posts
             WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL)
SELECT a.Id, a.ParentId, a.CreationDate, a.Id IN (SELECT Id FROM accepted) AS is_accepted
FROM latest_posts a WHERE a.PostTypeId = 2
