-- The twenty stored posts with the most distinct comments, ties at the cut kept.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
counts AS (
    SELECT c.PostId, count(DISTINCT c.Id) AS comments FROM comments c
    WHERE c.PostId IN (SELECT Id FROM latest_posts) GROUP BY c.PostId
),
ranked AS (
    SELECT c.PostId, CASE p.PostTypeId WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Orphaned tag wiki'
        WHEN 4 THEN 'Tag wiki excerpt' WHEN 5 THEN 'Tag wiki' WHEN 6 THEN 'Moderator nomination'
        WHEN 7 THEN 'Wiki placeholder' WHEN 8 THEN 'Privilege wiki' ELSE 'Unknown' END AS post_type,
        c.comments, CAST(rank() OVER (ORDER BY c.comments DESC) AS INTEGER) AS rank
    FROM counts c JOIN latest_posts p ON p.Id = c.PostId
)
SELECT PostId, post_type, comments, rank FROM ranked WHERE rank <= 20
