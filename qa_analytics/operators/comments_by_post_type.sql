-- Distinct comments per post type label, with the share of all distinct comments.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
distinct_comments AS (SELECT DISTINCT Id, PostId, CreationDate, UserId FROM comments),
typed_comments AS (
    SELECT c.Id, c.PostId, c.CreationDate, c.UserId, CASE p.PostTypeId WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Orphaned tag wiki'
        WHEN 4 THEN 'Tag wiki excerpt' WHEN 5 THEN 'Tag wiki' WHEN 6 THEN 'Moderator nomination'
        WHEN 7 THEN 'Wiki placeholder' WHEN 8 THEN 'Privilege wiki' ELSE 'Unknown' END AS post_type
    FROM distinct_comments c LEFT JOIN latest_posts p ON c.PostId = p.Id
)
SELECT post_type, count(*) AS comments,
       round_even(100.0 * count(*) / (SELECT count(*) FROM typed_comments), 4) AS pct
FROM typed_comments GROUP BY post_type
