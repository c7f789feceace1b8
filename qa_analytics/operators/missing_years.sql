-- Known post types with no comment in a year of the overall comment-year span.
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
),
present AS (
    SELECT DISTINCT CAST(year(CreationDate) AS INTEGER) AS year, post_type FROM typed_comments
    WHERE CreationDate IS NOT NULL
),
span AS (
    SELECT CAST(range AS INTEGER) AS year FROM range(
        (SELECT min(year) FROM present), (SELECT max(year) FROM present) + 1)
),
known(post_type) AS (VALUES ('Question'), ('Answer'), ('Orphaned tag wiki'), ('Tag wiki excerpt'),
    ('Tag wiki'), ('Moderator nomination'), ('Wiki placeholder'), ('Privilege wiki'))
SELECT k.post_type, s.year FROM known k, span s
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.year = s.year AND p.post_type = k.post_type)
