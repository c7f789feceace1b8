-- Distinct posts per calendar year and post type label.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
)
SELECT CAST(year(CreationDate) AS INTEGER) AS year,
       CASE PostTypeId WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Orphaned tag wiki'
        WHEN 4 THEN 'Tag wiki excerpt' WHEN 5 THEN 'Tag wiki' WHEN 6 THEN 'Moderator nomination'
        WHEN 7 THEN 'Wiki placeholder' WHEN 8 THEN 'Privilege wiki' ELSE 'Unknown' END AS post_type,
       count(DISTINCT Id) AS posts
FROM latest_posts GROUP BY 1, 2
