-- Distinct known owners per post type, by owner sign-up year and overall.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
owned AS (
    SELECT CASE p.PostTypeId WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Orphaned tag wiki'
        WHEN 4 THEN 'Tag wiki excerpt' WHEN 5 THEN 'Tag wiki' WHEN 6 THEN 'Moderator nomination'
        WHEN 7 THEN 'Wiki placeholder' WHEN 8 THEN 'Privilege wiki' ELSE 'Unknown' END AS post_type, p.OwnerUserId AS owner,
           CAST(year(u.CreationDate) AS INTEGER) AS signup_year
    FROM latest_posts p JOIN users u ON p.OwnerUserId = u.Id
)
SELECT post_type, signup_year, count(DISTINCT owner) AS users FROM owned
WHERE signup_year IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT post_type, NULL, count(DISTINCT owner) FROM owned GROUP BY 1
