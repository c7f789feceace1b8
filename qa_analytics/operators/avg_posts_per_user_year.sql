-- Posts with a known owner per posting user, by post year.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
avg_posts AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year,
           count(DISTINCT Id) FILTER (OwnerUserId IS NOT NULL) AS posts,
           count(DISTINCT OwnerUserId) AS users
    FROM latest_posts GROUP BY 1
)
SELECT year, posts, users, CASE WHEN users = 0 THEN NULL ELSE round_even(posts / users::DOUBLE, 4) END AS per_user FROM avg_posts
