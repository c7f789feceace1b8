-- Comments with a known author per commenting user, by comment year.
WITH distinct_comments AS (SELECT DISTINCT Id, PostId, CreationDate, UserId FROM comments),
avg_comments AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year,
           count(DISTINCT Id) FILTER (UserId IS NOT NULL) AS comments,
           count(DISTINCT UserId) AS users
    FROM distinct_comments GROUP BY 1
)
SELECT year, comments, users, CASE WHEN users = 0 THEN NULL ELSE round_even(comments / users::DOUBLE, 4) END AS per_user FROM avg_comments
