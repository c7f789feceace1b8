-- Distinct posting, commenting, both and either users per calendar year.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
posters AS (SELECT DISTINCT CAST(year(CreationDate) AS INTEGER) AS year, OwnerUserId AS u
            FROM latest_posts WHERE OwnerUserId IS NOT NULL),
commenters AS (SELECT DISTINCT CAST(year(CreationDate) AS INTEGER) AS year, UserId AS u
               FROM (SELECT DISTINCT Id, UserId, CreationDate FROM comments) WHERE UserId IS NOT NULL),
everyone AS (SELECT year, u, max(p) AS p, max(c) AS c FROM (
    SELECT year, u, 1 AS p, 0 AS c FROM posters UNION ALL SELECT year, u, 0, 1 FROM commenters)
    GROUP BY year, u)
SELECT year, count(*) FILTER (p = 1) AS posters, count(*) FILTER (c = 1) AS commenters,
       count(*) FILTER (p = 1 AND c = 1) AS both, count(*) AS active
FROM everyone GROUP BY year
