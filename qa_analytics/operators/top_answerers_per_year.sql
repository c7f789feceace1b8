-- The ten users with the most answers per answer year, ties at the cut kept.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
accepted AS (SELECT DISTINCT AcceptedAnswerId AS Id FROM latest_posts
             WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL),
per_user AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, OwnerUserId, count(DISTINCT Id) AS answers,
           count(DISTINCT Id) FILTER (Id IN (SELECT Id FROM accepted)) AS accepted
    FROM latest_posts WHERE PostTypeId = 2 AND OwnerUserId IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY answers DESC) AS INTEGER) AS rank FROM per_user)
SELECT year, OwnerUserId, answers, accepted, rank FROM ranked WHERE rank <= 10
