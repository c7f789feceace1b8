-- Answers written and answers accepted by some question, by answer year.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
accepted_ids AS (SELECT DISTINCT AcceptedAnswerId AS Id FROM latest_posts WHERE PostTypeId = 1)
SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(DISTINCT Id) AS answers,
       count(DISTINCT Id) FILTER (Id IN (SELECT Id FROM accepted_ids WHERE Id IS NOT NULL)) AS accepted
FROM latest_posts WHERE PostTypeId = 2 GROUP BY 1
