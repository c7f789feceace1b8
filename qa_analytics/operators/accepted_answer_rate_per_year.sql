-- Questions, answered questions and accepted questions per question year.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
answered AS (SELECT DISTINCT ParentId AS Id FROM latest_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
per_year AS (
    SELECT CAST(year(q.CreationDate) AS INTEGER) AS year, count(*) AS questions,
           count(*) FILTER (q.Id IN (SELECT Id FROM answered)) AS answered,
           count(*) FILTER (q.AcceptedAnswerId IS NOT NULL) AS accepted
    FROM latest_posts q WHERE q.PostTypeId = 1 GROUP BY 1
)
SELECT year, questions, answered, accepted,
       CASE WHEN questions = 0 THEN NULL ELSE round_even(accepted / questions::DOUBLE, 4) END AS accept_rate
FROM per_year
