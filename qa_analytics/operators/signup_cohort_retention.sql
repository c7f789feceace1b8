-- Active members of each sign-up year cohort, per later activity year.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
cohorts AS (SELECT Id AS u, CAST(year(CreationDate) AS INTEGER) AS cohort_year FROM users
            WHERE CreationDate IS NOT NULL),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY 1),
activity AS (
    SELECT DISTINCT u, year FROM (
        SELECT OwnerUserId AS u, CAST(year(CreationDate) AS INTEGER) AS year FROM latest_posts
        WHERE OwnerUserId IS NOT NULL
        UNION ALL
        SELECT UserId, CAST(year(CreationDate) AS INTEGER) FROM comments WHERE UserId IS NOT NULL)
),
active AS (
    SELECT c.cohort_year, a.year AS activity_year, count(DISTINCT c.u) AS active
    FROM cohorts c JOIN activity a ON a.u = c.u WHERE a.year >= c.cohort_year GROUP BY 1, 2
)
SELECT a.cohort_year, a.activity_year, s.cohort_size, a.active,
       CASE WHEN s.cohort_size = 0 THEN NULL ELSE round_even(a.active / s.cohort_size::DOUBLE, 4) END AS rate
FROM active a JOIN sizes s USING (cohort_year)
