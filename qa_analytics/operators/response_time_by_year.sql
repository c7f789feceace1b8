-- Answered questions, exact median hours to the first answer and the share within a day.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
firsts AS (SELECT ParentId AS Id, min(CreationDate) AS first_answer_at FROM latest_posts
           WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY 1),
answered AS (
    SELECT CAST(year(q.CreationDate) AS INTEGER) AS year,
           (epoch_us(f.first_answer_at) - epoch_us(q.CreationDate)) / 3600e6 AS h
    FROM latest_posts q JOIN firsts f ON f.Id = q.Id WHERE q.PostTypeId = 1
)
SELECT year, count(*) AS answered, median(h) AS median_hours,
       round_even(count(*) FILTER (h <= 24) / count(*)::DOUBLE, 4) AS within_day
FROM answered GROUP BY year
