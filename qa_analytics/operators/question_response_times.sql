-- Hours from each question to its first answer and to its accepted answer.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
firsts AS (SELECT ParentId AS Id, min(CreationDate) AS first_answer_at FROM latest_posts
           WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY 1)
SELECT q.Id, q.CreationDate AS asked_at, f.first_answer_at,
       (epoch_us(f.first_answer_at) - epoch_us(q.CreationDate)) / 3600e6 AS hours_to_first,
       q.AcceptedAnswerId,
       (epoch_us(a.CreationDate) - epoch_us(q.CreationDate)) / 3600e6 AS hours_to_accepted
FROM latest_posts q LEFT JOIN firsts f ON f.Id = q.Id LEFT JOIN latest_posts a ON a.Id = q.AcceptedAnswerId
WHERE q.PostTypeId = 1
