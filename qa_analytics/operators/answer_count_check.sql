-- Questions whose stored AnswerCount differs from the answer posts present.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
counts AS (SELECT ParentId, count(DISTINCT Id) AS answers FROM latest_posts WHERE PostTypeId = 2 GROUP BY 1)
SELECT q.Id, q.AnswerCount, coalesce(c.answers, 0) AS answers
FROM latest_posts q LEFT JOIN counts c ON c.ParentId = q.Id
WHERE q.PostTypeId = 1 AND coalesce(q.AnswerCount, 0) <> coalesce(c.answers, 0)
