-- Answers received (site counter) and accepted questions, by question year.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
by_question AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, CAST(coalesce(sum(AnswerCount), 0) AS BIGINT) AS answers,
           count(*) FILTER (AcceptedAnswerId IS NOT NULL) AS accepted
    FROM latest_posts WHERE PostTypeId = 1 GROUP BY 1
)
SELECT year, answers, accepted FROM by_question
