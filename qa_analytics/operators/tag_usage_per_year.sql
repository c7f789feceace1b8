-- Questions, their answers and accepted questions per question year and tag.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
question_tags AS (
    SELECT DISTINCT Id, tag FROM (
        SELECT Id, lower(trim(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^>]*)>', 1)))) AS tag
        FROM latest_posts WHERE PostTypeId = 1)
    WHERE tag <> ''
),
answer_counts AS (SELECT ParentId AS Id, count(*) AS answers FROM latest_posts
                  WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY 1)
SELECT CAST(year(q.CreationDate) AS INTEGER) AS year, t.tag, count(*) AS questions,
       CAST(coalesce(sum(a.answers), 0) AS BIGINT) AS answers,
       count(*) FILTER (q.AcceptedAnswerId IS NOT NULL) AS accepted
FROM question_tags t JOIN latest_posts q ON q.Id = t.Id LEFT JOIN answer_counts a ON a.Id = q.Id
GROUP BY 1, 2
