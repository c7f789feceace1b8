-- The hundred tag pairs carried together by the most questions, ties at the cut kept.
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
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.Id) AS questions
    FROM question_tags a JOIN question_tags b ON a.Id = b.Id AND a.tag < b.tag GROUP BY 1, 2
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY questions DESC) AS INTEGER) AS rank FROM pairs)
SELECT tag_a, tag_b, questions, rank FROM ranked WHERE rank <= 100
