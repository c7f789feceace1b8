-- Per tag, the ten users whose answers earned the highest total score; ties at the cut stay.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
question_tags AS (
    SELECT DISTINCT Id, AcceptedAnswerId, tag FROM (
        SELECT Id, AcceptedAnswerId, lower(trim(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^>]*)>', 1)))) AS tag
        FROM latest_posts WHERE PostTypeId = 1)
    WHERE tag <> ''
),
per_user AS (
    SELECT q.tag, a.OwnerUserId, count(*) AS answers, sum(coalesce(a.Score, 0))::BIGINT AS score,
           count(*) FILTER (q.AcceptedAnswerId = a.Id) AS accepted
    FROM latest_posts a JOIN question_tags q ON a.ParentId = q.Id
    WHERE a.PostTypeId = 2 AND a.OwnerUserId IS NOT NULL
    GROUP BY ALL HAVING score > 0
)
SELECT tag, OwnerUserId, answers, score, accepted, (rank() OVER (PARTITION BY tag ORDER BY score DESC))::INT AS rank
FROM per_user QUALIFY rank <= 10
