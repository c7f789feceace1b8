-- Every revision of a post with the title, body and tags that stood after it.
WITH rows AS (
    SELECT DISTINCT Id, PostId, CreationDate, Text, PostHistoryTypeId AS kind,
           coalesce('guid ' || RevisionGUID, 'id ' || Id) AS revision
    FROM post_history WHERE PostHistoryTypeId BETWEEN 1 AND 9 AND PostId IS NOT NULL AND Text IS NOT NULL
),
revisions AS (
    SELECT PostId, revision, min(CreationDate) AS revised_at, min(Id) AS first_id,
           arg_max(Text, Id) FILTER (kind IN (1, 4, 7)) AS title,
           arg_max(Text, Id) FILTER (kind IN (2, 5, 8)) AS body,
           arg_max(Text, Id) FILTER (kind IN (3, 6, 9)) AS tags
    FROM rows GROUP BY PostId, revision
)
SELECT PostId, row_number() OVER w::INT AS version, revised_at, lead(revised_at) OVER w AS valid_until,
       last_value(title IGNORE NULLS) OVER w AS title, last_value(body IGNORE NULLS) OVER w AS body,
       last_value(tags IGNORE NULLS) OVER w AS tags
FROM revisions WINDOW w AS (PARTITION BY PostId ORDER BY revised_at, first_id)
