-- Close and reopen events per calendar year, with duplicate closes and close voters.
WITH h AS (
    SELECT DISTINCT Id, PostHistoryTypeId, PostId, CreationDate, Text
    FROM post_history WHERE PostHistoryTypeId IN (10, 11)
),
d AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, PostHistoryTypeId = 10 AS closed, PostId,
           CASE WHEN PostHistoryTypeId = 10 AND json_valid(Text)
                THEN json_extract(Text, '$.OriginalQuestionIds') END AS originals,
           CASE WHEN PostHistoryTypeId = 10 AND json_valid(Text)
                THEN json_extract(Text, '$.Voters') END AS voters
    FROM h
)
SELECT year,
       count(*) FILTER (closed) AS close_events,
       count(DISTINCT PostId) FILTER (closed) AS questions_closed,
       count(*) FILTER (closed AND json_type(originals) = 'ARRAY' AND json_array_length(originals) > 0)
           AS duplicate_closes,
       round(avg(CASE WHEN json_type(voters) = 'ARRAY' THEN json_array_length(voters) END), 4)
           AS avg_close_voters,
       count(*) FILTER (NOT closed) AS reopen_events,
       count(DISTINCT PostId) FILTER (NOT closed) AS questions_reopened
FROM d GROUP BY 1
