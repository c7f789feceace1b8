-- Per close voter: close events, questions, duplicate closes, first and last close vote.
WITH h AS (
    SELECT DISTINCT Id, PostId, CreationDate, Text FROM post_history WHERE PostHistoryTypeId = 10
),
d AS (
    SELECT Id, PostId, CreationDate,
           json_type(json_extract(Text, '$.OriginalQuestionIds')) = 'ARRAY'
               AND json_array_length(json_extract(Text, '$.OriginalQuestionIds')) > 0 AS dup,
           json_extract(Text, '$.Voters') AS voters
    FROM h WHERE json_valid(Text)
),
v AS (
    SELECT Id, PostId, CreationDate, dup,
           CAST(json_extract(unnest(CAST(voters AS JSON[])), '$.Id') AS BIGINT) AS voter_id
    FROM d WHERE json_type(voters) = 'ARRAY'
)
SELECT voter_id, count(DISTINCT Id) AS close_votes, count(DISTINCT PostId) AS questions,
       count(DISTINCT Id) FILTER (dup) AS duplicate_votes,
       min(CreationDate) AS first_vote, max(CreationDate) AS last_vote
FROM v WHERE voter_id IS NOT NULL GROUP BY 1
