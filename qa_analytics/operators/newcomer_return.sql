-- Newcomers and those who came back within a year, by the fate of their first question.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
firsts AS (
    SELECT OwnerUserId AS "user", Id, CreationDate AS first_at, AcceptedAnswerId FROM latest_posts
    WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL AND OwnerUserId <> -1 AND CreationDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY OwnerUserId ORDER BY CreationDate, Id) = 1
),
activity AS (
    SELECT OwnerUserId AS "user", CreationDate AS at FROM latest_posts
    UNION ALL SELECT UserId, CreationDate FROM comments
),
judged AS (
    SELECT year(first_at)::INT AS year,
           CASE WHEN AcceptedAnswerId IS NOT NULL THEN 'accepted'
                WHEN Id IN (SELECT ParentId FROM latest_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL) THEN 'answered'
                ELSE 'unanswered' END AS outcome,
           EXISTS (SELECT 1 FROM activity a WHERE a."user" = f."user" AND a.at > first_at + INTERVAL 30 DAY
                   AND a.at <= first_at + INTERVAL 365 DAY) AS came_back
    FROM firsts f
    WHERE first_at + INTERVAL 365 DAY <= (SELECT max(CreationDate) FROM latest_posts)
)
SELECT year, outcome, count(*) AS newcomers, count(*) FILTER (came_back) AS returned,
       round_even(count(*) FILTER (came_back) / count(*), 4) AS rate
FROM judged GROUP BY ALL
