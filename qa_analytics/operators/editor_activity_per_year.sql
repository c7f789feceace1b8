-- Revision events, distinct editors and the housekeeping account's share per year.
WITH h AS (SELECT DISTINCT Id, UserId, CreationDate FROM post_history),
per_year AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(*) AS events, count(DISTINCT UserId) AS editors,
           count(*) FILTER (UserId = -1) AS community_events
    FROM h GROUP BY 1
)
SELECT year, events, editors, community_events,
       CASE WHEN events = 0 THEN NULL ELSE round_even(community_events / events::DOUBLE, 4) END AS community_share
FROM per_year
