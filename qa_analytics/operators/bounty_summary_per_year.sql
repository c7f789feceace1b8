-- Bounties started and closed per year, with the amounts and the users who offered them.
WITH v AS (SELECT DISTINCT Id, VoteTypeId, UserId, CreationDate, BountyAmount FROM votes
           WHERE VoteTypeId IN (8, 9))
SELECT CAST(year(CreationDate) AS INTEGER) AS year,
       count(*) FILTER (VoteTypeId = 8) AS started,
       CAST(coalesce(sum(BountyAmount) FILTER (VoteTypeId = 8), 0) AS BIGINT) AS started_amount,
       count(*) FILTER (VoteTypeId = 9) AS closed,
       CAST(coalesce(sum(BountyAmount) FILTER (VoteTypeId = 9), 0) AS BIGINT) AS closed_amount,
       count(DISTINCT UserId) FILTER (VoteTypeId = 8) AS users
FROM v GROUP BY 1
