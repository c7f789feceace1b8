-- Distinct votes and voted posts per calendar year and vote type.
WITH labels(code, label) AS (VALUES
    (1, 'AcceptedByOriginator'), (2, 'UpMod'), (3, 'DownMod'), (4, 'Offensive'), (5, 'Favorite'),
    (6, 'Close'), (7, 'Reopen'), (8, 'BountyStart'), (9, 'BountyClose'), (10, 'Deletion'),
    (11, 'Undeletion'), (12, 'Spam'), (15, 'ModeratorReview'), (16, 'ApproveEditSuggestion')),
v AS (SELECT CAST(year(CreationDate) AS INTEGER) AS year, CAST(coalesce(VoteTypeId, 0) AS BIGINT) AS vote_type_id,
             Id, PostId FROM votes),
counts AS (SELECT year, vote_type_id, count(DISTINCT Id) AS votes, count(DISTINCT PostId) AS posts
           FROM v GROUP BY 1, 2)
SELECT c.year, c.vote_type_id, l.label AS vote_type, c.votes, c.posts
FROM counts c LEFT JOIN labels l ON l.code = c.vote_type_id
