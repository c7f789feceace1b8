-- Each user's reputation rebuilt from votes, accepted answers and bounties, beside the stored figure.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
p AS (SELECT * FROM latest_posts WHERE PostTypeId IN (1, 2) AND OwnerUserId IS NOT NULL),
v AS (SELECT DISTINCT Id, PostId, VoteTypeId, UserId, CreationDate, BountyAmount
      FROM votes WHERE VoteTypeId IN (2, 3, 8, 9)),
ev AS (
    SELECT p.OwnerUserId AS u, CAST(v.CreationDate AS DATE) AS day, v.VoteTypeId,
           CASE WHEN v.VoteTypeId = 2 THEN
                CASE WHEN p.PostTypeId = 2 THEN 10
                     WHEN CAST(v.CreationDate AS DATE) < DATE '2019-11-13' THEN 5 ELSE 10 END END AS up_rep,
           v.BountyAmount
    FROM v JOIN p ON p.Id = v.PostId
    WHERE v.VoteTypeId <> 8
      AND (p.CommunityOwnedDate IS NULL OR CAST(v.CreationDate AS DATE) < CAST(p.CommunityOwnedDate AS DATE))
),
daily AS (
    SELECT u, day, coalesce(sum(up_rep), 0) AS up_rep,
           count(*) FILTER (VoteTypeId = 3) AS down, count(*) FILTER (VoteTypeId = 2) AS up,
           sum(BountyAmount) FILTER (VoteTypeId = 9) AS bounty_in
    FROM ev GROUP BY 1, 2
),
by_owner AS (
    SELECT u, sum(least(up_rep, 200) - 2 * down) AS vote_rep, sum(up) AS up, sum(down) AS down,
           count(*) FILTER (up_rep > 200) AS capped_days, sum(bounty_in) AS bounty_in
    FROM daily GROUP BY 1
),
pairs AS (
    SELECT q.OwnerUserId AS asker, a.OwnerUserId AS answerer
    FROM p q JOIN p a ON a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
    WHERE q.PostTypeId = 1 AND q.OwnerUserId <> a.OwnerUserId
),
accepts AS (
    SELECT u, sum(rep) AS accept_rep, sum(is_answer) AS accepted FROM (
        SELECT answerer AS u, 15 AS rep, 1 AS is_answer FROM pairs
        UNION ALL SELECT asker, 2, 0 FROM pairs) GROUP BY 1
),
spent AS (SELECT UserId AS u, sum(BountyAmount) AS bounty_out FROM v
          WHERE VoteTypeId = 8 AND UserId IS NOT NULL GROUP BY 1),
r AS (
    SELECT users.Id, users.Reputation,
           greatest(1, 1 + coalesce(b.vote_rep, 0) + coalesce(a.accept_rep, 0) + coalesce(b.bounty_in, 0)
                    - coalesce(s.bounty_out, 0)) AS rebuilt,
           b.up, b.down, a.accepted, b.capped_days, b.bounty_in, s.bounty_out
    FROM users LEFT JOIN by_owner b ON b.u = users.Id LEFT JOIN accepts a ON a.u = users.Id
    LEFT JOIN spent s ON s.u = users.Id
)
SELECT Id AS user_id, Reputation AS reputation, rebuilt AS rebuilt_reputation,
       Reputation - rebuilt AS difference, coalesce(up, 0) AS up_votes, coalesce(down, 0) AS down_votes,
       coalesce(accepted, 0) AS accepted_answers, coalesce(capped_days, 0) AS capped_days,
       coalesce(bounty_in, 0) AS bounty_earned, coalesce(bounty_out, 0) AS bounty_spent
FROM r
