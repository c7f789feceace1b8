-- One profile row per user: posts by type, comments, badges by class, first and last activity.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
p AS (SELECT OwnerUserId AS u, count(*) FILTER (PostTypeId = 1) AS questions,
             count(*) FILTER (PostTypeId = 2) AS answers, min(CreationDate) AS pmin, max(CreationDate) AS pmax
      FROM latest_posts WHERE OwnerUserId IS NOT NULL GROUP BY 1),
c AS (SELECT UserId AS u, count(DISTINCT Id) AS comments, min(CreationDate) AS cmin, max(CreationDate) AS cmax
      FROM comments WHERE UserId IS NOT NULL GROUP BY 1),
b AS (SELECT UserId AS u, count(*) FILTER (Class = 1) AS gold, count(*) FILTER (Class = 2) AS silver,
             count(*) FILTER (Class = 3) AS bronze FROM badges WHERE UserId IS NOT NULL GROUP BY 1)
SELECT users.Id, coalesce(questions, 0) AS questions, coalesce(answers, 0) AS answers,
       coalesce(comments, 0) AS comments, coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver,
       coalesce(bronze, 0) AS bronze,
       CASE WHEN pmin IS NULL THEN cmin WHEN cmin IS NULL THEN pmin ELSE least(pmin, cmin) END AS first_activity,
       CASE WHEN pmax IS NULL THEN cmax WHEN cmax IS NULL THEN pmax ELSE greatest(pmax, cmax) END AS last_activity
FROM users LEFT JOIN p ON p.u = users.Id LEFT JOIN c ON c.u = users.Id LEFT JOIN b ON b.u = users.Id
