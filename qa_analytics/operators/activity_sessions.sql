-- Sessions of each user's posts and comments, split at gaps of more than thirty minutes.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
events AS (
    SELECT OwnerUserId AS u, CreationDate AS t, 1 AS is_post FROM latest_posts WHERE OwnerUserId IS NOT NULL
    UNION ALL
    SELECT UserId, CreationDate, 0 FROM (SELECT DISTINCT Id, UserId, CreationDate FROM comments)
    WHERE UserId IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800e6
                   THEN 1 ELSE 0 END AS new_session
    FROM events WINDOW w AS (PARTITION BY u ORDER BY t)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY u ORDER BY t, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM flagged
)
SELECT u AS user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(*) FILTER (is_post = 1) AS posts, count(*) FILTER (is_post = 0) AS comments
FROM numbered GROUP BY u, s
