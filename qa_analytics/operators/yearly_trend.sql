-- Year-on-year change and peak flag of each yearly engagement metric.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
distinct_comments AS (SELECT DISTINCT Id, PostId, CreationDate, UserId FROM comments),
avg_comments AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year,
           count(DISTINCT Id) FILTER (UserId IS NOT NULL) AS comments,
           count(DISTINCT UserId) AS users
    FROM distinct_comments GROUP BY 1
),
avg_posts AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year,
           count(DISTINCT Id) FILTER (OwnerUserId IS NOT NULL) AS posts,
           count(DISTINCT OwnerUserId) AS users
    FROM latest_posts GROUP BY 1
),
by_question AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, CAST(coalesce(sum(AnswerCount), 0) AS BIGINT) AS answers,
           count(*) FILTER (AcceptedAnswerId IS NOT NULL) AS accepted
    FROM latest_posts WHERE PostTypeId = 1 GROUP BY 1
),
signups AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(DISTINCT Id) AS users
    FROM users WHERE CreationDate IS NOT NULL GROUP BY 1
),
metrics AS (
    SELECT 'comments_per_user' AS metric, year, CASE WHEN users = 0 THEN NULL ELSE round_even(comments / users::DOUBLE, 4) END AS value FROM avg_comments
    UNION ALL SELECT 'posts_per_user', year, CASE WHEN users = 0 THEN NULL ELSE round_even(posts / users::DOUBLE, 4) END FROM avg_posts
    UNION ALL SELECT 'answers', year, answers::DOUBLE FROM by_question
    UNION ALL SELECT 'accepted', year, accepted::DOUBLE FROM by_question
    UNION ALL SELECT 'signups', year, users::DOUBLE FROM signups
)
SELECT m.metric, m.year, m.value, m.value - prev.value AS change,
       coalesce(m.value = max(m.value) OVER (PARTITION BY m.metric), false) AS is_peak
FROM metrics m LEFT JOIN metrics prev ON prev.metric = m.metric AND prev.year = m.year - 1
