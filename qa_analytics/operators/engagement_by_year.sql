-- One dashboard row per year: posts, comments, sign-ups, active people, accepted questions.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
distinct_comments AS (SELECT DISTINCT Id, PostId, CreationDate, UserId FROM comments),
p AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year,
           count(DISTINCT Id) FILTER (PostTypeId = 1) AS questions,
           count(DISTINCT Id) FILTER (PostTypeId = 2) AS answers,
           count(DISTINCT OwnerUserId) AS posters,
           count(DISTINCT Id) FILTER (PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL) AS accepted
    FROM latest_posts GROUP BY 1
),
c AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(DISTINCT Id) AS comments,
           count(DISTINCT UserId) AS commenters
    FROM distinct_comments GROUP BY 1
),
s AS (SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(DISTINCT Id) AS signups FROM users GROUP BY 1),
all_years AS (SELECT year FROM p UNION SELECT year FROM c UNION SELECT year FROM s),
joined AS (
    SELECT y.year, coalesce(questions, 0) AS questions, coalesce(answers, 0) AS answers,
           coalesce(comments, 0) AS comments, coalesce(signups, 0) AS signups,
           coalesce(posters, 0) AS posters, coalesce(commenters, 0) AS commenters,
           coalesce(accepted, 0) AS accepted
    FROM all_years y LEFT JOIN p USING (year) LEFT JOIN c USING (year) LEFT JOIN s USING (year)
    WHERE y.year IS NOT NULL
)
SELECT * FROM joined
WHERE questions + answers + comments + signups + posters + commenters + accepted > 0
