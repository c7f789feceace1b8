-- Distinct records per table, and how many of them have a code with a label.
WITH newest AS (
    SELECT row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST,
                              CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS copy, PostTypeId
    FROM posts
)
SELECT 'posts' AS table_name, count(*) AS rows, count(*) FILTER (PostTypeId BETWEEN 1 AND 8) AS labelled FROM newest WHERE copy = 1
UNION ALL SELECT 'comments', count(DISTINCT Id), NULL FROM comments
UNION ALL SELECT 'users', count(DISTINCT Id), NULL FROM users
UNION ALL SELECT 'votes', count(DISTINCT Id), count(DISTINCT Id) FILTER (VoteTypeId BETWEEN 1 AND 12 OR VoteTypeId IN (15, 16)) FROM votes
UNION ALL SELECT 'badges', count(DISTINCT Id), count(DISTINCT Id) FILTER (Class BETWEEN 1 AND 3) FROM badges
UNION ALL SELECT 'tags', count(DISTINCT Id), NULL FROM tags
UNION ALL SELECT 'post_links', count(DISTINCT Id), count(DISTINCT Id) FILTER (LinkTypeId IN (1, 3)) FROM post_links
UNION ALL SELECT 'post_history', count(DISTINCT Id), count(DISTINCT Id) FILTER (
    PostHistoryTypeId BETWEEN 1 AND 22 OR PostHistoryTypeId IN (24, 25, 31, 33, 34, 35, 36, 37, 38, 50, 52, 53)) FROM post_history
