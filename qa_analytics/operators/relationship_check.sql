-- Rows, NULL keys and keys without a parent for every foreign key of the entity model.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
c AS (SELECT DISTINCT Id, PostId, UserId FROM comments),
h AS (SELECT DISTINCT Id, PostId, UserId FROM post_history),
v AS (SELECT DISTINCT Id, PostId, UserId FROM votes),
child(relationship, k, parent) AS (
    SELECT 'posts.ParentId', ParentId, 'posts' FROM latest_posts
    UNION ALL SELECT 'posts.AcceptedAnswerId', AcceptedAnswerId, 'posts' FROM latest_posts
    UNION ALL SELECT 'comments.PostId', PostId, 'posts' FROM c
    UNION ALL SELECT 'post_history.PostId', PostId, 'posts' FROM h
    UNION ALL SELECT 'votes.PostId', PostId, 'posts' FROM v
    UNION ALL SELECT 'post_links.PostId', PostId, 'posts' FROM post_links
    UNION ALL SELECT 'post_links.RelatedPostId', RelatedPostId, 'posts' FROM post_links
    UNION ALL SELECT 'tags.ExcerptPostId', ExcerptPostId, 'posts' FROM tags
    UNION ALL SELECT 'tags.WikiPostId', WikiPostId, 'posts' FROM tags
    UNION ALL SELECT 'posts.OwnerUserId', OwnerUserId, 'users' FROM latest_posts
    UNION ALL SELECT 'posts.LastEditorUserId', LastEditorUserId, 'users' FROM latest_posts
    UNION ALL SELECT 'comments.UserId', UserId, 'users' FROM c
    UNION ALL SELECT 'post_history.UserId', UserId, 'users' FROM h
    UNION ALL SELECT 'votes.UserId', UserId, 'users' FROM v
    UNION ALL SELECT 'badges.UserId', UserId, 'users' FROM badges
)
SELECT relationship, count(*) AS rows, count(*) FILTER (k IS NULL) AS null_keys,
       count(*) FILTER (k IS NOT NULL AND CASE parent
           WHEN 'posts' THEN k NOT IN (SELECT Id FROM posts)
           ELSE k NOT IN (SELECT Id FROM users) END) AS orphans
FROM child GROUP BY relationship
