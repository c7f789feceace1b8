-- Per tag: excerpt and wiki posts named and present, with their last edit.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
)
SELECT t.Id AS tag_id, t.TagName AS tag_name, t.Count AS question_count,
       t.ExcerptPostId AS excerpt_post_id, t.WikiPostId AS wiki_post_id,
       e.Id IS NOT NULL AS has_excerpt, w.Id IS NOT NULL AS has_wiki,
       coalesce(e.LastEditDate, e.CreationDate) AS excerpt_last_edit,
       coalesce(w.LastEditDate, w.CreationDate) AS wiki_last_edit
FROM tags t
LEFT JOIN latest_posts e ON e.Id = t.ExcerptPostId
LEFT JOIN latest_posts w ON w.Id = t.WikiPostId
