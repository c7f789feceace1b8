-- Rows per table and calendar year.
SELECT table_name, year(dated)::INT AS year, count(*) AS rows
FROM (SELECT 'posts' AS table_name, CreationDate AS dated FROM posts
      UNION ALL SELECT 'comments', CreationDate FROM comments
      UNION ALL SELECT 'users', CreationDate FROM users
      UNION ALL SELECT 'votes', CreationDate FROM votes
      UNION ALL SELECT 'badges', Date FROM badges
      UNION ALL SELECT 'tags', NULL FROM tags
      UNION ALL SELECT 'post_links', CreationDate FROM post_links
      UNION ALL SELECT 'post_history', CreationDate FROM post_history)
GROUP BY ALL
