-- Ids stored more than once, extra rows and exact copies, per dump table.
WITH t(table_name, rows, ids, ids_repeated, whole) AS (
    SELECT 'posts', (SELECT count(*) FROM posts), (SELECT count(DISTINCT Id) FROM posts),
           (SELECT count(*) FROM (SELECT Id FROM posts GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM posts))
    UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(DISTINCT Id) FROM comments),
           (SELECT count(*) FROM (SELECT Id FROM comments GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM comments))
    UNION ALL SELECT 'users', (SELECT count(*) FROM users), (SELECT count(DISTINCT Id) FROM users),
           (SELECT count(*) FROM (SELECT Id FROM users GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM users))
    UNION ALL SELECT 'votes', (SELECT count(*) FROM votes), (SELECT count(DISTINCT Id) FROM votes),
           (SELECT count(*) FROM (SELECT Id FROM votes GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM votes))
    UNION ALL SELECT 'badges', (SELECT count(*) FROM badges), (SELECT count(DISTINCT Id) FROM badges),
           (SELECT count(*) FROM (SELECT Id FROM badges GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM badges))
    UNION ALL SELECT 'tags', (SELECT count(*) FROM tags), (SELECT count(DISTINCT Id) FROM tags),
           (SELECT count(*) FROM (SELECT Id FROM tags GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM tags))
    UNION ALL SELECT 'post_links', (SELECT count(*) FROM post_links), (SELECT count(DISTINCT Id) FROM post_links),
           (SELECT count(*) FROM (SELECT Id FROM post_links GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM post_links))
    UNION ALL SELECT 'post_history', (SELECT count(*) FROM post_history), (SELECT count(DISTINCT Id) FROM post_history),
           (SELECT count(*) FROM (SELECT Id FROM post_history GROUP BY Id HAVING count(*) > 1)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM post_history))
)
SELECT table_name, ids_repeated, rows - ids AS extra_rows, rows - whole AS exact_copies FROM t
