-- Dated comments per year with one column per post type, plus a grand-total row.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
),
distinct_comments AS (SELECT DISTINCT Id, PostId, CreationDate, UserId FROM comments),
typed_comments AS (
    SELECT c.Id, c.PostId, c.CreationDate, c.UserId, CASE p.PostTypeId WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Orphaned tag wiki'
        WHEN 4 THEN 'Tag wiki excerpt' WHEN 5 THEN 'Tag wiki' WHEN 6 THEN 'Moderator nomination'
        WHEN 7 THEN 'Wiki placeholder' WHEN 8 THEN 'Privilege wiki' ELSE 'Unknown' END AS post_type
    FROM distinct_comments c LEFT JOIN latest_posts p ON c.PostId = p.Id
),
cells AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, post_type FROM typed_comments
    WHERE CreationDate IS NOT NULL
),
per_year AS (
    SELECT year,
        count(*) FILTER (post_type = 'Question') AS question,
        count(*) FILTER (post_type = 'Answer') AS answer,
        count(*) FILTER (post_type = 'Orphaned tag wiki') AS orphaned_tag_wiki,
        count(*) FILTER (post_type = 'Tag wiki excerpt') AS tag_wiki_excerpt,
        count(*) FILTER (post_type = 'Tag wiki') AS tag_wiki,
        count(*) FILTER (post_type = 'Moderator nomination') AS moderator_nomination,
        count(*) FILTER (post_type = 'Wiki placeholder') AS wiki_placeholder,
        count(*) FILTER (post_type = 'Privilege wiki') AS privilege_wiki,
        count(*) FILTER (post_type = 'Unknown') AS unknown,
        count(*) AS total
    FROM cells GROUP BY year
)
SELECT * FROM per_year
UNION ALL
SELECT NULL, sum(question), sum(answer), sum(orphaned_tag_wiki), sum(tag_wiki_excerpt), sum(tag_wiki),
       sum(moderator_nomination), sum(wiki_placeholder), sum(privilege_wiki), sum(unknown), sum(total)
FROM per_year
