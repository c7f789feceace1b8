-- Links per link type, with their source and target posts and targets that are not stored.
SELECT LinkTypeId AS link_type_id,
       CASE LinkTypeId WHEN 1 THEN 'Linked' WHEN 3 THEN 'Duplicate' END AS link_type,
       count(DISTINCT Id) AS links, count(DISTINCT PostId) AS source_posts,
       count(DISTINCT RelatedPostId) AS target_posts,
       count(DISTINCT Id) FILTER (RelatedPostId IS NULL OR RelatedPostId NOT IN (SELECT Id FROM posts)) AS missing_targets
FROM post_links GROUP BY 1, 2
