-- Distinct post type codes once NULL codes are filled with 0.
SELECT DISTINCT CAST(coalesce(PostTypeId, 0) AS BIGINT) AS PostTypeId FROM posts
