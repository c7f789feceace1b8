-- Badges, badge holders and tag badges per award year and class.
SELECT CAST(year(Date) AS INTEGER) AS year, Class AS class,
       CASE Class WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze' END AS class_type,
       count(DISTINCT Id) AS badges, count(DISTINCT UserId) AS users,
       count(DISTINCT Id) FILTER (TagBased) AS tag_based
FROM badges GROUP BY 1, 2, 3
