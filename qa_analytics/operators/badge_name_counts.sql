-- Awards, distinct holders and first and last award per badge name, tag flag and class.
SELECT Name AS badge_name, TagBased AS tag_based, Class AS class,
       CASE Class WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze' END AS class_label,
       count(Id) AS awards, count(DISTINCT UserId) AS holders,
       min(Date) AS first_awarded, max(Date) AS last_awarded
FROM badges GROUP BY 1, 2, 3
