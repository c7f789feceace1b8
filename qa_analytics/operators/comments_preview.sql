-- The five distinct comments with the smallest Id.
SELECT * FROM (SELECT DISTINCT * FROM comments) ORDER BY Id LIMIT 5
