-- First badge of each class per user, and whole days from sign-up to the first badge.
WITH b AS (
    SELECT UserId, min(Date) FILTER (Class = 1) AS first_gold, min(Date) FILTER (Class = 2) AS first_silver,
           min(Date) FILTER (Class = 3) AS first_bronze, min(Date) AS first_any
    FROM badges WHERE UserId IS NOT NULL GROUP BY 1
)
SELECT u.Id, b.first_gold, b.first_silver, b.first_bronze,
       CAST(floor((epoch_us(b.first_any) - epoch_us(u.CreationDate)) / 86400e6) AS BIGINT) AS days_to_first
FROM users u JOIN b ON b.UserId = u.Id
