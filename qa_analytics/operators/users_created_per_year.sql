-- Sign-ups per calendar year.
WITH signups AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(DISTINCT Id) AS users
    FROM users WHERE CreationDate IS NOT NULL GROUP BY 1
)
SELECT year, users FROM signups
