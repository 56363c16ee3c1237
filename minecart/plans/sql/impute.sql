WITH m AS (SELECT *, CASE WHEN birth_year BETWEEN 1920 AND 2015 THEN birth_year END AS byr FROM members),
s AS (SELECT CAST(round(avg(byr)) AS INTEGER) AS mean FROM m),
c AS (SELECT channel, count(*) AS n FROM members WHERE channel IS NOT NULL GROUP BY channel),
mode AS (SELECT channel AS mode FROM c ORDER BY n DESC, channel LIMIT 1)
SELECT member_id, coalesce(byr, mean) AS birth_year, byr IS NULL AS birth_imputed, coalesce(channel, mode) AS channel
FROM m, s, mode
