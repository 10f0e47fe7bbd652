SELECT CAST(date_trunc('month', c.date_) AS DATE) AS month_start, v.descent, CAST(COUNT(*) AS BIGINT) AS victims
FROM crime c JOIN victim v ON c.crime_id = v.victim_of
WHERE c.date_ IS NOT NULL GROUP BY 1, 2
