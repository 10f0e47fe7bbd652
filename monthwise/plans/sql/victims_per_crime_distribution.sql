WITH ids AS (SELECT DISTINCT crime_id FROM crime),
per_crime AS (SELECT victim_of, COUNT(*) AS n FROM victim GROUP BY 1)
SELECT CAST(COALESCE(p.n, 0) AS BIGINT) AS victim_rows, CAST(COUNT(*) AS BIGINT) AS num_crimes
FROM ids LEFT JOIN per_crime p ON ids.crime_id = p.victim_of
GROUP BY 1
