WITH per_row AS (
  SELECT crime_id, date_, crime_code_description, area_name, premise_code_description, COUNT(*) AS n
  FROM crime GROUP BY ALL
)
SELECT crime_id, CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions
FROM per_row GROUP BY crime_id HAVING SUM(n) > 1
