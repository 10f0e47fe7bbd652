WITH m AS (
  SELECT crime_code_description, month(date_) AS month_of_year, COUNT(*) AS n
  FROM crime WHERE date_ >= TIMESTAMP '2010-01-01 00:00:00' AND date_ < TIMESTAMP '2023-01-01 00:00:00'
  GROUP BY 1, 2
), grid AS (
  SELECT d.crime_code_description, g.month_of_year
  FROM (SELECT DISTINCT crime_code_description FROM m) d, range(1, 13) g(month_of_year)
)
SELECT g.crime_code_description, CAST(g.month_of_year AS INTEGER) AS month_of_year,
       CAST(COALESCE(m.n, 0) AS DOUBLE) / 13.0 AS avg_crimes
FROM grid g LEFT JOIN m ON g.crime_code_description IS NOT DISTINCT FROM m.crime_code_description
  AND g.month_of_year = m.month_of_year
