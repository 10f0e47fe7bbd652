WITH rows_in AS (
  SELECT crime_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start FROM crime
  WHERE date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00'
), counts AS (
  SELECT crime_code_description, month_start, COUNT(*) AS n FROM rows_in GROUP BY 1, 2
), grid AS (
  SELECT d.crime_code_description, CAST(m AS DATE) AS month_start
  FROM (SELECT DISTINCT crime_code_description FROM rows_in) d, range(DATE '2010-01-01', DATE '2023-02-01', INTERVAL 1 MONTH) t(m)
), filled AS (
  SELECT g.crime_code_description, g.month_start, COALESCE(c.n, 0) AS num_crimes
  FROM grid g LEFT JOIN counts c
    ON g.crime_code_description IS NOT DISTINCT FROM c.crime_code_description AND g.month_start = c.month_start
)
SELECT crime_code_description, month_start, CAST(num_crimes AS BIGINT) AS num_crimes,
       CAST(AVG(num_crimes) OVER (PARTITION BY crime_code_description ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_avg
FROM filled
