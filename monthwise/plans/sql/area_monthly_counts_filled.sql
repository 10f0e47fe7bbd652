WITH rows_in AS (
  SELECT area_name, CAST(date_trunc('month', date_) AS DATE) AS month_start FROM crime
  WHERE date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-02-28 00:00:00' AND area_name IS NOT NULL
), counts AS (
  SELECT area_name, month_start, COUNT(*) AS n FROM rows_in GROUP BY 1, 2
), grid AS (
  SELECT a.area_name, CAST(m.month_start AS DATE) AS month_start
  FROM (SELECT DISTINCT area_name FROM rows_in) a,
       range(DATE '2010-01-01', DATE '2023-03-01', INTERVAL 1 MONTH) m(month_start)
), filled AS (
  SELECT g.area_name, g.month_start, COALESCE(c.n, 0) AS num_crimes
  FROM grid g LEFT JOIN counts c ON g.area_name = c.area_name AND g.month_start = c.month_start
)
SELECT area_name, month_start, CAST(num_crimes AS BIGINT) AS num_crimes,
       CAST(num_crimes - LAG(num_crimes) OVER (PARTITION BY area_name ORDER BY month_start) AS BIGINT) AS monthly_change
FROM filled
