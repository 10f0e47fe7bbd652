WITH counts AS (
  SELECT CAST(date_trunc('month', date_) AS DATE) AS month_start, COUNT(*) AS n FROM crime
  WHERE date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00' GROUP BY 1
), grid AS (
  SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2010-01-01', DATE '2023-02-01', INTERVAL 1 MONTH) t(m)
), filled AS (
  SELECT g.month_start, COALESCE(c.n, 0) AS num_crimes FROM grid g LEFT JOIN counts c ON g.month_start = c.month_start
)
SELECT month_start, CAST(num_crimes AS BIGINT) AS num_crimes,
       CAST(num_crimes - LAG(num_crimes) OVER (ORDER BY month_start) AS BIGINT) AS monthly_change
FROM filled
