WITH m AS (
  SELECT area_name, CAST(date_trunc('month', date_) AS DATE) AS month_start, COUNT(*) AS num_crimes
  FROM crime WHERE date_ IS NOT NULL AND area_name IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT *, LAG(num_crimes) OVER (PARTITION BY area_name ORDER BY month_start) AS prev FROM m
)
SELECT area_name, month_start, CAST(num_crimes AS BIGINT) AS num_crimes, CAST(sign(num_crimes - prev) * ((200000 * abs(num_crimes - prev) + prev) // (2 * prev)) / 1000.0 AS DOUBLE) AS percent_change FROM l
