WITH m AS (
  SELECT area_name, CAST(date_trunc('month', date_) AS DATE) AS month_start, COUNT(*) AS n FROM crime WHERE date_ IS NOT NULL GROUP BY 1, 2
)
SELECT a.area_name, a.month_start, CAST(a.n AS BIGINT) AS num_crimes, CAST(COALESCE(b.n, 0) AS BIGINT) AS prior_year_crimes,
       CAST(a.n - COALESCE(b.n, 0) AS BIGINT) AS yoy_change
FROM m a LEFT JOIN m b ON a.area_name IS NOT DISTINCT FROM b.area_name AND b.month_start = a.month_start - INTERVAL 1 YEAR
