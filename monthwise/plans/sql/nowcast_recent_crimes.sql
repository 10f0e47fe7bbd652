WITH last AS (
  SELECT date_trunc('month', MAX(date_reported)) - INTERVAL 1 MONTH AS last_month FROM crime_report
), c AS (
  SELECT ROW_NUMBER() OVER () AS i, crime_id, crime_code_description AS d, CAST(date_ AS DATE) AS day
  FROM crime WHERE date_ >= TIMESTAMP '2010-01-01 00:00:00'
), r AS (
  SELECT c.i, d, day, MIN(date_reported) AS reported
  FROM c JOIN crime_report ON reported_crime = crime_id AND date_reported >= day GROUP BY 1, 2, 3
), m AS (
  SELECT d, date_trunc('month', day) AS month_start, datediff('month', day, reported) AS delay,
         datediff('month', day, last_month) AS age, datediff('month', DATE '2010-01-01', last_month) AS oldest, COUNT(*) AS n
  FROM r, last WHERE reported < last_month + INTERVAL 1 MONTH GROUP BY ALL
), g AS (
  SELECT d, k, SUM(n) FILTER (delay <= k) AS upto, SUM(n) FILTER (delay < k) AS before
  FROM m, range(1, 200) AS steps(k) WHERE age >= k GROUP BY 1, 2
), s AS (
  SELECT d, month_start, ANY_VALUE(age) AS age, SUM(n) AS reported_crimes FROM m GROUP BY 1, 2
)
SELECT s.d AS crime_code_description, CAST(month_start AS DATE) AS month_start, CAST(reported_crimes AS BIGINT) AS reported_crimes,
       reported_crimes * COALESCE(PRODUCT(CASE WHEN COALESCE(before, 0) = 0 THEN 1 ELSE upto / before END), 1) AS expected_crimes
FROM s LEFT JOIN g ON s.d IS NOT DISTINCT FROM g.d AND g.k > s.age GROUP BY s.d, month_start, reported_crimes
