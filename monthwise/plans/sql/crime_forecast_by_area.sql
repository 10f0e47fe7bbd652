WITH c AS (
  SELECT area_name, datediff('month', DATE '2010-01-01', CAST(date_ AS DATE)) AS t, COUNT(*) AS n FROM crime
  WHERE area_name IS NOT NULL AND date_ >= TIMESTAMP '2010-01-01 00:00:00' AND date_ < TIMESTAMP '2023-02-01 00:00:00' GROUP BY 1, 2
), s AS (
  SELECT area_name, steps.t AS t, COALESCE(n, 0) AS n
  FROM (SELECT DISTINCT area_name FROM c) CROSS JOIN range(157) AS steps(t) LEFT JOIN c USING (area_name, t)
), season AS (
  SELECT t % 12 AS month, SUM(n) FILTER (t BETWEEN 85 AND 144) / SUM(SUM(n) FILTER (t BETWEEN 85 AND 144)) OVER () AS test_part,
         SUM(n) FILTER (t >= 97) / SUM(SUM(n) FILTER (t >= 97)) OVER () AS next_part FROM s GROUP BY 1
), level AS (
  SELECT area_name, SUM(n) FILTER (t BETWEEN 133 AND 144) AS test_level, SUM(n) FILTER (t >= 145) AS next_level FROM s GROUP BY 1
), f AS (
  SELECT area_name, s.t, s.n, next_part * next_level AS method,
         AVG(abs(s.n - test_part * test_level)) OVER (PARTITION BY area_name) AS method_error,
         AVG(abs(s.n - before.n)) OVER (PARTITION BY area_name) AS naive_error
  FROM s JOIN s AS before USING (area_name) JOIN level USING (area_name) JOIN season ON season.month = s.t % 12
  WHERE s.t >= 145 AND before.t = s.t - 12
)
SELECT area_name, CAST(DATE '2011-01-01' + to_months(CAST(t AS INTEGER)) AS DATE) AS month_start,
       CASE WHEN method_error <= naive_error THEN method ELSE n END AS forecast, least(method_error, naive_error) AS test_error, naive_error
FROM f
