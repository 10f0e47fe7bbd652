WITH rows_in AS (
  SELECT area_name, CAST(date_trunc('month', date_) AS DATE) AS month_start FROM crime
  WHERE date_ >= TIMESTAMP '2020-01-01 00:00:00' AND date_ < TIMESTAMP '2023-02-01 00:00:00'
    AND area_name IS NOT NULL
), months AS (
  SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2020-01-01', DATE '2023-02-01', INTERVAL 1 MONTH) t(m)
), crimes AS (
  SELECT d.area_name, m.month_start,
         (SELECT COUNT(*) FROM rows_in r
          WHERE r.area_name IS NOT DISTINCT FROM d.area_name
            AND r.month_start = m.month_start) AS num_crimes
  FROM (SELECT DISTINCT area_name FROM rows_in) d, months m
), cases AS (
  SELECT m.month_start,
         (SELECT COUNT(*) FROM covid_19 c
          WHERE c.current_status = 'Laboratory-confirmed case'
            AND CAST(date_trunc('month', c.case_date) AS DATE) = m.month_start) AS cases
  FROM months m
), lags AS (SELECT * FROM (VALUES (0), (1), (2), (3)) v(lag)),
pairs AS (
  SELECT c.area_name, l.lag, CAST(k.cases AS HUGEINT) AS x, CAST(c.num_crimes AS HUGEINT) AS y
  FROM crimes c, lags l, cases k
  WHERE k.month_start = c.month_start - to_months(l.lag)
), sums AS (
  SELECT area_name, lag, CAST(COUNT(*) AS HUGEINT) AS n,
         SUM(x) AS sx, SUM(y) AS sy, SUM(x * x) AS sxx, SUM(y * y) AS syy, SUM(x * y) AS sxy
  FROM pairs GROUP BY 1, 2
)
SELECT area_name, CAST(lag AS INTEGER) AS lag, CAST(n AS BIGINT) AS months,
       CASE WHEN CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE) > 0
            THEN CAST(n * sxy - sx * sy AS DOUBLE)
                 / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE))
       END AS correlation
FROM sums
