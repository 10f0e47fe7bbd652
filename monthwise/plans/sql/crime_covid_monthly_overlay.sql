WITH grid AS (
  SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2020-01-01', DATE '2023-02-01', INTERVAL 1 MONTH) t(m)
), c AS (
  SELECT CAST(date_trunc('month', date_) AS DATE) AS month_start,
         COUNT(*) FILTER (WHERE contains(crime_code_description, 'THEFT')) AS theft_crimes,
         COUNT(*) FILTER (WHERE contains(crime_code_description, 'ASSAULT')) AS assault_crimes,
         COUNT(*) FILTER (WHERE contains(crime_code_description, 'VANDALISM')) AS vandalism_crimes
  FROM crime WHERE date_ >= TIMESTAMP '2020-01-01 00:00:00' AND date_ < TIMESTAMP '2023-02-01 00:00:00' GROUP BY 1
), k AS (
  SELECT CAST(date_trunc('month', case_date) AS DATE) AS month_start, COUNT(*) AS n FROM covid_19
  WHERE current_status = 'Laboratory-confirmed case' AND case_date >= DATE '2020-01-01' AND case_date < DATE '2023-02-01'
  GROUP BY 1
)
SELECT g.month_start, CAST(COALESCE(c.theft_crimes, 0) AS BIGINT) AS theft_crimes,
       CAST(COALESCE(c.assault_crimes, 0) AS BIGINT) AS assault_crimes,
       CAST(COALESCE(c.vandalism_crimes, 0) AS BIGINT) AS vandalism_crimes,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS confirmed_cases
FROM grid g LEFT JOIN c ON g.month_start = c.month_start LEFT JOIN k ON g.month_start = k.month_start
