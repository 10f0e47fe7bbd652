WITH months AS (
  SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2020-01-01', DATE '2023-01-01', INTERVAL 1 MONTH) t(m)
), cases AS (
  SELECT m.month_start,
         (SELECT COUNT(*) FROM covid_19 c
          WHERE c.current_status = 'Laboratory-confirmed case'
            AND CAST(date_trunc('month', c.case_date) AS DATE) = m.month_start) AS cases
  FROM months m
), waves AS (
  SELECT month_start, CAST(cases AS DOUBLE) > (SELECT median(CAST(cases AS DOUBLE)) FROM cases) AS wave FROM cases
), rows_in AS (
  SELECT crime_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start FROM crime
  WHERE date_ >= TIMESTAMP '2020-01-01 00:00:00' AND date_ < TIMESTAMP '2023-01-01 00:00:00'
), crimes AS (
  SELECT d.crime_code_description, m.month_start,
         (SELECT COUNT(*) FROM rows_in r
          WHERE r.crime_code_description IS NOT DISTINCT FROM d.crime_code_description
            AND r.month_start = m.month_start) AS num_crimes
  FROM (SELECT DISTINCT crime_code_description FROM rows_in) d, months m
), stats AS (
  SELECT c.crime_code_description,
         COUNT(*) FILTER (WHERE w.wave) AS wave_months,
         AVG(c.num_crimes) FILTER (WHERE w.wave) AS wave_monthly_avg,
         AVG(c.num_crimes) FILTER (WHERE NOT w.wave) AS other_monthly_avg
  FROM crimes c JOIN waves w ON c.month_start = w.month_start
  GROUP BY 1
)
SELECT crime_code_description, CAST(wave_months AS BIGINT) AS wave_months,
       CAST(wave_monthly_avg AS DOUBLE) AS wave_monthly_avg, CAST(other_monthly_avg AS DOUBLE) AS other_monthly_avg,
       CASE WHEN other_monthly_avg > 0
            THEN 100.0::DOUBLE * (wave_monthly_avg - other_monthly_avg) / other_monthly_avg END AS percent_change
FROM stats
