WITH m AS (
  SELECT CAST(date_trunc('month', c.case_date) AS DATE) AS month_start, p.age_group, COUNT(*) AS n
  FROM covid_19 c JOIN patient p ON c.case_id = p.infected_case
  WHERE c.current_status = 'Laboratory-confirmed case' AND c.case_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT month_start, age_group, CAST(n AS BIGINT) AS patients,
       100.0::DOUBLE * n / SUM(n) OVER (PARTITION BY month_start) AS share
FROM m
