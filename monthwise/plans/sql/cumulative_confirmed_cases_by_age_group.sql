WITH m AS (
  SELECT CAST(date_trunc('month', c.case_date) AS DATE) AS month_start, p.age_group, COUNT(*) AS n
  FROM covid_19 c JOIN patient p ON c.case_id = p.infected_case
  WHERE c.current_status = 'Laboratory-confirmed case' AND c.case_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT age_group, month_start, CAST(n AS BIGINT) AS cases,
       CAST(SUM(n) OVER (PARTITION BY age_group ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_cases
FROM m
