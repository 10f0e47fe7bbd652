SELECT CAST(date_trunc('month', case_date) AS DATE) AS month_start, current_status, CAST(COUNT(*) AS BIGINT) AS num_cases
FROM covid_19 WHERE case_date IS NOT NULL GROUP BY 1, 2
