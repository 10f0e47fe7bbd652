SELECT CAST(date_trunc('month', case_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS confirmed_cases
FROM covid_19 WHERE case_date IS NOT NULL AND current_status = 'Laboratory-confirmed case' GROUP BY 1
