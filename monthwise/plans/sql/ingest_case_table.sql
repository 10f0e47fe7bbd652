SELECT case_id, case_date, current_status, CAST(date_trunc('month', case_date) AS DATE) AS month_start FROM covid_19
