SELECT DISTINCT case_id, case_date, current_status FROM covid_19
