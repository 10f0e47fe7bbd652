SELECT 'crime' AS table_name, COUNT(*) AS num_rows, COUNT(DISTINCT crime_id) AS distinct_ids,
       CAST(MIN(date_) AS DATE) AS first_date, CAST(MAX(date_) AS DATE) AS last_date FROM crime
UNION ALL SELECT 'victim', COUNT(*), COUNT(DISTINCT victim_of), NULL, NULL FROM victim
UNION ALL SELECT 'covid_19', COUNT(*), COUNT(DISTINCT case_id), CAST(MIN(case_date) AS DATE), CAST(MAX(case_date) AS DATE) FROM covid_19
UNION ALL SELECT 'patient', COUNT(*), COUNT(DISTINCT infected_case), NULL, NULL FROM patient
UNION ALL SELECT 'crime_report', COUNT(*), COUNT(DISTINCT reported_crime), MIN(date_reported), MAX(date_reported) FROM crime_report
UNION ALL SELECT 'case_outcome', COUNT(*), COUNT(DISTINCT outcome_of), NULL, NULL FROM case_outcome
