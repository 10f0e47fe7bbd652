SELECT case_id, CAST(COUNT(*) AS BIGINT) AS case_rows FROM covid_19
WHERE case_id NOT IN (SELECT infected_case FROM patient)
GROUP BY case_id
