SELECT case_id, list_sort(list(DISTINCT current_status)) AS statuses
FROM covid_19 WHERE current_status IS NOT NULL
GROUP BY case_id HAVING COUNT(DISTINCT current_status) >= 2
