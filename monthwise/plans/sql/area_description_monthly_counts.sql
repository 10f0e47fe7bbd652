SELECT area_name, crime_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS num_crimes
FROM crime WHERE date_ IS NOT NULL GROUP BY 1, 2, 3
