SELECT crime_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start,
       CASE WHEN age <= 17 THEN '0-17' WHEN age <= 49 THEN '18-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       COUNT(*) AS victims,
       100.0 * COUNT(*) FILTER (descent = 'B') / COUNT(*) AS black,
       100.0 * COUNT(*) FILTER (descent = 'W') / COUNT(*) AS white,
       100.0 * COUNT(*) FILTER (descent = 'I') / COUNT(*) AS american_indian,
       100.0 * COUNT(*) FILTER (descent = 'C') / COUNT(*) AS chinese,
       100.0 * COUNT(*) FILTER (descent = 'D') / COUNT(*) AS cambodian,
       100.0 * COUNT(*) FILTER (descent = 'F') / COUNT(*) AS filipino,
       100.0 * COUNT(*) FILTER (descent = 'J') / COUNT(*) AS japanese,
       100.0 * COUNT(*) FILTER (descent = 'K') / COUNT(*) AS korean,
       100.0 * COUNT(*) FILTER (descent = 'L') / COUNT(*) AS laotian,
       100.0 * COUNT(*) FILTER (descent = 'V') / COUNT(*) AS vietnamese
FROM crime JOIN victim ON crime_id = victim_of
WHERE age >= 0 AND date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
GROUP BY 1, 2, 3
