SELECT CAST(date_trunc('month', date_) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS all_crimes,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE contains(crime_code_description, 'THEFT')) / COUNT(*) AS theft_share,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE contains(crime_code_description, 'ASSAULT')) / COUNT(*) AS assault_share,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE contains(crime_code_description, 'VANDALISM')) / COUNT(*) AS vandalism_share
FROM crime WHERE date_ IS NOT NULL GROUP BY 1
