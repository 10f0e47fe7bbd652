WITH monthly AS (
  SELECT crime_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start, COUNT(*) AS num_crimes
  FROM crime
  WHERE (contains(crime_code_description, 'THEFT') OR contains(crime_code_description, 'ASSAULT') OR contains(crime_code_description, 'VANDALISM'))
  GROUP BY 1, 2
), lagged AS (
  SELECT *, LAG(num_crimes) OVER (PARTITION BY crime_code_description ORDER BY month_start ASC NULLS LAST) AS prev
  FROM monthly
)
SELECT crime_code_description, month_start, upper(strftime(month_start, '%b-%y')) AS month_label,
       CAST(num_crimes AS BIGINT) AS num_crimes,
       CAST(sign(num_crimes - prev) * ((200000 * abs(num_crimes - prev) + prev) // (2 * prev)) / 1000.0 AS DOUBLE) AS percent_change
FROM lagged
