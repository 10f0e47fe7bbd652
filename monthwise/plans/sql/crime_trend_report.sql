WITH filled AS (
  WITH keyword_changes AS (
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
  ), series AS (
    SELECT crime_code_description, month_start, percent_change FROM keyword_changes WHERE month_start IS NOT NULL
  ), grid AS (
    SELECT m.month_start, d.crime_code_description
    FROM (SELECT DISTINCT month_start FROM series) m, (SELECT DISTINCT crime_code_description FROM series) d
  )
  SELECT g.month_start, g.crime_code_description,
         LAST_VALUE(s.percent_change IGNORE NULLS) OVER (
           PARTITION BY g.crime_code_description ORDER BY g.month_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS percent_change
  FROM grid g LEFT JOIN series s
    ON g.month_start = s.month_start AND g.crime_code_description = s.crime_code_description
)
SELECT crime_code_description,
       list(struct_pack(month_start := month_start, percent_change := percent_change) ORDER BY month_start) AS points
FROM filled
GROUP BY crime_code_description
