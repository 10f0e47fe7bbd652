WITH c AS (
  SELECT crime_code_description,
         COUNT(*) FILTER (WHERE date_ >= TIMESTAMP '2018-03-01 00:00:00' AND date_ < TIMESTAMP '2020-03-01 00:00:00') AS before,
         COUNT(*) FILTER (WHERE date_ >= TIMESTAMP '2020-03-01 00:00:00' AND date_ < TIMESTAMP '2022-03-01 00:00:00') AS after
  FROM crime
  WHERE date_ >= TIMESTAMP '2018-03-01 00:00:00' AND date_ < TIMESTAMP '2022-03-01 00:00:00'
  GROUP BY 1
)
SELECT crime_code_description, before / 24.0::DOUBLE AS before_monthly_avg, after / 24.0::DOUBLE AS after_monthly_avg,
       CASE WHEN before = 0 THEN NULL
            ELSE 100.0::DOUBLE * (after / 24.0::DOUBLE - before / 24.0::DOUBLE) / (before / 24.0::DOUBLE) END AS percent_change
FROM c
