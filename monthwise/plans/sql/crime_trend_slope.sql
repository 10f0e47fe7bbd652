WITH m AS (
  SELECT crime_code_description, (year(date_) - 2010) * 12 + month(date_) - 1 AS t, COUNT(*) AS y
  FROM crime WHERE date_ >= TIMESTAMP '2010-01-01 00:00:00' AND date_ < TIMESTAMP '2023-02-01 00:00:00'
  GROUP BY 1, 2
), f AS (
  SELECT crime_code_description, SUM((t - 78.0) * y) AS sty, SUM(y) AS total FROM m GROUP BY 1
)
SELECT crime_code_description, CAST(sty / (157.0 * (157.0 * 157.0 - 1) / 12.0) AS DOUBLE) AS slope,
       CAST(total / 157.0 - (sty / (157.0 * (157.0 * 157.0 - 1) / 12.0)) * 78.0 AS DOUBLE) AS intercept,
       CAST(total AS BIGINT) AS total
FROM f
