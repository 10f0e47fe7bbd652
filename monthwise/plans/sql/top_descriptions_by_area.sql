WITH m AS (
  SELECT area_name, crime_code_description, COUNT(*) AS num_crimes
  FROM crime
  WHERE date_ >= TIMESTAMP '2010-01-01 00:00:00' AND date_ < TIMESTAMP '2023-02-01 00:00:00'
    AND area_name IS NOT NULL AND crime_code_description IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY area_name ORDER BY num_crimes DESC, crime_code_description ASC) AS rank FROM m
)
SELECT area_name, CAST(rank AS INTEGER) AS rank, crime_code_description, CAST(num_crimes AS BIGINT) AS num_crimes FROM r WHERE rank <= 5
