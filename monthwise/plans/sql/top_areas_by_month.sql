WITH m AS (
  SELECT CAST(date_trunc('month', date_) AS DATE) AS month_start, area_name, COUNT(*) AS num_crimes
  FROM crime
  WHERE date_ >= TIMESTAMP '2010-01-01 00:00:00' AND date_ < TIMESTAMP '2023-02-01 00:00:00' AND area_name IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY num_crimes DESC, area_name ASC) AS rank FROM m
)
SELECT month_start, CAST(rank AS INTEGER) AS rank, area_name, CAST(num_crimes AS BIGINT) AS num_crimes FROM r WHERE rank <= 3
