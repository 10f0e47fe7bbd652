WITH area_changes AS (
WITH m AS (
  SELECT area_name, year(date_) AS y, month(date_) AS mo, COUNT(*) AS n
  FROM crime
  WHERE date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-02-28 00:00:00'
  GROUP BY 1, 2, 3
)
SELECT a.area_name, make_date(CAST(a.y AS INTEGER), CAST(a.mo AS INTEGER), 1) AS month_start,
       CAST(a.n - b.n AS BIGINT) AS monthly_change
FROM m a JOIN m b ON a.area_name = b.area_name AND a.y = b.y AND a.mo = b.mo + 1
)
SELECT area_name, list(struct_pack(month_start := month_start, monthly_change := monthly_change) ORDER BY month_start) AS points
FROM area_changes GROUP BY area_name
