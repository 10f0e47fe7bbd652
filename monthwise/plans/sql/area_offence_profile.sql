WITH c AS (
  SELECT area_name, crime_code_description, COUNT(*) AS crimes FROM crime
  WHERE area_name IS NOT NULL AND date_ >= TIMESTAMP '2010-01-01 00:00:00' AND date_ < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1, 2
), s AS (
  SELECT *, SUM(crimes) OVER (PARTITION BY area_name) AS area, SUM(crimes) OVER (PARTITION BY crime_code_description) AS kind, SUM(crimes) OVER () AS total
  FROM c
), p AS (
  SELECT area_name, crime_code_description, crimes, 100.0 * crimes / area AS share_in_area,
         100.0 * (kind - crimes) / NULLIF(total - area, 0) AS share_elsewhere FROM s
)
SELECT *, share_in_area / NULLIF(share_elsewhere, 0) AS ratio FROM p
