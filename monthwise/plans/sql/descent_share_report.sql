WITH chosen AS (
  WITH shares AS (
  WITH pairs AS (
    SELECT c.crime_id, c.date_, c.crime_code_description, c.area_name, v.descent, v.age
    FROM crime c JOIN victim v ON c.crime_id = v.victim_of
    WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
  )
  SELECT upper(strftime(CAST(date_trunc('month', date_) AS DATE), '%b-%y')) AS month_label, CAST(date_trunc('month', date_) AS DATE) AS month_start, crime_code_description,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'B') / COUNT(*) AS black,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'W') / COUNT(*) AS white,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'I') / COUNT(*) AS american_indian,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'C') / COUNT(*) AS chinese,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'D') / COUNT(*) AS cambodian,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'F') / COUNT(*) AS filipino,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'J') / COUNT(*) AS japanese,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'K') / COUNT(*) AS korean,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'L') / COUNT(*) AS laotian,
         100.0::DOUBLE * COUNT(*) FILTER (WHERE descent = 'V') / COUNT(*) AS vietnamese
  FROM pairs
  GROUP BY crime_code_description, CAST(date_trunc('month', date_) AS DATE)
  ), options AS (
  WITH pairs AS (
    SELECT c.crime_id, c.date_, c.crime_code_description, c.area_name, v.descent, v.age
    FROM crime c JOIN victim v ON c.crime_id = v.victim_of
    WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
  ), firsts AS (
    SELECT crime_code_description, MIN(date_) AS first_seen FROM pairs GROUP BY 1
  )
  SELECT crime_code_description, first_seen,
         CAST(ROW_NUMBER() OVER (ORDER BY first_seen ASC, crime_code_description ASC NULLS LAST) AS INTEGER) AS position
  FROM firsts
  )
  SELECT s.* FROM shares s
  JOIN options o ON s.crime_code_description = o.crime_code_description AND o.position = 1
), options AS (
  WITH pairs AS (
    SELECT c.crime_id, c.date_, c.crime_code_description, c.area_name, v.descent, v.age
    FROM crime c JOIN victim v ON c.crime_id = v.victim_of
    WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
  ), firsts AS (
    SELECT crime_code_description, MIN(date_) AS first_seen FROM pairs GROUP BY 1
  )
  SELECT crime_code_description, first_seen,
         CAST(ROW_NUMBER() OVER (ORDER BY first_seen ASC, crime_code_description ASC NULLS LAST) AS INTEGER) AS position
  FROM firsts
), names(series, col) AS (
  VALUES
  ('Black', 'black'),
  ('White', 'white'),
  ('American_Indian/Alaskan Native', 'american_indian'),
  ('Chinese', 'chinese'),
  ('Cambodian', 'cambodian'),
  ('Filipino', 'filipino'),
  ('Japanese', 'japanese'),
  ('Korean', 'korean'),
  ('Laotian', 'laotian'),
  ('Vietnamese', 'vietnamese')
), long AS (
  SELECT 'black' AS col, month_start, month_label, black AS share FROM chosen
  UNION ALL SELECT 'white' AS col, month_start, month_label, white AS share FROM chosen
  UNION ALL SELECT 'american_indian' AS col, month_start, month_label, american_indian AS share FROM chosen
  UNION ALL SELECT 'chinese' AS col, month_start, month_label, chinese AS share FROM chosen
  UNION ALL SELECT 'cambodian' AS col, month_start, month_label, cambodian AS share FROM chosen
  UNION ALL SELECT 'filipino' AS col, month_start, month_label, filipino AS share FROM chosen
  UNION ALL SELECT 'japanese' AS col, month_start, month_label, japanese AS share FROM chosen
  UNION ALL SELECT 'korean' AS col, month_start, month_label, korean AS share FROM chosen
  UNION ALL SELECT 'laotian' AS col, month_start, month_label, laotian AS share FROM chosen
  UNION ALL SELECT 'vietnamese' AS col, month_start, month_label, vietnamese AS share FROM chosen
), pts AS (
  SELECT col, list(struct_pack(month_label := month_label, share := share) ORDER BY month_start) AS points
  FROM long GROUP BY col
)
SELECT n.series, COALESCE(pts.points, CAST([] AS STRUCT(month_label VARCHAR, share DOUBLE)[])) AS points
FROM names n LEFT JOIN pts ON n.col = pts.col
WHERE EXISTS (SELECT 1 FROM options)
