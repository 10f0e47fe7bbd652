WITH pairs AS (
  SELECT c.crime_id, c.date_, c.crime_code_description, c.area_name, v.descent, v.age
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of
  WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
)
SELECT area_name, CAST(date_trunc('month', date_) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS victims,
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
FROM pairs GROUP BY 1, 2
