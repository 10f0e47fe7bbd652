SELECT c.crime_code_description,
       CASE WHEN c.date_ < TIMESTAMP '2020-03-01 00:00:00' THEN 'before' ELSE 'after' END AS period,
       CAST(COUNT(*) AS BIGINT) AS victims,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'B') / COUNT(*) AS black,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'W') / COUNT(*) AS white,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'I') / COUNT(*) AS american_indian,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'C') / COUNT(*) AS chinese,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'D') / COUNT(*) AS cambodian,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'F') / COUNT(*) AS filipino,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'J') / COUNT(*) AS japanese,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'K') / COUNT(*) AS korean,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'L') / COUNT(*) AS laotian,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.descent = 'V') / COUNT(*) AS vietnamese
FROM crime c JOIN victim v ON c.crime_id = v.victim_of
WHERE c.date_ >= TIMESTAMP '2018-03-01 00:00:00' AND c.date_ < TIMESTAMP '2022-03-01 00:00:00'
GROUP BY 1, 2
