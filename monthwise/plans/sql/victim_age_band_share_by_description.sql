SELECT c.crime_code_description, CAST(COUNT(*) AS BIGINT) AS victims,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.age BETWEEN 0 AND 17) / COUNT(*) AS share_0_17,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.age BETWEEN 18 AND 49) / COUNT(*) AS share_18_49,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.age BETWEEN 50 AND 64) / COUNT(*) AS share_50_64,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE v.age >= 65) / COUNT(*) AS share_65_plus
FROM crime c JOIN victim v ON c.crime_id = v.victim_of
WHERE v.age IS NOT NULL AND v.age >= 0
GROUP BY 1
