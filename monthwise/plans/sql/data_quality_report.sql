WITH c AS (
  SELECT COUNT(*) AS total,
         COUNT(*) FILTER (WHERE date_ IS NULL) AS null_date,
         COUNT(*) FILTER (WHERE date_ < TIMESTAMP '2010-01-01 00:00:00' OR date_ >= TIMESTAMP '2024-01-01 00:00:00') AS date_out_of_range,
         COUNT(*) FILTER (WHERE crime_code_description IS NULL) AS null_description,
         COUNT(*) FILTER (WHERE crime_code_description IS NOT NULL AND crime_code_description <> upper(regexp_replace(regexp_replace(crime_code_description, '[\s\x{85}\x{0B}\pZ]+', ' ', 'g'), '^ | $', '', 'g'))) AS untidy_description,
         COUNT(*) FILTER (WHERE area_name IS NULL) AS null_area,
         COUNT(*) FILTER (WHERE premise_code_description IS NULL) AS null_premise
  FROM crime
), rep AS (
  SELECT COALESCE(SUM(n - 1), 0) AS repeated FROM (SELECT COUNT(*) AS n FROM crime GROUP BY crime_id, date_, crime_code_description, area_name, premise_code_description)
), v AS (
  SELECT COUNT(*) AS total,
         COUNT(*) FILTER (WHERE age IS NULL OR age < 0) AS invalid_age,
         COUNT(*) FILTER (WHERE descent IS NULL OR NOT regexp_full_match(descent, '[A-Z]')) AS unknown_descent,
         COUNT(*) FILTER (WHERE victim_of NOT IN (SELECT crime_id FROM crime)) AS orphan
  FROM victim
), k AS (
  SELECT COUNT(*) AS total,
         COUNT(*) FILTER (WHERE current_status IS NULL OR current_status NOT IN ('Laboratory-confirmed case', 'Probable Case')) AS unknown_status
  FROM covid_19
), p AS (
  SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE infected_case NOT IN (SELECT case_id FROM covid_19)) AS orphan FROM patient
)
SELECT 'crime' AS table_name, 'null_date' AS check_name, CAST(null_date AS BIGINT) AS bad_rows, CAST(total AS BIGINT) AS total_rows FROM c
UNION ALL SELECT 'crime', 'date_out_of_range', date_out_of_range, total FROM c
UNION ALL SELECT 'crime', 'null_description', null_description, total FROM c
UNION ALL SELECT 'crime', 'untidy_description', untidy_description, total FROM c
UNION ALL SELECT 'crime', 'null_area', null_area, total FROM c
UNION ALL SELECT 'crime', 'null_premise', null_premise, total FROM c
UNION ALL SELECT 'crime', 'repeated_row', CAST(rep.repeated AS BIGINT), c.total FROM rep, c
UNION ALL SELECT 'victim', 'invalid_age', invalid_age, total FROM v
UNION ALL SELECT 'victim', 'unknown_descent', unknown_descent, total FROM v
UNION ALL SELECT 'victim', 'orphan', orphan, total FROM v
UNION ALL SELECT 'covid_19', 'unknown_status', unknown_status, total FROM k
UNION ALL SELECT 'patient', 'orphan', orphan, total FROM p
