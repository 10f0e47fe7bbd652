WITH expected(table_name, column_name, expected_type, kind) AS (
  VALUES
  ('crime', 'crime_id', 'bigint', 'integer'),
  ('crime', 'date_', 'date or timestamp_ntz', 'date'),
  ('crime', 'crime_code_description', 'string', 'string'),
  ('crime', 'area_name', 'string', 'string'),
  ('crime', 'premise_code_description', 'string', 'string'),
  ('victim', 'victim_of', 'bigint', 'integer'),
  ('victim', 'age', 'int', 'integer'),
  ('victim', 'descent', 'string', 'string'),
  ('covid_19', 'case_id', 'bigint', 'integer'),
  ('covid_19', 'case_date', 'date or timestamp_ntz', 'date'),
  ('covid_19', 'current_status', 'string', 'string'),
  ('patient', 'infected_case', 'bigint', 'integer'),
  ('patient', 'age_group', 'string', 'string')
), found AS (
  SELECT table_name, column_name,
         CASE data_type
           WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
           WHEN 'TINYINT' THEN 'tinyint' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
)
SELECT e.table_name, e.column_name, e.expected_type, f.found_type,
       CASE
         WHEN f.found_type IS NULL THEN false
         WHEN e.kind = 'integer' THEN f.found_type IN ('tinyint', 'smallint', 'int', 'bigint')
         WHEN e.kind = 'date' THEN f.found_type IN ('date', 'timestamp_ntz')
         ELSE f.found_type = e.expected_type
       END AS ok
FROM expected e LEFT JOIN found f ON e.table_name = f.table_name AND e.column_name = f.column_name
