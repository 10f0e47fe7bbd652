WITH linked AS (
WITH plain AS (
  SELECT case_id AS id, 'case_date' AS field, CAST(case_date AS VARCHAR) AS value FROM covid_19 WHERE case_date <> DATE '1900-01-01'
  UNION SELECT case_id, 'current_status', current_status FROM covid_19
  UNION SELECT infected_case, 'age_group', age_group FROM patient
  UNION SELECT outcome_of, 'hospitalized', hospitalized FROM case_outcome
  UNION SELECT outcome_of, 'ethnicity', ethnicity FROM case_outcome
), said AS (
  SELECT DISTINCT id, field, CASE WHEN field = 'case_date' THEN value ELSE
    CASE replace(regexp_replace(regexp_replace(upper(value), '[\s\x{00A0}]', '', 'g'), 'YEARS$', ''), 'TO', CASE WHEN field = 'age_group' THEN '-' ELSE 'TO' END)
      WHEN 'LABORATORY-CONFIRMEDCASE' THEN 'Laboratory-confirmed case' WHEN 'PROBABLECASE' THEN 'Probable Case'
      WHEN '0-17' THEN '0 - 17 years' WHEN '18-49' THEN '18 to 49 years' WHEN '50-64' THEN '50 to 64 years' WHEN '65+' THEN '65+ years'
      WHEN 'YES' THEN 'Yes' WHEN 'Y' THEN 'Yes' WHEN 'NO' THEN 'No' WHEN 'N' THEN 'No'
      WHEN 'HISPANIC/LATINO' THEN 'Hispanic/Latino' WHEN 'NON-HISPANIC/LATINO' THEN 'Non-Hispanic/Latino' END END AS value
  FROM plain
), one AS (
  SELECT id, field, COUNT(value) AS n, MIN(value) AS value FROM said GROUP BY 1, 2
)
SELECT case_id, CAST(MAX(value) FILTER (field = 'case_date' AND n = 1) AS DATE) AS case_date,
       MAX(value) FILTER (field = 'current_status' AND n = 1) AS current_status, MAX(value) FILTER (field = 'age_group' AND n = 1) AS age_group,
       MAX(value) FILTER (field = 'hospitalized' AND n = 1) AS hospitalized, MAX(value) FILTER (field = 'ethnicity' AND n = 1) AS ethnicity,
       list_filter(['case_date', 'current_status', 'age_group', 'hospitalized', 'ethnicity'],
                   lambda f: list_contains(COALESCE(list(field) FILTER (n > 1), []), f)) AS conflicts
FROM (SELECT DISTINCT case_id FROM covid_19) LEFT JOIN one ON id = case_id GROUP BY case_id
), used AS (
  SELECT date_trunc('month', case_date) AS month_start, * FROM linked
  WHERE case_date >= DATE '2020-01-01' AND age_group IS NOT NULL AND hospitalized IS NOT NULL AND ethnicity IS NOT NULL
), mix AS (
  SELECT age_group, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM used GROUP BY 1
), aged AS (
  SELECT month_start, ethnicity, age_group, COUNT(*) AS n, COUNT(*) FILTER (hospitalized = 'Yes') AS ill FROM used GROUP BY 1, 2, 3
)
SELECT CAST(month_start AS DATE) AS month_start, ethnicity, CAST(SUM(n) AS BIGINT) AS cases, CAST(SUM(ill) AS BIGINT) AS hospitalized,
       100.0 * SUM(ill) / SUM(n) AS rate,
       CASE WHEN COUNT(*) = (SELECT COUNT(*) FROM mix) THEN SUM(share * 100.0 * ill / n) END AS adjusted_rate
FROM aged JOIN mix USING (age_group) GROUP BY 1, 2
