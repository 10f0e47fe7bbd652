WITH changes AS (
WITH victims AS (
  SELECT CAST(date_trunc('month', c.date_) AS DATE) AS month_start,
         CASE WHEN v.age BETWEEN 0 AND 17 THEN '0-17' WHEN v.age BETWEEN 18 AND 49 THEN '18-49'
              WHEN v.age BETWEEN 50 AND 64 THEN '50-64' ELSE '65+' END AS age_group,
         CASE WHEN contains(c.crime_code_description, 'THEFT') THEN 'Theft Victims' ELSE 'Assault Victims' END AS category
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of
  WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00'
    AND v.age IS NOT NULL AND v.age >= 0
    AND (contains(c.crime_code_description, 'THEFT') OR contains(c.crime_code_description, 'ASSAULT'))
), patients AS (
  SELECT CAST(date_trunc('month', c.case_date) AS DATE) AS month_start, p.age_group, 'COVID-19 Patients' AS category
  FROM covid_19 c JOIN patient p ON c.case_id = p.infected_case
  WHERE c.current_status = 'Laboratory-confirmed case'
    AND c.case_date BETWEEN DATE '2010-01-01' AND DATE '2023-01-31'
    AND p.age_group IN ('0 - 17 years', '18 to 49 years', '50 to 64 years', '65+ years')
), levels AS (
  SELECT month_start, age_group, category, COUNT(*) AS value
  FROM (SELECT * FROM victims UNION ALL SELECT * FROM patients)
  GROUP BY 1, 2, 3
)
SELECT month_start,
       CAST(value - LAG(value) OVER (PARTITION BY age_group, category ORDER BY month_start) AS BIGINT) AS monthly_change,
       age_group, category
FROM levels
), keyed AS (
  SELECT month_start, monthly_change, CASE
    WHEN category = 'Theft Victims' AND age_group = '0-17' THEN 'theft_0_17'
    WHEN category = 'Theft Victims' AND age_group = '18-49' THEN 'theft_18_49'
    WHEN category = 'Theft Victims' AND age_group = '50-64' THEN 'theft_50_64'
    WHEN category = 'Theft Victims' AND age_group = '65+' THEN 'theft_65_plus'
    WHEN category = 'Assault Victims' AND age_group = '0-17' THEN 'assault_0_17'
    WHEN category = 'Assault Victims' AND age_group = '18-49' THEN 'assault_18_49'
    WHEN category = 'Assault Victims' AND age_group = '50-64' THEN 'assault_50_64'
    WHEN category = 'Assault Victims' AND age_group = '65+' THEN 'assault_65_plus'
    WHEN category = 'COVID-19 Patients' AND age_group = '0 - 17 years' THEN 'covid_0_17'
    WHEN category = 'COVID-19 Patients' AND age_group = '18 to 49 years' THEN 'covid_18_49'
    WHEN category = 'COVID-19 Patients' AND age_group = '50 to 64 years' THEN 'covid_50_64'
    WHEN category = 'COVID-19 Patients' AND age_group = '65+ years' THEN 'covid_65_plus'
  END AS series
  FROM changes WHERE monthly_change IS NOT NULL
)
SELECT month_start,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'theft_0_17'), 0) AS DOUBLE) AS theft_0_17,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'theft_18_49'), 0) AS DOUBLE) AS theft_18_49,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'theft_50_64'), 0) AS DOUBLE) AS theft_50_64,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'theft_65_plus'), 0) AS DOUBLE) AS theft_65_plus,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'assault_0_17'), 0) AS DOUBLE) AS assault_0_17,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'assault_18_49'), 0) AS DOUBLE) AS assault_18_49,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'assault_50_64'), 0) AS DOUBLE) AS assault_50_64,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'assault_65_plus'), 0) AS DOUBLE) AS assault_65_plus,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'covid_0_17'), 0) AS DOUBLE) AS covid_0_17,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'covid_18_49'), 0) AS DOUBLE) AS covid_18_49,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'covid_50_64'), 0) AS DOUBLE) AS covid_50_64,
       CAST(COALESCE(AVG(monthly_change) FILTER (WHERE series = 'covid_65_plus'), 0) AS DOUBLE) AS covid_65_plus
FROM keyed GROUP BY month_start
