WITH v AS (
  SELECT crime_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start,
         COUNT(*) FILTER (descent = 'H') AS hispanic_victims, COUNT(*) FILTER (descent <> 'H') AS non_hispanic_victims
  FROM crime JOIN victim ON crime_id = victim_of
  WHERE date_ >= TIMESTAMP '2020-01-01 00:00:00' AND regexp_full_match(descent, '[A-Z]') AND descent <> 'X'
  GROUP BY 1, 2
), h AS (
  SELECT CAST(date_trunc('month', case_date) AS DATE) AS month_start,
         COUNT(*) FILTER (ethnicity = 'Hispanic/Latino') AS hispanic, COUNT(*) FILTER (ethnicity = 'Non-Hispanic/Latino') AS others
  FROM covid_19 JOIN case_outcome ON case_id = outcome_of WHERE hospitalized = 'Yes' GROUP BY 1
)
SELECT v.*, hispanic_victims / NULLIF(non_hispanic_victims, 0) AS victim_ratio, COALESCE(hispanic, 0) AS hispanic_hospitalized,
       COALESCE(others, 0) AS non_hispanic_hospitalized, COALESCE(hispanic, 0) / NULLIF(others, 0) AS hospitalized_ratio
FROM v LEFT JOIN h USING (month_start)
