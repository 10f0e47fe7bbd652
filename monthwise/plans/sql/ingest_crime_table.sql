SELECT crime_id, date_, crime_code_description, area_name, premise_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start FROM crime
