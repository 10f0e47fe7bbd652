SELECT DISTINCT crime_id, date_, crime_code_description, area_name, premise_code_description FROM crime
