SELECT infected_case, age_group FROM patient
