SELECT CAST((SELECT COUNT(*) FROM crime) AS BIGINT) AS crime,
       CAST((SELECT COUNT(*) FROM victim) AS BIGINT) AS victim,
       CAST((SELECT COUNT(*) FROM patient) AS BIGINT) AS patient,
       CAST((SELECT COUNT(*) FROM covid_19) AS BIGINT) AS covid19,
       CAST((SELECT COUNT(*) FROM crime) + (SELECT COUNT(*) FROM victim)
            + (SELECT COUNT(*) FROM patient) + (SELECT COUNT(*) FROM covid_19) AS BIGINT) AS total
