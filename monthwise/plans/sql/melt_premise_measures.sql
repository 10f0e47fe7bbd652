WITH p AS (
WITH crimes AS (
  SELECT CAST(date_trunc('month', date_) AS DATE) AS month_start,
         COUNT(*) FILTER (WHERE premise_code_description IN ('ABANDONED BUILDING ABANDONED HOUSE',
    'APARTMENT/CONDO COMMON LAUNDRY ROOM',
    'BALCONY*',
    'CONDOMINIUM/TOWNHOUSE',
    'DRIVEWAY',
    'FOSTER HOME BOYS OR GIRLS*',
    'FRAT HOUSE/SORORITY/DORMITORY',
    'GARAGE/CARPORT',
    'GROUP HOME',
    'HOSPITAL',
    'MISSIONS/SHELTERS',
    'MOBILE HOME/TRAILERS/CONSTRUCTION TRAILERS/RV''S/MOTORHOME',
    'MULTI-UNIT DWELLING (APARTMENT, DUPLEX, ETC)',
    'NURSING/CONVALESCENT/RETIREMENT HOME',
    'OTHER RESIDENCE',
    'PARKING UNDERGROUND/BUILDING',
    'PATIO*',
    'PORCH, RESIDENTIAL',
    'PROJECT/TENEMENT/PUBLIC HOUSING',
    'SINGLE FAMILY DWELLING',
    'SINGLE RESIDENCE OCCUPANCY (SRO''S) LOCATIONS',
    'STAIRWELL*',
    'STORAGE SHED',
    'STREET',
    'TOOL SHED*',
    'TRANSIENT ENCAMPMENT',
    'TRANSITIONAL HOUSING/HALFWAY HOUSE',
    'TRASH CAN/TRASH DUMPSTER',
    'TV/RADIO/APPLIANCE',
    'WEBSITE',
    'YARD (RESIDENTIAL/BUSINESS)')) AS residential_count,
         COUNT(*) FILTER (WHERE premise_code_description NOT IN ('ABANDONED BUILDING ABANDONED HOUSE',
    'APARTMENT/CONDO COMMON LAUNDRY ROOM',
    'BALCONY*',
    'CONDOMINIUM/TOWNHOUSE',
    'DRIVEWAY',
    'FOSTER HOME BOYS OR GIRLS*',
    'FRAT HOUSE/SORORITY/DORMITORY',
    'GARAGE/CARPORT',
    'GROUP HOME',
    'HOSPITAL',
    'MISSIONS/SHELTERS',
    'MOBILE HOME/TRAILERS/CONSTRUCTION TRAILERS/RV''S/MOTORHOME',
    'MULTI-UNIT DWELLING (APARTMENT, DUPLEX, ETC)',
    'NURSING/CONVALESCENT/RETIREMENT HOME',
    'OTHER RESIDENCE',
    'PARKING UNDERGROUND/BUILDING',
    'PATIO*',
    'PORCH, RESIDENTIAL',
    'PROJECT/TENEMENT/PUBLIC HOUSING',
    'SINGLE FAMILY DWELLING',
    'SINGLE RESIDENCE OCCUPANCY (SRO''S) LOCATIONS',
    'STAIRWELL*',
    'STORAGE SHED',
    'STREET',
    'TOOL SHED*',
    'TRANSIENT ENCAMPMENT',
    'TRANSITIONAL HOUSING/HALFWAY HOUSE',
    'TRASH CAN/TRASH DUMPSTER',
    'TV/RADIO/APPLIANCE',
    'WEBSITE',
    'YARD (RESIDENTIAL/BUSINESS)')) AS non_residential_count
  FROM crime
  WHERE date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00'
  GROUP BY 1
), cases AS (
  SELECT CAST(date_trunc('month', case_date) AS DATE) AS month_start, COUNT(*) AS covid_cases
  FROM covid_19 WHERE case_date BETWEEN DATE '2020-01-01' AND DATE '2023-01-31'
  GROUP BY 1
), joined AS (
  SELECT c.month_start, c.residential_count, c.non_residential_count, COALESCE(k.covid_cases, 0) AS covid_cases
  FROM crimes c LEFT JOIN cases k ON c.month_start = k.month_start
)
SELECT month_start,
       CAST(residential_count AS BIGINT) AS residential_count,
       CAST(non_residential_count AS BIGINT) AS non_residential_count,
       CAST(covid_cases AS BIGINT) AS covid_cases,
       CAST(COALESCE(residential_count - LAG(residential_count) OVER w, 0) AS BIGINT) AS residential_change,
       CAST(COALESCE(non_residential_count - LAG(non_residential_count) OVER w, 0) AS BIGINT) AS non_residential_change,
       CAST(covid_cases - LAG(covid_cases) OVER w AS BIGINT) AS covid_change
FROM joined
WINDOW w AS (ORDER BY month_start)
)
SELECT month_start, covid_cases, 'residential_count' AS crime_type, residential_count AS crime_count FROM p
UNION ALL SELECT month_start, covid_cases, 'non_residential_count', non_residential_count FROM p
UNION ALL SELECT month_start, covid_cases, 'residential_change', residential_change FROM p
UNION ALL SELECT month_start, covid_cases, 'non_residential_change', non_residential_change FROM p
