WITH crimes AS (
  SELECT area_name, CAST(date_trunc('month', date_) AS DATE) AS month_start,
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
    'YARD (RESIDENTIAL/BUSINESS)')) AS r,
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
    'YARD (RESIDENTIAL/BUSINESS)')) AS nr
  FROM crime
  WHERE date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00' AND area_name IS NOT NULL
  GROUP BY 1, 2
), cases AS (
  SELECT CAST(date_trunc('month', case_date) AS DATE) AS month_start, COUNT(*) AS n
  FROM covid_19 WHERE case_date BETWEEN DATE '2020-01-01' AND DATE '2023-01-31' GROUP BY 1
)
SELECT c.area_name, c.month_start, CAST(c.r AS BIGINT) AS residential_count, CAST(c.nr AS BIGINT) AS non_residential_count,
       CAST(COALESCE(c.r - LAG(c.r) OVER w, 0) AS BIGINT) AS residential_change,
       CAST(COALESCE(c.nr - LAG(c.nr) OVER w, 0) AS BIGINT) AS non_residential_change,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS covid_cases
FROM crimes c LEFT JOIN cases k ON c.month_start = k.month_start
WINDOW w AS (PARTITION BY c.area_name ORDER BY c.month_start)
