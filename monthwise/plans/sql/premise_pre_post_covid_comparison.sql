WITH c AS (
  SELECT area_name,
         CASE WHEN premise_code_description IN ('ABANDONED BUILDING ABANDONED HOUSE',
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
    'YARD (RESIDENTIAL/BUSINESS)') THEN 'residential' ELSE 'non_residential' END AS premise_class,
         COUNT(*) FILTER (WHERE date_ < TIMESTAMP '2020-03-01 00:00:00') AS before,
         COUNT(*) FILTER (WHERE NOT (date_ < TIMESTAMP '2020-03-01 00:00:00')) AS after
  FROM crime
  WHERE date_ >= TIMESTAMP '2018-03-01 00:00:00' AND date_ < TIMESTAMP '2022-03-01 00:00:00' AND area_name IS NOT NULL AND premise_code_description IS NOT NULL
  GROUP BY 1, 2
)
SELECT area_name, premise_class, before / 24.0::DOUBLE AS before_monthly_avg, after / 24.0::DOUBLE AS after_monthly_avg,
       CASE WHEN before = 0 THEN NULL
            ELSE 100.0::DOUBLE * (after / 24.0::DOUBLE - before / 24.0::DOUBLE) / (before / 24.0::DOUBLE) END AS percent_change
FROM c
