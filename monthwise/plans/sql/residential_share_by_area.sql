WITH c AS (
  SELECT area_name,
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
  GROUP BY 1
)
SELECT area_name, CAST(r AS BIGINT) AS residential_count, CAST(nr AS BIGINT) AS non_residential_count,
       CASE WHEN r + nr = 0 THEN NULL ELSE 100.0::DOUBLE * r / (r + nr) END AS residential_share
FROM c
