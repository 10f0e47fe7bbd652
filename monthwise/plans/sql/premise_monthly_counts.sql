SELECT premise_code_description, CAST(date_trunc('month', date_) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS num_crimes,
       premise_code_description IN ('ABANDONED BUILDING ABANDONED HOUSE',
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
    'YARD (RESIDENTIAL/BUSINESS)') AS is_residential
FROM crime WHERE date_ IS NOT NULL GROUP BY 1, 2
