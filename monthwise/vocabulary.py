"""Fixed vocabularies the analyses are defined over.

These values must match the stored text exactly: matching is case-sensitive and
asterisks and apostrophes are part of the premise names.
"""

from __future__ import annotations

import datetime as dt

# Substrings that select the offence descriptions of the trend analysis.
TREND_KEYWORDS: tuple[str, ...] = ("THEFT", "ASSAULT", "VANDALISM")

# Victim categories in priority order: a description containing both words is theft.
VICTIM_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("THEFT", "Theft Victims"),
    ("ASSAULT", "Assault Victims"),
)
PATIENT_CATEGORY = "COVID-19 Patients"

# Victim age bands as closed ranges; the last band is open-ended.
VICTIM_AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0-17", 0, 17),
    ("18-49", 18, 49),
    ("50-64", 50, 64),
    ("65+", 65, None),
)

# Patient age groups as stored, in the same order as the victim bands.
PATIENT_AGE_GROUPS: tuple[str, ...] = (
    "0 - 17 years",
    "18 to 49 years",
    "50 to 64 years",
    "65+ years",
)

CONFIRMED_STATUS = "Laboratory-confirmed case"
PROBABLE_STATUS = "Probable Case"

# Descent codes and the output column of each share.
DESCENT_GROUPS: tuple[tuple[str, str], ...] = (
    ("B", "black"),
    ("W", "white"),
    ("I", "american_indian"),
    ("C", "chinese"),
    ("D", "cambodian"),
    ("F", "filipino"),
    ("J", "japanese"),
    ("K", "korean"),
    ("L", "laotian"),
    ("V", "vietnamese"),
)

# Chart series names of the descent shares, in the same order as DESCENT_GROUPS.
DESCENT_SERIES_NAMES: tuple[str, ...] = (
    "Black",
    "White",
    "American_Indian/Alaskan Native",
    "Chinese",
    "Cambodian",
    "Filipino",
    "Japanese",
    "Korean",
    "Laotian",
    "Vietnamese",
)

# The 31 premise names counted as residential, exactly as stored.
RESIDENTIAL_PREMISES: tuple[str, ...] = (
    "ABANDONED BUILDING ABANDONED HOUSE",
    "APARTMENT/CONDO COMMON LAUNDRY ROOM",
    "BALCONY*",
    "CONDOMINIUM/TOWNHOUSE",
    "DRIVEWAY",
    "FOSTER HOME BOYS OR GIRLS*",
    "FRAT HOUSE/SORORITY/DORMITORY",
    "GARAGE/CARPORT",
    "GROUP HOME",
    "HOSPITAL",
    "MISSIONS/SHELTERS",
    "MOBILE HOME/TRAILERS/CONSTRUCTION TRAILERS/RV'S/MOTORHOME",
    "MULTI-UNIT DWELLING (APARTMENT, DUPLEX, ETC)",
    "NURSING/CONVALESCENT/RETIREMENT HOME",
    "OTHER RESIDENCE",
    "PARKING UNDERGROUND/BUILDING",
    "PATIO*",
    "PORCH, RESIDENTIAL",
    "PROJECT/TENEMENT/PUBLIC HOUSING",
    "SINGLE FAMILY DWELLING",
    "SINGLE RESIDENCE OCCUPANCY (SRO'S) LOCATIONS",
    "STAIRWELL*",
    "STORAGE SHED",
    "STREET",
    "TOOL SHED*",
    "TRANSIENT ENCAMPMENT",
    "TRANSITIONAL HOUSING/HALFWAY HOUSE",
    "TRASH CAN/TRASH DUMPSTER",
    "TV/RADIO/APPLIANCE",
    "WEBSITE",
    "YARD (RESIDENTIAL/BUSINESS)",
)

# Default analysis windows; every bound is inclusive and means midnight.
AGE_GROUP_RANGE = (dt.date(2010, 1, 1), dt.date(2023, 1, 31))
AREA_RANGE = (dt.date(2010, 1, 1), dt.date(2023, 2, 28))
PREMISE_CRIME_RANGE = (dt.date(2010, 1, 1), dt.date(2023, 1, 31))
PREMISE_CASE_RANGE = (dt.date(2020, 1, 1), dt.date(2023, 1, 31))
DESCENT_RANGE = (dt.date(2010, 1, 1), dt.date(2022, 12, 1))

# Chart series of the premise page: (series name, source column, axis).
PREMISE_SERIES: tuple[tuple[str, str, str], ...] = (
    ("Monthly Change in Residential Crimes", "residential_change", "crime"),
    ("Monthly Change in Non-Residential Crimes", "non_residential_change", "crime"),
    ("Monthly Change in COVID-19 Cases", "covid_change", "covid"),
)

# The offence groups whose course is compared with hospitalisations; ALL takes every crime.
EFFECT_CATEGORIES: tuple[str, ...] = ("ALL", *TREND_KEYWORDS)
EFFECT_RANGE = (dt.date(2010, 1, 1), dt.date(2023, 1, 1))
# First month of the pandemic in the comparisons with the years before.
PANDEMIC_START = dt.date(2020, 3, 1)
HOSPITALIZED = "Yes"
ETHNICITIES: tuple[str, ...] = ("Hispanic/Latino", "Non-Hispanic/Latino")
