"""Victims and patients by age band: monthly levels, changes, shares and chart series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions import bucket_by_ranges, classify_first_match, contains_any, month_start, percent_of, relabel
from monthwise.operators.filters import filter_date_range, filter_equals, filter_numeric_ranges, filter_one_of, tag_rows
from monthwise.operators.joins import count_pairs
from monthwise.operators.reshape import melt, pivot_mean_filled
from monthwise.operators.windows import lag_delta, running_total
from monthwise.plans.counts import before_after_averages, shift_months
from monthwise.sources.export import collect_series, complete_series
from monthwise.vocabulary import (
    AGE_GROUP_RANGE,
    CONFIRMED_STATUS,
    PATIENT_AGE_GROUPS,
    PATIENT_CATEGORY,
    VICTIM_AGE_BANDS,
    VICTIM_CATEGORIES,
)

_BAND_SUFFIX = ("0_17", "18_49", "50_64", "65_plus")
_CATEGORY_PREFIX = (("Theft Victims", "theft"), ("Assault Victims", "assault"), (PATIENT_CATEGORY, "covid"))
_BAND_LABELS = tuple(label for label, _, _ in VICTIM_AGE_BANDS)

# The twelve matrix columns, in output order.
MATRIX_COLUMNS: tuple[str, ...] = tuple(f"{p}_{s}" for _, p in _CATEGORY_PREFIX for s in _BAND_SUFFIX)


def _known_age(victim: DataFrame) -> DataFrame:
    """Victims with an age of 0 or more (NULL and negative codes removed)."""
    return filter_numeric_ranges(victim, "age", [(0, None)])


def _victim_pairs(crime: DataFrame, victim: DataFrame, start, end) -> DataFrame:
    """Theft and assault victims with a known age, counted per (month, category, band)."""
    crimes = filter_date_range(crime, "date_", start, end).filter(
        contains_any("crime_code_description", [w for w, _ in VICTIM_CATEGORIES])
    )
    victims = _known_age(victim)
    return count_pairs(
        crimes,
        victims,
        "crime_id",
        "victim_of",
        [month_start("date_").alias("month_start"),
         classify_first_match("crime_code_description", VICTIM_CATEGORIES).alias("category")],
        [bucket_by_ranges("age", VICTIM_AGE_BANDS).alias("age_group")],
    )


def _patient_pairs(covid_19: DataFrame, patient: DataFrame, start, end) -> DataFrame:
    """Laboratory-confirmed patients of the four known age groups, per (month, group)."""
    cases = filter_equals(filter_date_range(covid_19, "case_date", start, end), "current_status", CONFIRMED_STATUS)
    patients = filter_one_of(patient, "age_group", PATIENT_AGE_GROUPS)
    pairs = count_pairs(
        cases,
        patients,
        "case_id",
        "infected_case",
        [month_start("case_date").alias("month_start")],
        [F.col("age_group")],
    )
    return tag_rows(pairs, "category", PATIENT_CATEGORY)


def victim_age_band_monthly_counts(
    crime: DataFrame,
    victim: DataFrame,
    covid_19: DataFrame,
    patient: DataFrame,
    start: dt.date = AGE_GROUP_RANGE[0],
    end: dt.date = AGE_GROUP_RANGE[1],
) -> DataFrame:
    """Monthly numbers of theft and assault victims per age band and of confirmed
    patients per age group: one row per (month, age_group, category) with pairs."""
    cols = ["month_start", "age_group", "category", "pairs"]
    both = _victim_pairs(crime, victim, start, end).select(*cols).unionByName(
        _patient_pairs(covid_19, patient, start, end).select(*cols)
    )
    return both.groupBy("month_start", "age_group", "category").agg(F.sum("pairs").alias("value"))


def age_group_monthly_change(
    crime: DataFrame,
    victim: DataFrame,
    covid_19: DataFrame,
    patient: DataFrame,
    start: dt.date = AGE_GROUP_RANGE[0],
    end: dt.date = AGE_GROUP_RANGE[1],
) -> DataFrame:
    """Change of each (age_group, category) series from its previous observed month."""
    levels = victim_age_band_monthly_counts(crime, victim, covid_19, patient, start, end)
    changes = lag_delta(levels, ["age_group", "category"], "month_start", "value", "monthly_change")
    return changes.select("month_start", "monthly_change", "age_group", "category")


_PATIENT_GROUP_BANDS = dict(zip(PATIENT_AGE_GROUPS, _BAND_LABELS))


def _series_column() -> F.Column:
    """Matrix column of an (age_group, category) row: ``theft_0_17`` ... ``covid_65_plus``.

    Patient age groups are first relabelled to the victim band they correspond to.
    """
    band = F.when(
        F.col("category") == PATIENT_CATEGORY, relabel("age_group", _PATIENT_GROUP_BANDS)
    ).otherwise(F.col("age_group"))
    prefix = relabel("category", dict(_CATEGORY_PREFIX))
    suffix = relabel(band, dict(zip(_BAND_LABELS, _BAND_SUFFIX)))
    return F.concat(prefix, F.lit("_"), suffix)


def change_matrix(changes: DataFrame) -> DataFrame:
    """Age-group changes as one row per month with twelve zero-filled columns."""
    keyed = changes.withColumn("series", _series_column())
    return pivot_mean_filled(
        keyed, ["month_start"], "series", "monthly_change", [(c, c) for c in MATRIX_COLUMNS]
    )


def age_group_change_matrix(
    crime: DataFrame,
    victim: DataFrame,
    covid_19: DataFrame,
    patient: DataFrame,
    start: dt.date = AGE_GROUP_RANGE[0],
    end: dt.date = AGE_GROUP_RANGE[1],
) -> DataFrame:
    """:func:`age_group_monthly_change` as a month x twelve-series matrix."""
    return change_matrix(age_group_monthly_change(crime, victim, covid_19, patient, start, end))


def _matrix_series_names(spark: SparkSession) -> DataFrame:
    rows = []
    for category, prefix in _CATEGORY_PREFIX:
        axis = "covid" if category == PATIENT_CATEGORY else "crime"
        for band, suffix in zip(_BAND_LABELS, _BAND_SUFFIX):
            rows.append((f"{prefix}_{suffix}", f"{category} ({band})", axis))
    schema = T.StructType(
        [T.StructField("column", T.StringType()), T.StructField("series", T.StringType()),
         T.StructField("axis", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


def age_group_change_report(
    crime: DataFrame,
    victim: DataFrame,
    covid_19: DataFrame,
    patient: DataFrame,
    start: dt.date = AGE_GROUP_RANGE[0],
    end: dt.date = AGE_GROUP_RANGE[1],
) -> DataFrame:
    """Twelve chart series of the age page: ``series``, ``axis`` and ``points``, a list
    of (month_start, value) over every month of the matrix."""
    matrix = age_group_change_matrix(crime, victim, covid_19, patient, start, end)
    long = melt(matrix, ["month_start"], list(MATRIX_COLUMNS), "column", "value")
    names = _matrix_series_names(crime.sparkSession)
    named = long.join(F.broadcast(names), ["column"], "inner")
    points = collect_series(named, ["series"], "month_start", "value")
    return complete_series(names.select("series", "axis"), points, ["series"], "points")


def mean_victim_age_by_category_month(
    crime: DataFrame,
    victim: DataFrame,
    start: dt.date = AGE_GROUP_RANGE[0],
    end: dt.date = AGE_GROUP_RANGE[1],
) -> DataFrame:
    """Number and mean age of theft and assault victims per month."""
    crimes = filter_date_range(crime, "date_", start, end).filter(
        contains_any("crime_code_description", [w for w, _ in VICTIM_CATEGORIES])
    )
    victims = _known_age(victim)
    pairs = count_pairs(
        crimes,
        victims,
        "crime_id",
        "victim_of",
        [month_start("date_").alias("month_start"),
         classify_first_match("crime_code_description", VICTIM_CATEGORIES).alias("category")],
        [F.col("age")],
    )
    return pairs.groupBy("month_start", "category").agg(
        F.sum("pairs").alias("victims"),
        (F.sum(F.col("age") * F.col("pairs")) / F.sum("pairs")).cast("double").alias("mean_age"),
    )


def victim_age_band_share_by_description(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """Per description, the percentage of victims with a known age in each band."""
    victims = _known_age(victim)
    pairs = count_pairs(
        crime,
        victims,
        "crime_id",
        "victim_of",
        [F.col("crime_code_description")],
        [bucket_by_ranges("age", VICTIM_AGE_BANDS).alias("age_group")],
    )
    total = F.sum("pairs")
    shares = [
        percent_of(F.sum(F.when(F.col("age_group") == band, F.col("pairs")).otherwise(0)), total).alias(
            f"share_{suffix}"
        )
        for band, suffix in zip(_BAND_LABELS, _BAND_SUFFIX)
    ]
    return pairs.groupBy("crime_code_description").agg(total.alias("victims"), *shares)


def _confirmed_patient_pairs(covid_19: DataFrame, patient: DataFrame) -> DataFrame:
    cases = covid_19.filter(
        (F.col("current_status") == CONFIRMED_STATUS) & F.col("case_date").isNotNull()
    )
    pairs = count_pairs(
        cases, patient, "case_id", "infected_case",
        [month_start("case_date").alias("month_start")], [F.col("age_group")],
    )
    return pairs.groupBy("month_start", "age_group").agg(F.sum("pairs").alias("patients"))


def cumulative_confirmed_cases_by_age_group(covid_19: DataFrame, patient: DataFrame) -> DataFrame:
    """Running total of laboratory-confirmed patients per age group, month by month."""
    monthly = _confirmed_patient_pairs(covid_19, patient).withColumnRenamed("patients", "cases")
    out = running_total(monthly, ["age_group"], "month_start", "cases", "cumulative_cases")
    return out.select("age_group", "month_start", "cases", "cumulative_cases")


def patient_age_group_share_by_month(covid_19: DataFrame, patient: DataFrame) -> DataFrame:
    """Per month, each age group's percentage of laboratory-confirmed patients."""
    monthly = _confirmed_patient_pairs(covid_19, patient)
    month_total = F.sum("patients").over(Window.partitionBy("month_start"))
    return monthly.select("month_start", "age_group", "patients", percent_of("patients", month_total).alias("share"))


def victim_age_band_pre_post_covid(
    crime: DataFrame, victim: DataFrame, split: dt.date = dt.date(2020, 3, 1), months: int = 24
) -> DataFrame:
    """Per victim category (theft, assault) and age band, average monthly victims in the
    ``months`` before ``split`` against the ``months`` after, and the percent change."""
    crimes = filter_date_range(
        crime, "date_", shift_months(split, -months), shift_months(split, months), end_exclusive=True
    ).filter(contains_any("crime_code_description", [w for w, _ in VICTIM_CATEGORIES]))
    pairs = count_pairs(
        crimes,
        _known_age(victim),
        "crime_id",
        "victim_of",
        [F.col("date_"),
         classify_first_match("crime_code_description", VICTIM_CATEGORIES).alias("category")],
        [bucket_by_ranges("age", VICTIM_AGE_BANDS).alias("age_group")],
    )
    return before_after_averages(pairs, ["category", "age_group"], "date_", split, months, weight="pairs")
