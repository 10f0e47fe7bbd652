"""The chart data of all trend pages at once, as one table of series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.plans import age_groups, areas, demographics, premises, trends
from monthwise.sources.export import collect_series
from monthwise.vocabulary import DESCENT_SERIES_NAMES, PATIENT_CATEGORY, PREMISE_SERIES, VICTIM_AGE_BANDS, VICTIM_CATEGORIES

# Series of the age page: youngest first, and within a band theft, assault, disease.
AGE_SERIES: tuple[str, ...] = tuple(
    f"{category} ({band})" for band, _, _ in VICTIM_AGE_BANDS for category in (*[label for _, label in VICTIM_CATEGORIES], PATIENT_CATEGORY)
)


def trend_pages(crime: DataFrame, victim: DataFrame, covid_19: DataFrame, patient: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every series of the five trend pages, and the ordered choices of the demographics page.

    A series has its ``page``, its ``position`` on it and its ``points`` of (month_start, value). ``selection`` is the
    offence description on the demographics page, which has ten series for each choice, and NULL elsewhere.
    """
    groups = demographics.share_groups(crime, victim)
    changes = trends.crime_pct_change_filled(crime)
    name = trends.DESCRIPTION
    pages = [
        _page("trends", collect_series(changes, [name], "month_start", "percent_change"), F.col(name)),
        _page("ages", age_groups.age_group_change_report(crime, victim, covid_19, patient), F.col("series"), AGE_SERIES),
        _page("areas", areas.area_change_report(crime), F.col(areas.AREA)),
        _page("premises", premises.premise_covid_change_report(crime, covid_19), F.col("series"), [s for s, _, _ in PREMISE_SERIES]),
        _page("demographics", demographics.share_series(groups), F.col("series"), DESCENT_SERIES_NAMES, F.col(name)),
    ]
    return reduce(DataFrame.unionByName, pages), demographics.description_choices(groups)


def _page(page: str, series: DataFrame, name: Column, order: Sequence[str] | None = None, selection: Column | None = None) -> DataFrame:
    """Series of one page in the common form; without an ``order``, their names are put in binary order."""
    if order is None:
        position = F.row_number().over(Window.orderBy(name))  # one row per series
    else:
        position = F.array_position(F.array(*map(F.lit, order)), name).cast("int")
    month, value = series.schema["points"].dataType.elementType.fieldNames()
    points = F.transform("points", lambda p: F.struct(p[month].alias("month_start"), p[value].cast("double").alias("value")))
    chosen = F.lit(None).cast("string") if selection is None else selection
    return series.select(F.lit(page).alias("page"), chosen.alias("selection"), position.alias("position"), name.alias("series"), points.alias("points"))
