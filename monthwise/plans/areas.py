"""Policing areas: monthly changes, gaps, rankings and shares per area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_from_parts, month_start, percent_of
from monthwise.functions.text import flag_membership
from monthwise.operators.aggregates import count_by_month, weighted_category_share
from monthwise.operators.calendar import fill_calendar, months_between_inclusive
from monthwise.operators.filters import filter_date_range
from monthwise.operators.joins import count_pairs, join_previous_month
from monthwise.operators.ranking import top_n_per_group
from monthwise.operators.regression import month_number
from monthwise.operators.windows import delta_zero_first, lag_delta, lag_pct_change
from monthwise.session import materialize
from monthwise.sources.export import collect_series
from monthwise.vocabulary import (
    AGE_GROUP_RANGE,
    AREA_RANGE,
    DESCENT_GROUPS,
    DESCENT_RANGE,
    PREMISE_CASE_RANGE,
    PREMISE_CRIME_RANGE,
    RESIDENTIAL_PREMISES,
)

AREA = "area_name"


def area_monthly_change(
    crime: DataFrame, start: dt.date = AREA_RANGE[0], end: dt.date = AREA_RANGE[1]
) -> DataFrame:
    """Per area, a month's crimes minus the previous calendar month's of the same year.

    Only months whose predecessor in the same year has crimes appear: never January,
    never a month right after an empty month, never a NULL area.
    """
    rows = filter_date_range(crime, "date_", start, end)
    monthly = rows.groupBy(AREA, F.year("date_").alias("year"), F.month("date_").alias("month")).agg(
        F.count(F.lit(1)).alias("num_crimes")
    )
    paired = join_previous_month(monthly, [AREA], "num_crimes")
    return paired.select(
        AREA,
        month_from_parts("year", "month").alias("month_start"),
        (F.col("num_crimes") - F.col("prev_num_crimes")).alias("monthly_change"),
    )


def area_change_report(
    crime: DataFrame, start: dt.date = AREA_RANGE[0], end: dt.date = AREA_RANGE[1]
) -> DataFrame:
    """One chart series per area of :func:`area_monthly_change`."""
    return collect_series(area_monthly_change(crime, start, end), [AREA], "month_start", "monthly_change")


def area_pct_change(crime: DataFrame) -> DataFrame:
    """Per area, monthly crimes and percent change from the previous observed month."""
    rows = crime.filter(F.col("date_").isNotNull() & F.col(AREA).isNotNull())
    monthly = count_by_month(rows, "date_", [AREA])
    return lag_pct_change(monthly, [AREA], "month_start", "num_crimes").select(
        AREA, "month_start", "num_crimes", "percent_change"
    )


def _area_calendar(crime: DataFrame, start, end) -> DataFrame:
    rows = filter_date_range(crime, "date_", start, end).filter(F.col(AREA).isNotNull())
    counts = count_by_month(rows, "date_", [AREA])
    return fill_calendar(counts, [AREA], start, end, "num_crimes")


def area_monthly_counts_filled(
    crime: DataFrame, start: dt.date = AREA_RANGE[0], end: dt.date = AREA_RANGE[1]
) -> DataFrame:
    """Per area, crimes in every calendar month of the range (0 when empty) and the
    change from the previous calendar month, across year ends."""
    filled = _area_calendar(crime, start, end)
    return lag_delta(filled, [AREA], "month_start", "num_crimes", "monthly_change").select(
        AREA, "month_start", "num_crimes", "monthly_change"
    )


def empty_area_months(
    crime: DataFrame, start: dt.date = AREA_RANGE[0], end: dt.date = AREA_RANGE[1]
) -> DataFrame:
    """Area-months of the range in which an area with crimes in the range has none."""
    filled = _area_calendar(crime, start, end)
    return filled.filter(F.col("num_crimes") == 0).select(AREA, "month_start")


def top_areas_by_month(
    crime: DataFrame,
    start: dt.date = dt.date(2010, 1, 1),
    end_exclusive: dt.date = dt.date(2023, 2, 1),
    n: int = 3,
) -> DataFrame:
    """Per month, the ``n`` areas with the most crimes, ties to the smaller name."""
    rows = filter_date_range(crime, "date_", start, end_exclusive, end_exclusive=True).filter(
        F.col(AREA).isNotNull()
    )
    counts = count_by_month(rows, "date_", [AREA])
    top = top_n_per_group(
        counts, ["month_start"], [F.desc("num_crimes"), F.asc(AREA)], n
    )
    return top.select("month_start", "rank", AREA, "num_crimes")


def top_descriptions_by_area(
    crime: DataFrame,
    start: dt.date = dt.date(2010, 1, 1),
    end_exclusive: dt.date = dt.date(2023, 2, 1),
    n: int = 5,
) -> DataFrame:
    """Per area, the ``n`` most frequent descriptions, ties to the smaller description."""
    rows = filter_date_range(crime, "date_", start, end_exclusive, end_exclusive=True).filter(
        F.col(AREA).isNotNull() & F.col("crime_code_description").isNotNull()
    )
    counts = rows.groupBy(AREA, "crime_code_description").agg(F.count(F.lit(1)).alias("num_crimes"))
    top = top_n_per_group(counts, [AREA], [F.desc("num_crimes"), F.asc("crime_code_description")], n)
    return top.select(AREA, "rank", "crime_code_description", "num_crimes")


def year_over_year(counts: DataFrame, keys: list[str], value: str = "num_crimes") -> DataFrame:
    """Beside each (keys, month) count, the count of the same month a year earlier.

    A range frame over a month index picks the row exactly twelve months back, so no
    self-join is needed; NULL keys form their own series.
    """
    index = F.year("month_start") * 12 + F.month("month_start")
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(-12, -12)
    prior = F.coalesce(F.sum(value).over(w), F.lit(0).cast("long"))
    return counts.select(
        *keys, "month_start", value, prior.alias("prior_year_crimes"),
        (F.col(value) - prior).alias("yoy_change"),
    )


def area_year_over_year_change(crime: DataFrame) -> DataFrame:
    """Per area and month, crimes against the same calendar month a year earlier."""
    counts = count_by_month(crime.filter(F.col("date_").isNotNull()), "date_", [AREA])
    return year_over_year(counts, [AREA])


def _premise_counts(df: DataFrame, keys: list) -> DataFrame:
    premise = F.col("premise_code_description")
    residential = flag_membership(premise, RESIDENTIAL_PREMISES)
    return df.groupBy(*keys).agg(
        F.count_if(F.coalesce(residential, F.lit(False))).alias("residential_count"),
        F.count_if(F.coalesce(~residential, F.lit(False))).alias("non_residential_count"),
    )


def residential_share_by_area(
    crime: DataFrame, start: dt.date = AGE_GROUP_RANGE[0], end: dt.date = AGE_GROUP_RANGE[1]
) -> DataFrame:
    """Per area, residential and non-residential crimes and the residential share."""
    rows = filter_date_range(crime, "date_", start, end).filter(F.col(AREA).isNotNull())
    counts = _premise_counts(rows, [AREA])
    share = percent_of("residential_count", F.col("residential_count") + F.col("non_residential_count"))
    return counts.withColumn("residential_share", share)


def monthly_case_counts(covid_19: DataFrame, start, end) -> DataFrame:
    """Disease cases of any status per month within ``[start, end]``."""
    cases = filter_date_range(covid_19, "case_date", start, end)
    return count_by_month(cases, "case_date", [], "covid_cases")


def area_premise_covid_change(
    crime: DataFrame,
    covid_19: DataFrame,
    start: dt.date = PREMISE_CRIME_RANGE[0],
    case_start: dt.date = PREMISE_CASE_RANGE[0],
    end: dt.date = PREMISE_CRIME_RANGE[1],
) -> DataFrame:
    """Residential and non-residential crimes per area and month with their changes
    from the area's previous row, beside the month's disease cases."""
    rows = filter_date_range(crime, "date_", start, end).filter(F.col(AREA).isNotNull())
    counts = _premise_counts(rows, [AREA, month_start("date_").alias("month_start")])
    changes = delta_zero_first(
        counts,
        "month_start",
        [("residential_count", "residential_change"), ("non_residential_count", "non_residential_change")],
        keys=[AREA],
    )
    cases = monthly_case_counts(covid_19, case_start, end)
    joined = changes.join(cases, ["month_start"], "left")
    return joined.select(
        AREA, "month_start", "residential_count", "non_residential_count",
        "residential_change", "non_residential_change",
        F.coalesce("covid_cases", F.lit(0).cast("long")).alias("covid_cases"),
    )


def descent_share_by_area(
    crime: DataFrame, victim: DataFrame, start: dt.date = DESCENT_RANGE[0], end: dt.date = DESCENT_RANGE[1]
) -> DataFrame:
    """Per area and month, the percentage of victims of each of ten descent groups."""
    crimes = filter_date_range(crime, "date_", start, end)
    pairs = count_pairs(
        crimes, victim, "crime_id", "victim_of",
        [F.col(AREA), month_start("date_").alias("month_start")], [F.col("descent")],
    )
    return weighted_category_share(pairs, [AREA, "month_start"], "descent", DESCENT_GROUPS, "pairs", "victims")


def area_description_monthly_counts(crime: DataFrame) -> DataFrame:
    """Crimes per area, description and calendar month (NULL dates left out)."""
    dated = crime.filter(F.col("date_").isNotNull())
    return count_by_month(dated, "date_", [AREA, "crime_code_description"]).select(
        AREA, "crime_code_description", "month_start", "num_crimes"
    )


def approx_distinct_crimes_by_month(crime: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct crime ids per area and month, from HLL sketches.

    Each task builds one sketch per group and the sketches merge after the shuffle, so
    no crime id is ever shuffled. The DataSketches HLL keeps exact coupon lists while a
    group is small, so small groups are counted (almost always) exactly; large groups
    have a relative standard error of about ``1.04 / sqrt(2 ** lg_config_k)``, 0.8% at
    the default, well inside 5% on 95% of groups and 15% on all.
    """
    dated = crime.filter(F.col("date_").isNotNull())
    sketch = F.hll_sketch_agg("crime_id", lg_config_k)
    return dated.groupBy(AREA, month_start("date_").alias("month_start")).agg(
        F.greatest(F.hll_sketch_estimate(sketch).cast("double"), F.lit(1.0)).alias("distinct_crimes")
    )


def area_offence_profile(crime: DataFrame, start: dt.date = dt.date(2010, 1, 1), end: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Per area and description, the description's share of the area's crimes beside its share everywhere else.

    A ``ratio`` above 1 means that the offence is more typical of this area than of the others.
    """
    rows = filter_date_range(crime, "date_", start, end, end_exclusive=True).filter(F.col("area_name").isNotNull())
    # One row per area and description, read again for the total of all of them.
    counts = materialize(rows.groupBy("area_name", "crime_code_description").agg(F.count(F.lit(1)).alias("crimes")))
    everywhere = counts.agg(F.sum("crimes")).scalar()
    in_area = F.sum("crimes").over(Window.partitionBy("area_name"))
    of_kind = F.sum("crimes").over(Window.partitionBy("crime_code_description"))
    totals = counts.withColumns({"_area": in_area, "_kind": of_kind, "_all": everywhere})
    elsewhere = percent_of(F.col("_kind") - F.col("crimes"), F.col("_all") - F.col("_area"))
    shares = totals.select(
        "area_name", "crime_code_description", "crimes", percent_of("crimes", "_area").alias("share_in_area"), elsewhere.alias("share_elsewhere")
    )
    return shares.withColumn("ratio", F.try_divide("share_in_area", "share_elsewhere"))


# Years whose months shape the season of the forecast.
SEASON_YEARS = 5


def crime_forecast_by_area(crime: DataFrame, first: dt.date = dt.date(2010, 1, 1), last: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Per area, crimes to expect in each of the twelve months after ``last``, with the error on the year before.

    An area's crimes of the last twelve months are spread over the coming year like those of all areas over the
    last five. ``test_error`` is the mean miss of the same method for the last year, from rows before it;
    ``naive_error`` that of repeating the year before. Where repeating did better, the forecast repeats too.
    """
    months = months_between_inclusive(first, last)
    rows = filter_date_range(crime, "date_", first, last.replace(year=last.year + last.month // 12, month=last.month % 12 + 1), end_exclusive=True)
    counts = count_by_month(rows.filter(F.col(AREA).isNotNull()), "date_", [AREA])
    series = materialize(fill_calendar(counts, [AREA], first, last, "num_crimes").withColumn("t", month_number("month_start", first)))

    def crimes(until: int, length: int) -> Column:
        return F.sum(F.when((F.col("t") < until) & (F.col("t") >= until - length), F.col("num_crimes")).otherwise(0))

    # Each month's part of a year, before the test year and now.
    ends = {"test": months - 12, "next": months}
    season = series.groupBy(F.month("month_start").alias("month")).agg(*[crimes(end, 12 * SEASON_YEARS).alias(name) for name, end in ends.items()])
    year = Window.partitionBy()  # over twelve rows
    season = season.select("month", *[F.coalesce(F.try_divide(F.col(n), F.sum(n).over(year)), F.lit(1 / 12)).alias(f"{n}_part") for n in ends])
    levels = series.groupBy(AREA).agg(*[crimes(end, 12).alias(f"{name}_level") for name, end in ends.items()])
    before = F.lag("num_crimes", 12).over(Window.partitionBy(AREA).orderBy("t"))
    tested = series.withColumns({"year_before": before, "month": F.month("month_start")}).filter(F.col("t") >= months - 12)
    tested = tested.join(season, ["month"]).join(levels, [AREA])
    area = Window.partitionBy(AREA)
    errors = tested.withColumns({
        "method_error": F.avg(F.abs(F.col("num_crimes") - F.col("test_part") * F.col("test_level"))).over(area),
        "naive_error": F.avg(F.abs(F.col("num_crimes") - F.col("year_before"))).over(area),
    })
    better = F.col("method_error") <= F.col("naive_error")
    return errors.select(
        AREA, F.add_months("month_start", 12).alias("month_start"),
        F.when(better, F.col("next_part") * F.col("next_level")).otherwise(F.col("num_crimes").cast("double")).alias("forecast"),
        F.least("method_error", "naive_error").alias("test_error"), "naive_error",
    )
