"""Residential against non-residential crime beside disease cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions import contains_any, month_start
from monthwise.functions.text import flag_membership
from monthwise.operators.aggregates import conditional_counts, count_by_month
from monthwise.operators.calendar import fill_calendar, month_sequence
from monthwise.operators.filters import filter_date_range, filter_equals
from monthwise.operators.joins import left_join_monthly
from monthwise.operators.reshape import melt
from monthwise.operators.windows import delta_zero_first, lag_delta
from monthwise.plans.areas import _premise_counts, monthly_case_counts
from monthwise.plans.counts import before_after_averages, shift_months
from monthwise.sources.export import collect_series, complete_series
from monthwise.vocabulary import (
    CONFIRMED_STATUS,
    PREMISE_CASE_RANGE,
    PREMISE_CRIME_RANGE,
    PREMISE_SERIES,
    RESIDENTIAL_PREMISES,
    TREND_KEYWORDS,
)


def premise_vs_covid_change(
    crime: DataFrame,
    covid_19: DataFrame,
    residential=RESIDENTIAL_PREMISES,
    start: dt.date = PREMISE_CRIME_RANGE[0],
    case_start: dt.date = PREMISE_CASE_RANGE[0],
    end: dt.date = PREMISE_CRIME_RANGE[1],
) -> DataFrame:
    """Per month with crimes: residential, non-residential and disease-case counts and
    their changes from the previous row.

    A NULL premise counts on neither side. The crime changes are 0 on the first row,
    the case change NULL. Months with cases but no crimes are absent. The windows are
    global but run over one row per month of a bounded range.
    """
    rows = filter_date_range(crime, "date_", start, end)
    if residential is RESIDENTIAL_PREMISES:
        counts = _premise_counts(rows, [month_start("date_").alias("month_start")])
    else:
        flag = flag_membership("premise_code_description", residential)
        counts = conditional_counts(
            rows, [month_start("date_").alias("month_start")],
            {"residential_count": flag, "non_residential_count": ~flag},
        )
    cases = monthly_case_counts(covid_19, case_start, end)
    joined = left_join_monthly(counts, cases, ["month_start"]).withColumn(
        "covid_cases", F.coalesce("covid_cases", F.lit(0).cast("long"))
    )
    changed = delta_zero_first(
        joined,
        "month_start",
        [("residential_count", "residential_change"), ("non_residential_count", "non_residential_change")],
    )
    changed = lag_delta(changed, [], "month_start", "covid_cases", "covid_change")
    return changed.select(
        "month_start", "residential_count", "non_residential_count", "covid_cases",
        "residential_change", "non_residential_change", "covid_change",
    )


def melt_premise_measures(premise_changes: DataFrame) -> DataFrame:
    """Four long rows per month, one per crime measure, the case count kept beside."""
    return melt(
        premise_changes,
        ["month_start", "covid_cases"],
        ["residential_count", "non_residential_count", "residential_change", "non_residential_change"],
        "crime_type",
        "crime_count",
    )


def premise_covid_change_report(crime: DataFrame, covid_19: DataFrame) -> DataFrame:
    """The premise page's three change series with their axes."""
    changes = premise_vs_covid_change(crime, covid_19)
    long = changes.select(
        "month_start",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("series"), F.col(column).cast("double").alias("value"))
                for name, column, _ in PREMISE_SERIES
            ])
        ).alias("_p"),
    ).select("month_start", "_p.series", "_p.value")
    points = collect_series(long, ["series"], "month_start", "value")
    spark = crime.sparkSession
    names = spark.createDataFrame(
        [(name, axis, i) for i, (name, _, axis) in enumerate(PREMISE_SERIES)],
        T.StructType([T.StructField("series", T.StringType()), T.StructField("axis", T.StringType()),
                      T.StructField("_pos", T.IntegerType())]),
    )
    return complete_series(names, points, ["series"]).orderBy("_pos").drop("_pos")


def premise_monthly_counts(crime: DataFrame) -> DataFrame:
    """Crimes per premise type and month, with the premise's residential flag."""
    dated = crime.filter(F.col("date_").isNotNull())
    counts = count_by_month(dated, "date_", ["premise_code_description"])
    return counts.select(
        "premise_code_description", "month_start", "num_crimes",
        flag_membership("premise_code_description", RESIDENTIAL_PREMISES).alias("is_residential"),
    )


def crime_covid_monthly_overlay(
    crime: DataFrame,
    covid_19: DataFrame,
    first_month: dt.date = dt.date(2020, 1, 1),
    last_month: dt.date = dt.date(2023, 1, 1),
) -> DataFrame:
    """Per calendar month of the range (all present): theft, assault and vandalism
    crimes beside laboratory-confirmed cases; zeros where nothing matches."""
    end_exclusive = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    rows = filter_date_range(crime, "date_", first_month, end_exclusive, end_exclusive=True).filter(
        contains_any("crime_code_description", TREND_KEYWORDS)
    )
    crimes = conditional_counts(
        rows, [month_start("date_").alias("month_start")],
        {f"{w.lower()}_crimes": F.col("crime_code_description").contains(w) for w in TREND_KEYWORDS},
    )
    cases = filter_date_range(covid_19, "case_date", first_month, end_exclusive, end_exclusive=True).filter(
        F.col("current_status") == CONFIRMED_STATUS
    )
    confirmed = count_by_month(cases, "case_date", [], "confirmed_cases")
    grid = crime.sparkSession.range(1).select(F.explode(month_sequence(first_month, last_month)).alias("month_start"))
    out = grid.join(crimes, ["month_start"], "left").join(confirmed, ["month_start"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "month_start",
        *[F.coalesce(f"{w.lower()}_crimes", zero).alias(f"{w.lower()}_crimes") for w in TREND_KEYWORDS],
        F.coalesce("confirmed_cases", zero).alias("confirmed_cases"),
    )


def confirmed_case_series(covid_19: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Laboratory-confirmed cases in every calendar month of the range (0 when none):
    one row per month, ``case_month`` and ``cases``."""
    end_exclusive = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    cases = filter_equals(
        filter_date_range(covid_19, "case_date", first_month, end_exclusive, end_exclusive=True),
        "current_status", CONFIRMED_STATUS,
    )
    monthly = count_by_month(cases, "case_date", [], "cases")
    filled = fill_calendar(monthly, [], first_month, last_month, "cases")
    return filled.select(F.col("month_start").alias("case_month"), "cases")


def covid_correlation(
    crime: DataFrame,
    covid_19: DataFrame,
    key: str = "crime_code_description",
    first_month: dt.date = dt.date(2020, 1, 1),
    last_month: dt.date = dt.date(2023, 1, 1),
    lags: tuple[int, ...] = (0, 1, 2, 3),
) -> DataFrame:
    """Per value of ``key`` and lag, the Pearson correlation between monthly crimes and
    the laboratory-confirmed cases ``lag`` months earlier.

    Months run over the calendar range, empty months counting as 0; for lag L the pairs
    are the months from ``first_month`` + L to ``last_month``, so both series stay inside
    the range. ``months`` is the number of pairs; ``correlation`` is NULL when either
    series is constant. The case series is one row per month (at most a few dozen), so
    each key's series meets it in a small join.
    """
    end_exclusive = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    rows = filter_date_range(crime, "date_", first_month, end_exclusive, end_exclusive=True)
    crimes = count_by_month(rows, "date_", [key])
    filled = fill_calendar(crimes, [key], first_month, last_month, "num_crimes")
    case_series = confirmed_case_series(covid_19, first_month, last_month)
    shifted = (
        case_series.select("case_month", "cases", F.explode(F.array(*[F.lit(lag) for lag in lags])).alias("lag"))
        .select("lag", F.add_months("case_month", F.col("lag")).alias("month_start"), "cases")
        .filter(F.col("month_start") <= F.lit(last_month.isoformat()).cast("date"))
    )
    paired = filled.join(shifted, ["month_start"], "inner")
    exact = "decimal(38,0)"
    x, y = F.col("cases").cast(exact), F.col("num_crimes").cast(exact)
    stats = paired.groupBy(key, "lag").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
    )
    # Pearson's r from exact integer sums: only the square root and the last division
    # round, so the result does not depend on the order in which tasks add.
    n = F.col("months").cast(exact)
    numerator = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    spread_x = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    spread_y = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    denominator = F.sqrt(spread_x * spread_y)
    return stats.select(
        key, "lag", "months",
        F.when(denominator > 0, numerator / denominator).alias("correlation"),
    )


def crime_covid_correlation(crime: DataFrame, covid_19: DataFrame, **kwargs) -> DataFrame:
    """:func:`covid_correlation` per offence description."""
    return covid_correlation(crime, covid_19, "crime_code_description", **kwargs)


def area_covid_correlation(crime: DataFrame, covid_19: DataFrame, **kwargs) -> DataFrame:
    """:func:`covid_correlation` per policing area (NULL areas left out)."""
    return covid_correlation(crime.filter(F.col("area_name").isNotNull()), covid_19, "area_name", **kwargs)


def covid_wave_crime_change(
    crime: DataFrame,
    covid_19: DataFrame,
    first_month: dt.date = dt.date(2020, 1, 1),
    last_month: dt.date = dt.date(2022, 12, 1),
) -> DataFrame:
    """Per description, average monthly crimes in wave months (confirmed cases above the
    median month of the range) against the other months of the range, and the percent
    change from the other months to the wave months.

    The median is taken over the calendar months of the range (empty months count as 0)
    with linear interpolation, as a scalar subquery over one row per month.
    """
    cases = confirmed_case_series(covid_19, first_month, last_month)
    median = cases.agg(F.percentile(F.col("cases").cast("double"), F.lit(0.5))).scalar()
    waves = cases.select(F.col("case_month").alias("month_start"), (F.col("cases") > median).alias("wave"))
    end_exclusive = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    rows = filter_date_range(crime, "date_", first_month, end_exclusive, end_exclusive=True)
    counts = count_by_month(rows, "date_", ["crime_code_description"])
    filled = fill_calendar(counts, ["crime_code_description"], first_month, last_month, "num_crimes")
    flagged = filled.join(waves, ["month_start"], "inner")
    wave_avg = F.avg(F.when(F.col("wave"), F.col("num_crimes")))
    other_avg = F.avg(F.when(~F.col("wave"), F.col("num_crimes")))
    stats = flagged.groupBy("crime_code_description").agg(
        F.count_if(F.col("wave")).alias("wave_months"),
        wave_avg.alias("wave_monthly_avg"),
        other_avg.alias("other_monthly_avg"),
    )
    return stats.select(
        "crime_code_description", "wave_months", "wave_monthly_avg", "other_monthly_avg",
        F.try_divide(
            F.lit(100.0) * (F.col("wave_monthly_avg") - F.col("other_monthly_avg")),
            F.when(F.col("other_monthly_avg") > 0, F.col("other_monthly_avg")),
        ).alias("percent_change"),
    )


def premise_pre_post_covid_comparison(
    crime: DataFrame, split: dt.date = dt.date(2020, 3, 1), months: int = 24
) -> DataFrame:
    """Per area and premise class (residential or non-residential), average monthly
    crimes in the ``months`` before ``split`` against the ``months`` after.

    This asks whether crime moved indoors, toward homes, once people stayed home. NULL
    areas and premises are left out; classes with no crime in either period are absent.
    """
    rows = filter_date_range(
        crime, "date_", shift_months(split, -months), shift_months(split, months), end_exclusive=True
    ).filter(F.col("area_name").isNotNull() & F.col("premise_code_description").isNotNull())
    classed = rows.withColumn(
        "premise_class",
        F.when(flag_membership("premise_code_description", RESIDENTIAL_PREMISES), "residential").otherwise(
            "non_residential"
        ),
    )
    return before_after_averages(classed, ["area_name", "premise_class"], "date_", split, months)
