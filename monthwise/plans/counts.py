"""Counts and calendar trends over whole tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions import contains_any, month_start, percent_of
from monthwise.operators.aggregates import count_by_month, count_rows
from monthwise.operators.calendar import fill_calendar, months_between_inclusive
from monthwise.operators.filters import filter_date_range
from monthwise.operators.windows import lag_delta, moving_average
from monthwise.plans.areas import year_over_year
from monthwise.sources.tables import SCHEMAS
from monthwise.vocabulary import AGE_GROUP_RANGE, TREND_KEYWORDS

DESCRIPTION = "crime_code_description"


def record_counts(crime: DataFrame, victim: DataFrame, patient: DataFrame, covid_19: DataFrame) -> DataFrame:
    """One row: the row count of each table and their total, from the same counts."""
    tables = {"crime": crime, "victim": victim, "patient": patient, "covid19": covid_19}
    tagged = [
        count_rows(df, "n").select(F.lit(name).alias("table_name"), "n") for name, df in tables.items()
    ]
    stacked = reduce(DataFrame.unionByName, tagged)
    per_table = [F.sum(F.when(F.col("table_name") == name, F.col("n"))).alias(name) for name in tables]
    counts = stacked.agg(*per_table)
    return counts.select(*tables, sum((F.col(name) for name in tables), F.lit(0).cast("long")).alias("total"))


def covid_monthly_cases_by_status(covid_19: DataFrame) -> DataFrame:
    """Disease cases per calendar month and status as stored."""
    dated = covid_19.filter(F.col("case_date").isNotNull())
    return count_by_month(dated, "case_date", ["current_status"], "num_cases").select(
        "month_start", "current_status", "num_cases"
    )


def crime_victim_counts_by_month(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """Per month: crime rows, victim pairs of those rows and victims per crime.

    Crimes are counted per (id, month) and victims per id, and the two are left-joined
    on the id, so one pass over each table gives both totals: a crime group with ``n``
    rows and ``v`` victim rows adds ``n`` crimes and ``n * v`` victims.
    """
    dated = crime.filter(F.col("date_").isNotNull())
    per_crime = dated.groupBy("crime_id", month_start("date_").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = victim.groupBy(F.col("victim_of").alias("crime_id")).agg(F.count(F.lit(1)).alias("v"))
    joined = per_crime.join(per_key, ["crime_id"], "left")
    monthly = joined.groupBy("month_start").agg(
        F.sum("n").alias("num_crimes"),
        F.sum(F.col("n") * F.coalesce(F.col("v"), F.lit(0))).alias("num_victims"),
    )
    return monthly.select(
        "month_start", "num_crimes", "num_victims",
        (F.col("num_victims") / F.col("num_crimes")).alias("victims_per_crime"),
    )


def victims_per_crime_distribution(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """How many distinct crimes have 0, 1, 2, ... victim rows."""
    ids = crime.select("crime_id").distinct()
    per_crime = victim.groupBy(F.col("victim_of").alias("crime_id")).agg(F.count(F.lit(1)).alias("victim_rows"))
    joined = ids.join(per_crime, ["crime_id"], "left").select(
        F.coalesce("victim_rows", F.lit(0).cast("long")).alias("victim_rows")
    )
    return joined.groupBy("victim_rows").agg(F.count(F.lit(1)).alias("num_crimes"))


def keyword_share_by_month(crime: DataFrame, keywords=TREND_KEYWORDS) -> DataFrame:
    """Per month, the percentage of all crimes mentioning each keyword."""
    dated = crime.filter(F.col("date_").isNotNull())
    n = F.count(F.lit(1))
    shares = [
        percent_of(F.count_if(F.coalesce(F.col(DESCRIPTION).contains(w), F.lit(False))), n).alias(
            f"{w.lower()}_share"
        )
        for w in keywords
    ]
    return dated.groupBy(month_start("date_").alias("month_start")).agg(n.alias("all_crimes"), *shares)


def monthly_crime_totals(
    crime: DataFrame, start: dt.date = AGE_GROUP_RANGE[0], end: dt.date = AGE_GROUP_RANGE[1]
) -> DataFrame:
    """All crimes per calendar month of the range, empty months as 0, with the change
    from the previous calendar month (NULL for the first month)."""
    rows = filter_date_range(crime, "date_", start, end)
    counts = count_by_month(rows, "date_")
    filled = fill_calendar(counts, [], start, end, "num_crimes")
    return lag_delta(filled, [], "month_start", "num_crimes", "monthly_change").select(
        "month_start", "num_crimes", "monthly_change"
    )


def rolling_three_month_crime_average(
    crime: DataFrame, start: dt.date = AGE_GROUP_RANGE[0], end: dt.date = AGE_GROUP_RANGE[1], months: int = 3
) -> DataFrame:
    """Per description, the moving average of monthly crimes over calendar months.

    Months before the range are not counted, so the first months average fewer.
    """
    rows = filter_date_range(crime, "date_", start, end)
    counts = count_by_month(rows, "date_", [DESCRIPTION])
    filled = fill_calendar(counts, [DESCRIPTION], start, end, "num_crimes")
    return moving_average(filled, [DESCRIPTION], "month_start", "num_crimes", "rolling_avg", months).select(
        DESCRIPTION, "month_start", "num_crimes", "rolling_avg"
    )


def seasonal_profile_by_description(
    crime: DataFrame, first_year: int = 2010, last_year: int = 2022
) -> DataFrame:
    """Per description, the mean number of crimes in each calendar month of the year,
    years without crimes counting as zero."""
    rows = filter_date_range(
        crime, "date_", dt.date(first_year, 1, 1), dt.date(last_year + 1, 1, 1), end_exclusive=True
    )
    counts = rows.groupBy(DESCRIPTION, F.month("date_").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # One map of month-of-year to count per description, exploded over all twelve months.
    per_key = counts.groupBy(DESCRIPTION).agg(
        F.map_from_entries(F.collect_list(F.struct("month_of_year", "n"))).alias("_counts")
    )
    grid = per_key.select(DESCRIPTION, "_counts", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    years = last_year - first_year + 1
    n = F.coalesce(F.element_at(F.col("_counts"), F.col("month_of_year")), F.lit(0))
    return grid.select(
        DESCRIPTION,
        F.col("month_of_year").cast("int").alias("month_of_year"),
        (n.cast("double") / F.lit(float(years))).alias("avg_crimes"),
    )


def shift_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    total = d.year * 12 + d.month - 1 + n
    return dt.date(total // 12, total % 12 + 1, 1)


def before_after_averages(
    rows: DataFrame, keys: list[str], date: str, split: dt.date, months: int, weight: str | None = None
) -> DataFrame:
    """Per ``keys``: rows (or summed ``weight``) per month in the ``months`` before
    ``split`` and in the ``months`` from it, and the percent change (NULL without rows
    before). ``rows`` must already be limited to the two periods."""
    split_bound = F.lit(split.isoformat()).cast(rows.schema[date].dataType)
    w = F.col(weight) if weight else F.lit(1)
    counts = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col(date) < split_bound, w).otherwise(0)).alias("before"),
        F.sum(F.when(F.col(date) >= split_bound, w).otherwise(0)).alias("after"),
    )
    before = F.col("before") / F.lit(float(months))
    after = F.col("after") / F.lit(float(months))
    return counts.select(
        *keys,
        before.alias("before_monthly_avg"),
        after.alias("after_monthly_avg"),
        F.try_divide(F.lit(100.0) * (after - before), F.when(F.col("before") > 0, before)).alias("percent_change"),
    )


def pre_post_covid_comparison(
    crime: DataFrame, split: dt.date = dt.date(2020, 3, 1), months: int = 24
) -> DataFrame:
    """Per description, average monthly crimes in the ``months`` before ``split``
    against the ``months`` after, and the percent change."""
    rows = filter_date_range(
        crime, "date_", shift_months(split, -months), shift_months(split, months), end_exclusive=True
    )
    return before_after_averages(rows, [DESCRIPTION], "date_", split, months)


def crime_trend_slope(
    crime: DataFrame, first_month: dt.date = dt.date(2010, 1, 1), last_month: dt.date = dt.date(2023, 1, 1)
) -> DataFrame:
    """Per description, the least-squares line through monthly crimes y_t, t = 0 for the
    first month, empty months counting as 0.

    With t fixed on a complete calendar, the slope is ``sum((t - mean_t) * y_t) / Stt``,
    and empty months add nothing to that sum, so the fit is one aggregate over the
    observed months; no calendar grid is needed.
    """
    n = months_between_inclusive(first_month, last_month)
    end_exclusive = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    rows = filter_date_range(crime, "date_", first_month, end_exclusive, end_exclusive=True)
    counts = count_by_month(rows, "date_", [DESCRIPTION])
    t = (F.year("month_start") - first_month.year) * 12 + F.month("month_start") - first_month.month
    mean_t = (n - 1) / 2.0
    stt = n * (n * n - 1) / 12.0
    fit = counts.groupBy(DESCRIPTION).agg(
        F.sum((t.cast("double") - F.lit(mean_t)) * F.col("num_crimes")).alias("sty"),
        F.sum("num_crimes").alias("total"),
    )
    slope = F.col("sty") / F.lit(stt)
    return fit.select(
        DESCRIPTION,
        slope.alias("slope"),
        (F.col("total") / F.lit(float(n)) - slope * F.lit(mean_t)).alias("intercept"),
        F.col("total").cast("long").alias("total"),
    )


def description_year_over_year_change(crime: DataFrame) -> DataFrame:
    """Per description and month, crimes against the same calendar month a year earlier."""
    counts = count_by_month(crime.filter(F.col("date_").isNotNull()), "date_", [DESCRIPTION])
    return year_over_year(counts, [DESCRIPTION])


def keyword_rows(crime: DataFrame, keywords=TREND_KEYWORDS) -> DataFrame:
    """Rows whose description mentions any keyword."""
    return crime.filter(contains_any(DESCRIPTION, keywords))


def loaded_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its rows, distinct ids (first column) and the first and last day it has a record of."""
    parts = []
    for name, table in tables.items():
        key = SCHEMAS[name].fieldNames()[0]
        dates = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, (T.DateType, T.TimestampNTZType))]
        day = F.col(dates[0]).cast("date") if dates else F.lit(None).cast("date")
        parts.append(table.agg(
            F.count(F.lit(1)).alias("num_rows"), F.count_distinct(key).alias("distinct_ids"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
