"""Did the pandemic change crime? Regressions of monthly crimes, with season and trend set aside."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import month_start
from monthwise.operators.aggregates import count_by_month
from monthwise.operators.calendar import fill_calendar, month_sequence, months_between_inclusive
from monthwise.operators.filters import filter_date_range
from monthwise.operators.joins import count_pairs
from monthwise.operators.regression import effect_beside_season, month_number, seasonal_outlook
from monthwise.plans.counts import shift_months
from monthwise.vocabulary import EFFECT_CATEGORIES, EFFECT_RANGE, HOSPITALIZED, PANDEMIC_START

DESCRIPTION = "crime_code_description"
# A quotient of effect and standard error beyond this is taken as more than chance.
SIGNIFICANT = 1.96


def monthly_hospitalizations(covid_19: DataFrame, case_outcome: DataFrame) -> DataFrame:
    """Pairs of a case and an outcome that says hospitalised, per month of the case."""
    outcomes = case_outcome.filter(F.col("hospitalized") == HOSPITALIZED)
    pairs = count_pairs(covid_19, outcomes, "case_id", "outcome_of", [month_start("case_date").alias("month_start")], [])
    return pairs.groupBy("month_start").agg(F.sum("pairs").alias("hospitalizations"))


def crimes_beside_hospitalizations(
    crime: DataFrame, covid_19: DataFrame, case_outcome: DataFrame,
    first: dt.date = EFFECT_RANGE[0], last: dt.date = EFFECT_RANGE[1],
) -> DataFrame:
    """Every month of the range and offence group: its crimes and all hospitalisations, 0 where none.

    A crime counts for every group whose word its description contains; ``ALL`` takes every crime.
    """
    end = shift_months(last, 1)
    crimes = count_by_month(filter_date_range(crime, "date_", first, end, end_exclusive=True), "date_", [DESCRIPTION])
    groups = F.array_compact(F.array(*[
        F.lit(c) if c == "ALL" else F.when(F.col(DESCRIPTION).contains(c), F.lit(c)) for c in EFFECT_CATEGORIES
    ]))
    counted = crimes.select("month_start", "num_crimes", F.explode(groups).alias("category")).groupBy("category", "month_start").agg(
        F.sum("num_crimes").alias("n")
    )
    # One row even without any crime; it holds at most one entry per group and month.
    entry = F.struct(F.struct("category", "month_start"), "n")
    known = counted.agg(F.map_from_entries(F.collect_list(entry)).alias("known"))
    months = known.select("known", F.explode(F.array(*map(F.lit, EFFECT_CATEGORIES))).alias("category")).select(
        "known", "category", F.explode(month_sequence(first, last)).alias("month_start")
    )
    found = F.coalesce(F.try_element_at("known", F.struct("category", "month_start")), F.lit(0).cast("long"))
    series = months.select("category", "month_start", found.alias("crimes"))
    cases = filter_date_range(covid_19, "case_date", first, end, end_exclusive=True)
    joined = series.join(monthly_hospitalizations(cases, case_outcome), ["month_start"], "left")
    return joined.select("category", "month_start", "crimes", F.coalesce("hospitalizations", F.lit(0).cast("long")).alias("hospitalizations"))


def hospitalization_effect_on_crime(series: DataFrame, first: dt.date = EFFECT_RANGE[0]) -> DataFrame:
    """Per offence group, crimes more or fewer in a month for each hospitalisation in it.

    ``series`` comes from :func:`crimes_beside_hospitalizations`. The effect is estimated beside a level for each
    month of the year and a straight trend. ``conclusion`` is ``fall`` or ``rise`` if the effect is more than
    chance, else ``none``; all three are NULL where season and trend alone describe the hospitalisations.
    """
    timed = series.withColumn("t", month_number("month_start", first))
    fit = effect_beside_season(timed, ["category"], "crimes", "hospitalizations")
    totals = series.groupBy("category").agg(F.sum("crimes").alias("crimes"), F.sum("hospitalizations").alias("hospitalizations"))
    bound = SIGNIFICANT * F.col("std_error")
    conclusion = F.when(F.col("effect") < -bound, "fall").when(F.col("effect") > bound, "rise").when(F.col("effect").isNotNull(), "none")
    return totals.join(fit, ["category"]).select("category", "crimes", "hospitalizations", "effect", "std_error", conclusion.alias("conclusion"))


def excess_crimes_since_covid(
    crime: DataFrame, first: dt.date = EFFECT_RANGE[0], last: dt.date = EFFECT_RANGE[1], split: dt.date = PANDEMIC_START
) -> DataFrame:
    """Per description and month from ``split``, crimes against what season and trend before it suggest.

    ``unusual`` marks months outside the range in which one new month falls 19 times out of 20.
    """
    rows = filter_date_range(crime, "date_", first, shift_months(last, 1), end_exclusive=True)
    months = fill_calendar(count_by_month(rows, "date_", [DESCRIPTION], "crimes"), [DESCRIPTION], first, last, "crimes")
    outlook = seasonal_outlook(
        months.withColumn("t", month_number("month_start", first)), [DESCRIPTION], "crimes", months_between_inclusive(first, split) - 1
    )
    excess = F.col("crimes") - F.col("expected")
    return outlook.filter(F.col("month_start") >= F.lit(split)).select(
        DESCRIPTION, "month_start", "crimes", "expected", excess.alias("excess"), "std_error",
        (F.abs(excess) > SIGNIFICANT * F.col("std_error")).alias("unusual"),
    )


# Shortest stretch with a trend of its own, in months, and the price of a cut in units of ln(months) * noise.
SHORTEST_SEGMENT, CUT_PRICE = 3, 4.0


def crime_trend_breaks(crime: DataFrame, first: dt.date = EFFECT_RANGE[0], last: dt.date = EFFECT_RANGE[1]) -> DataFrame:
    """Per description, the stretches of months between breaks of its trend, wherever these fall.

    The season is taken out first. Then straight lines are laid through stretches of months so that all squared
    deviations plus a price for each cut are least; the price follows the noise from month to month.
    ``start_level`` and ``end_level`` are the line's values in the first and last month of a stretch.
    """
    rows = filter_date_range(crime, "date_", first, shift_months(last, 1), end_exclusive=True)
    months = fill_calendar(count_by_month(rows, "date_", [DESCRIPTION], "crimes"), [DESCRIPTION], first, last, "crimes")
    # One row per description, with one number for each month of the range.
    series = months.groupBy(DESCRIPTION).agg(F.transform(F.array_sort(F.collect_list(F.struct("month_start", "crimes"))), lambda m: m["crimes"]).alias("crimes"))
    start = first.month - 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (name, a, b, int(sum(counts[a : b + 1])), low, high)
                for name, counts in zip(batch[DESCRIPTION], batch["crimes"])
                for a, b, low, high in trend_segments(np.asarray(counts, float), start)
            ]
            yield pd.DataFrame(found, columns=[DESCRIPTION, "a", "b", "crimes", "start_level", "end_level"])

    segments = series.mapInPandas(cut, f"{DESCRIPTION} string, a int, b int, crimes long, start_level double, end_level double")
    month = [F.add_months(F.lit(first), F.col(c)).alias(name) for c, name in (("a", "first_month"), ("b", "last_month"))]
    return segments.select(DESCRIPTION, *month, "crimes", "start_level", "end_level")


def trend_segments(counts: np.ndarray, first_month: int = 0) -> list[tuple[int, int, float, float]]:
    """First and last month of each stretch of one series, with its line's values there.

    ``first_month`` is the month of the year (from 0) that the series starts in.
    """
    n = len(counts)
    t, season = np.arange(n, dtype=float), (np.arange(n) + first_month) % 12
    terms = np.column_stack([season == m for m in range(12)] + [t]).astype(float)
    levels = np.linalg.lstsq(terms, counts, rcond=None)[0][:12]
    z = counts - levels[season] + levels.mean()
    price = CUT_PRICE * np.log(n) * max(np.mean(np.diff(z) ** 2) / 2, 1.0)
    sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (t, z, t * t, t * z, z * z)]

    def line(a: int, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slope, level at ``a`` and squared deviations of the lines through months ``a`` to ``b - 1``."""
        size = b - a
        st, sz, tt, tz, zz = (s[b] - s[a] for s in sums)
        tt, tz, zz = tt - st * st / size, tz - st * sz / size, zz - sz * sz / size
        slope = tz / tt
        return slope, sz / size + slope * (a - st / size), np.maximum(zz - slope * tz, 0.0)

    # Least cost of all months from each one on, with the number of cuts and the end of the first stretch.
    cost, cuts, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n], cuts[n] = -price, -1
    for a in range(n - SHORTEST_SEGMENT, -1, -1):
        b = np.arange(a + SHORTEST_SEGMENT, n + 1)
        total = line(a, b)[2] + price + cost[b]
        alike = np.flatnonzero(total <= total.min() + 5e-10 * abs(total.min()))
        best = alike[np.argmin(cuts[b[alike]])]  # of equal sums fewer cuts, then the earlier one
        cost[a], cuts[a], end[a] = total[best], cuts[b[best]] + 1, b[best]
    found, a = [], 0
    while a < n:
        slope, level, _ = line(a, end[a])
        found.append((a, int(end[a]) - 1, float(level), float(level + slope * (end[a] - 1 - a))))
        a = int(end[a])
    return found
