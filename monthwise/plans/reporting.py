"""How late crimes are reported, and what the newest months will show once all reports are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_start, percent_of
from monthwise.operators.filters import filter_date_range

DESCRIPTION = "crime_code_description"
FIRST_MONTH = dt.date(2010, 1, 1)


def with_report_day(crime: DataFrame, crime_report: DataFrame) -> DataFrame:
    """Dated crimes with ``day`` and ``reported``, the earliest report not before that day (NULL if none).

    The reports of an id are gathered first, each day once, so repeated rows on either side never multiply.
    """
    reports = crime_report.filter(F.col("date_reported").isNotNull()).groupBy(F.col("reported_crime").alias("crime_id")).agg(
        F.collect_set("date_reported").alias("_days")
    )
    dated = crime.filter(F.col("date_").isNotNull()).withColumn("day", F.col("date_").cast("date"))
    first = F.array_min(F.filter("_days", lambda d: d >= F.col("day")))
    return dated.join(reports, ["crime_id"], "left").withColumn("reported", first).drop("_days")


def reporting_delay_by_description(crime: DataFrame, crime_report: DataFrame) -> DataFrame:
    """Per description, how many days pass until a crime is reported, and the share reported in a later month.

    The quantiles are exact: delays are counted per description, and ranks are read off the counts.
    """
    delays = with_report_day(crime, crime_report).select(
        DESCRIPTION, F.datediff("reported", "day").alias("delay"), (month_start("reported") > month_start("day")).alias("late")
    ).groupBy(DESCRIPTION, "delay", "late").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    so_far = Window.partitionBy(DESCRIPTION).orderBy(F.asc_nulls_last("delay"))
    ranked = delays.withColumn("rank", F.sum(known).over(so_far)).withColumn("known", F.sum(known).over(Window.partitionBy(DESCRIPTION)))

    def at(percent: int) -> Column:
        rank = F.expr(f"(known * {percent} + 99) div 100")
        return F.min(F.when(F.col("delay").isNotNull() & (F.col("rank") >= rank), F.col("delay"))).cast("int")

    return ranked.groupBy(DESCRIPTION).agg(
        F.sum("n").alias("crimes"), F.sum(F.col("n") - known).alias("without_report"), at(50).alias("median_delay"), at(90).alias("p90_delay"),
        percent_of(F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)), F.sum(known)).alias("late_share"),
    )


def nowcast_recent_crimes(
    crime: DataFrame, crime_report: DataFrame, last_month: dt.date | None = None, first_month: dt.date = FIRST_MONTH
) -> DataFrame:
    """Per description and month, the crimes reported by the end of ``last_month`` and those to expect in the end.

    Reports that came ``d`` months after the crime's month raised the counts of earlier months by some factor.
    A month that is ``a`` months old has yet to grow by the factors of ``a + 1`` months and later. ``last_month``
    is by default the last complete one, the month before the latest report's.
    """
    if last_month is None:
        latest = crime_report.agg(F.max("date_reported")).scalar()
        last = F.add_months(F.trunc(latest, "MM"), -1)
    else:
        last = F.lit(last_month.replace(day=1))
    rows = with_report_day(filter_date_range(crime, "date_", first_month, None), crime_report).filter(F.col("reported") < F.add_months(last, 1))
    months = rows.groupBy(DESCRIPTION, month_start("day").alias("month"), month_start("reported").alias("reported_month")).agg(F.count(F.lit(1)).alias("n"))

    def apart(earlier: Column | str, later: Column | str) -> Column:
        return F.months_between(later, earlier).cast("int")

    # Each count enters at its delay, and its month stops being observed at its age.
    events = F.array(
        F.struct(apart("month", "reported_month").alias("d"), F.col("n").alias("reported"), F.lit(0).cast("long").alias("aged")),
        F.struct(apart("month", last).alias("d"), F.lit(0).cast("long").alias("reported"), F.col("n").alias("aged")),
    )
    by_delay = months.select(DESCRIPTION, F.explode(events).alias("e")).groupBy(DESCRIPTION, F.col("e.d").alias("d")).agg(
        F.sum("e.reported").alias("reported"), F.sum("e.aged").alias("aged")
    )
    ordered = Window.partitionBy(DESCRIPTION).orderBy("d")
    # Rows known after d - 1 months, of months that are at least d months old.
    known = F.sum(F.col("reported") - F.col("aged")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    growth = F.when(known > 0, F.log1p(F.col("reported") / known)).otherwise(0.0)
    to_come = F.coalesce(F.sum("growth").over(ordered.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    grown = by_delay.withColumn("growth", growth).withColumn("to_come", to_come)
    # All rows of a month have its age, so this is the month's count.
    return grown.filter(F.col("aged") > 0).select(
        DESCRIPTION, F.add_months(last, -F.col("d")).alias("month_start"), F.col("aged").alias("reported_crimes"),
        (F.col("aged") * F.exp("to_come")).alias("expected_crimes"),
    )
