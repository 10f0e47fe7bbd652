"""Victim demographics: descent shares per description, month, area and year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions import bucket_by_ranges, month_label, month_start, percent_of
from monthwise.operators.aggregates import distinct_first_seen, weighted_category_share
from monthwise.operators.filters import filter_date_range
from monthwise.operators.joins import count_pairs
from monthwise.plans.counts import shift_months
from monthwise.session import materialize
from monthwise.sources.export import collect_series
from monthwise.vocabulary import (
    DESCENT_GROUPS, DESCENT_RANGE, DESCENT_SERIES_NAMES, ETHNICITIES, HOSPITALIZED, VICTIM_AGE_BANDS,
)

DESCRIPTION = "crime_code_description"
SHARE_COLUMNS: tuple[str, ...] = tuple(name for _, name in DESCENT_GROUPS)


def _descent_shares_with_first_date(crime: DataFrame, victim: DataFrame, start, end) -> DataFrame:
    """Descent shares per (description, month), plus ``first_seen``: the earliest
    ``date_`` among the group's victim pairs."""
    crimes = filter_date_range(crime, "date_", start, end)
    pairs = count_pairs(
        crimes, victim, "crime_id", "victim_of",
        [F.col(DESCRIPTION), month_start("date_").alias("month_start")], [F.col("descent")],
        left_aggregates=[F.min("date_").alias("first_date")],
    )
    n = F.sum("pairs")
    shares = [
        percent_of(F.sum(F.when(F.col("descent") == code, F.col("pairs")).otherwise(0)), n).alias(name)
        for code, name in DESCENT_GROUPS
    ]
    return pairs.groupBy(DESCRIPTION, "month_start").agg(*shares, F.min("first_date").alias("first_seen"))


def _share_columns(shares: DataFrame) -> DataFrame:
    return shares.select(
        month_label("month_start").alias("month_label"), "month_start", DESCRIPTION, *SHARE_COLUMNS
    )


def victim_descent_share(
    crime: DataFrame, victim: DataFrame, start: dt.date = DESCENT_RANGE[0], end: dt.date = DESCENT_RANGE[1]
) -> DataFrame:
    """Per description and month, each descent group's percentage of all victims.

    The denominator counts every victim pair, NULL and unlisted descents included.
    """
    return _share_columns(_descent_shares_with_first_date(crime, victim, start, end))


def crime_description_options(
    crime: DataFrame, victim: DataFrame, start: dt.date = DESCENT_RANGE[0], end: dt.date = DESCENT_RANGE[1]
) -> DataFrame:
    """Descriptions with victims in range, in order of first appearance.

    ``first_seen`` is the earliest date among a description's victim pairs; ``position``
    ranks by it, ties to the smaller description, NULL last. Crimes are reduced to one
    row per (id, description) and victims to their distinct ids before the semi-join.
    """
    crimes = filter_date_range(crime, "date_", start, end)
    per_id = crimes.groupBy("crime_id", DESCRIPTION).agg(F.min("date_").alias("date_"))
    with_victims = per_id.join(
        victim.select(F.col("victim_of").alias("crime_id")).distinct(), ["crime_id"], "left_semi"
    )
    ranked = distinct_first_seen(with_victims, DESCRIPTION, "date_")
    return ranked.select(DESCRIPTION, "first_seen", F.col("position").cast("int").alias("position"))


def _options_from_groups(groups: DataFrame) -> DataFrame:
    """:func:`crime_description_options` read off the share groups: a description's first
    pair date is the earliest over its (description, month) groups."""
    firsts = groups.groupBy(DESCRIPTION).agg(F.min("first_seen").alias("first_seen"))
    w = Window.orderBy(F.asc_nulls_last("first_seen"), F.asc_nulls_last(DESCRIPTION))
    return firsts.select(DESCRIPTION, "first_seen", F.row_number().over(w).cast("int").alias("position"))


def share_groups(crime: DataFrame, victim: DataFrame, start: dt.date = DESCENT_RANGE[0], end: dt.date = DESCENT_RANGE[1]) -> DataFrame:
    """Descent shares per description and month, written once for the results that build on them."""
    return materialize(_descent_shares_with_first_date(crime, victim, start, end))


def description_choices(groups: DataFrame) -> DataFrame:
    """:func:`crime_description_options`, read off :func:`share_groups`."""
    return _options_from_groups(groups)


def share_series(groups: DataFrame) -> DataFrame:
    """Ten series of (month_start, share) for every description in :func:`share_groups`."""
    named = [F.struct(F.lit(name).alias("series"), F.col(column).alias("share")) for name, column in zip(DESCENT_SERIES_NAMES, SHARE_COLUMNS)]
    long = groups.filter(F.col(DESCRIPTION).isNotNull()).select(DESCRIPTION, "month_start", F.explode(F.array(*named)).alias("_p"))
    return collect_series(long.select(DESCRIPTION, "month_start", "_p.*"), [DESCRIPTION, "series"], "month_start", "share")


def _chosen_rows(groups: DataFrame, description: str | None) -> DataFrame:
    if description is not None:
        return _share_columns(groups.filter(F.col(DESCRIPTION) == F.lit(description)))
    order = F.struct(F.col("first_seen"), F.col(DESCRIPTION).isNull(), F.col(DESCRIPTION))
    chosen = groups.agg(F.min_by(DESCRIPTION, order).alias(DESCRIPTION))
    # One row by construction (an ungrouped aggregate), so broadcasting it is safe.
    return _share_columns(groups.join(F.broadcast(chosen), [DESCRIPTION], "left_semi"))


def victim_descent_share_for_crime(
    crime: DataFrame,
    victim: DataFrame,
    description: str | None = None,
    start: dt.date = DESCENT_RANGE[0],
    end: dt.date = DESCENT_RANGE[1],
) -> DataFrame:
    """The rows of :func:`victim_descent_share` for one description; by default the
    first of :func:`crime_description_options`.

    The default is read off the share groups themselves (each carries its earliest pair
    date) as the minimum of (first date, description). The groups, one row per
    description and month, are written once so the tables are scanned once.
    """
    groups = _descent_shares_with_first_date(crime, victim, start, end)
    if description is None:
        groups = materialize(groups)
    return _chosen_rows(groups, description)


def descent_share_report(
    crime: DataFrame,
    victim: DataFrame,
    description: str | None = None,
    start: dt.date = DESCENT_RANGE[0],
    end: dt.date = DESCENT_RANGE[1],
) -> tuple[DataFrame, DataFrame]:
    """The demographics page: the ordered description choices, and ten descent series
    of (month_label, share) for the chosen description.

    The ten series rows are present whenever there is at least one choice, with empty
    points for an unknown description. Choices, default and shares all come from the
    same share groups, written once.
    """
    groups = materialize(_descent_shares_with_first_date(crime, victim, start, end))
    options = _options_from_groups(groups)
    rows = _chosen_rows(groups, description)
    long = rows.select(
        "month_start", "month_label",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("series"), F.col(column).alias("share"))
            for name, column in zip(DESCENT_SERIES_NAMES, SHARE_COLUMNS)
        ])).alias("_p"),
    ).select("month_start", "month_label", "_p.series", "_p.share")
    points = collect_series(long, ["series"], "month_label", "share", order="month_start")
    names = crime.sparkSession.createDataFrame(
        list(enumerate(DESCENT_SERIES_NAMES)),
        T.StructType([T.StructField("_pos", T.IntegerType()), T.StructField("series", T.StringType())]),
    )
    has_choices = groups.agg(F.count(F.lit(1)) > 0).scalar()
    joined = names.filter(has_choices).join(points, ["series"], "left")
    element = points.schema["points"].dataType
    series = joined.select(
        "_pos", "series", F.coalesce("points", F.array().cast(element)).alias("points")
    ).orderBy("_pos").drop("_pos")
    return options.orderBy("position"), series


def descent_share_by_year(
    crime: DataFrame, victim: DataFrame, start: dt.date = DESCENT_RANGE[0], end: dt.date = DESCENT_RANGE[1]
) -> DataFrame:
    """Per description and calendar year, each descent group's share of victims."""
    crimes = filter_date_range(crime, "date_", start, end)
    pairs = count_pairs(
        crimes, victim, "crime_id", "victim_of",
        [F.col(DESCRIPTION), F.year("date_").alias("year")], [F.col("descent")],
    )
    return weighted_category_share(pairs, [DESCRIPTION, "year"], "descent", DESCENT_GROUPS, "pairs", "victims")


def victim_descent_monthly_counts(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """Victim pairs per calendar month and descent code as stored."""
    crimes = crime.filter(F.col("date_").isNotNull())
    pairs = count_pairs(
        crimes, victim, "crime_id", "victim_of",
        [month_start("date_").alias("month_start")], [F.col("descent")],
    )
    return pairs.groupBy("month_start", "descent").agg(F.sum("pairs").alias("victims"))


def approx_victim_age_quantiles(
    crime: DataFrame, victim: DataFrame, quantiles: tuple[float, float] = (0.5, 0.9)
) -> DataFrame:
    """Median and 90th-percentile victim age per description.

    Ages take few distinct values, so an exact weighted histogram per description is
    cheaper than a sketch: pairs are counted per (description, age), and a running sum
    over each description's histogram finds the age at rank ``ceil(q * victims)``. The
    window holds one row per distinct age, never raw victims.
    """
    crimes = crime.filter(F.col(DESCRIPTION).isNotNull())
    victims = victim.filter(F.col("age").isNotNull() & (F.col("age") >= 0))
    pairs = count_pairs(crimes, victims, "crime_id", "victim_of", [F.col(DESCRIPTION)], [F.col("age")])
    histogram = pairs.groupBy(DESCRIPTION, "age").agg(F.sum("pairs").alias("n"))
    w = Window.partitionBy(DESCRIPTION).orderBy("age")
    ranked = histogram.select(
        DESCRIPTION, "age",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy(DESCRIPTION)).alias("victims"),
    )
    names = ("median_age", "p90_age")
    aggs = [
        F.min(F.when(F.col("cum") >= _exact_rank(q), F.col("age"))).cast("int").alias(name)
        for q, name in zip(quantiles, names)
    ]
    return ranked.groupBy(DESCRIPTION).agg(F.max("victims").alias("victims"), *aggs)


def _exact_rank(q: float) -> F.Column:
    """``ceil(q * victims)`` in decimal arithmetic, free of binary rounding."""
    return F.ceil(F.col("victims").cast("decimal(38,0)") * F.lit(str(q)).cast("decimal(12,6)"))


def victim_descent_share_pre_post_covid(
    crime: DataFrame, victim: DataFrame, split: dt.date = dt.date(2020, 3, 1), months: int = 24
) -> DataFrame:
    """Per description and period (``before`` the ``months`` before ``split``, ``after``
    the ``months`` from it), the number of victims and each descent group's percentage,
    so a shift in who is harmed can be read beside the change in counts."""
    crimes = filter_date_range(
        crime, "date_", shift_months(split, -months), shift_months(split, months), end_exclusive=True
    )
    split_bound = F.lit(split.isoformat()).cast(crimes.schema["date_"].dataType)
    period = F.when(F.col("date_") < split_bound, "before").otherwise("after")
    pairs = count_pairs(
        crimes, victim, "crime_id", "victim_of",
        [F.col(DESCRIPTION), period.alias("period")], [F.col("descent")],
    )
    return weighted_category_share(pairs, [DESCRIPTION, "period"], "descent", DESCENT_GROUPS, "pairs", "victims")


def victim_descent_share_by_age_band(
    crime: DataFrame, victim: DataFrame, start: dt.date = DESCENT_RANGE[0], end: dt.date = DESCENT_RANGE[1]
) -> DataFrame:
    """Per description, month and victim age band, each descent group's percentage of the band's victims.

    Victims without a valid age are left out; NULL and unlisted descents count in the denominator.
    """
    victims = victim.filter(F.col("age") >= 0)
    pairs = count_pairs(
        filter_date_range(crime, "date_", start, end), victims, "crime_id", "victim_of",
        [F.col(DESCRIPTION), month_start("date_").alias("month_start")],
        [bucket_by_ranges("age", VICTIM_AGE_BANDS).alias("age_band"), F.col("descent")],
    )
    return weighted_category_share(pairs, [DESCRIPTION, "month_start", "age_band"], "descent", DESCENT_GROUPS, "pairs", total="victims")


def hispanic_ratio_victims_vs_hospitalized(
    crime: DataFrame, victim: DataFrame, covid_19: DataFrame, case_outcome: DataFrame,
    description: str | None = None, start: dt.date = dt.date(2020, 1, 1),
) -> DataFrame:
    """Per description and month, Hispanic victims for each non-Hispanic one, beside the same ratio among the
    month's hospitalised patients.

    Victims whose descent is unknown or not a plain code count on neither side, nor do patients of unknown
    ethnicity. ``description`` limits the result to one offence.
    """
    crimes = filter_date_range(crime, "date_", start, None)
    if description is not None:
        crimes = crimes.filter(F.col(DESCRIPTION) == F.lit(description))
    victims = victim.filter(F.col("descent").rlike("^[A-WYZ]$") & (F.length("descent") == 1))
    hurt = count_pairs(
        crimes, victims, "crime_id", "victim_of",
        [F.col(DESCRIPTION), month_start("date_").alias("month_start")], [(F.col("descent") == "H").alias("hispanic")],
    )
    patients = case_outcome.filter((F.col("hospitalized") == HOSPITALIZED) & F.col("ethnicity").isin(*ETHNICITIES))
    ill = count_pairs(
        filter_date_range(covid_19, "case_date", start, None), patients, "case_id", "outcome_of",
        [month_start("case_date").alias("month_start")], [(F.col("ethnicity") == ETHNICITIES[0]).alias("hispanic")],
    )

    def sides(pairs: DataFrame, keys: list[str], name: str) -> DataFrame:
        count = [F.sum(F.when(side, F.col("pairs")).otherwise(0)) for side in (F.col("hispanic"), ~F.col("hispanic"))]
        return pairs.groupBy(*keys).agg(count[0].alias(f"hispanic_{name}"), count[1].alias(f"non_hispanic_{name}"))

    monthly = sides(ill, ["month_start"], "hospitalized")
    joined = sides(hurt, [DESCRIPTION, "month_start"], "victims").join(monthly, ["month_start"], "left").fillna(
        0, ["hispanic_hospitalized", "non_hispanic_hospitalized"]
    )
    return joined.select(
        DESCRIPTION, "month_start", "hispanic_victims", "non_hispanic_victims",
        F.try_divide("hispanic_victims", "non_hispanic_victims").alias("victim_ratio"),
        "hispanic_hospitalized", "non_hispanic_hospitalized",
        F.try_divide("hispanic_hospitalized", "non_hispanic_hospitalized").alias("hospitalized_ratio"),
    )
