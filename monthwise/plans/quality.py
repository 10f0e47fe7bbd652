"""Data quality: checks, duplicates, orphans, quarantine and current-state upserts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions import date_bound
from monthwise.functions.text import tidy_whitespace_upper
from monthwise.operators.dedupe import copies_and_versions, distinct_rows
from monthwise.sources.current_state import apply_corrections, latest_rows, read_state
from monthwise.sources.tables import CASE_SCHEMA, CRIME_SCHEMA
from monthwise.vocabulary import CONFIRMED_STATUS, PROBABLE_STATUS


def _check_rows(table: str, df: DataFrame, checks: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """One aggregate pass over ``df``; one (table, check, bad_rows, total_rows) row per
    check. With ``weight``, each row of ``df`` stands for that many table rows."""
    w = weight if weight is not None else F.lit(1)
    agg = df.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_rows"),
        *[
            F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), w).otherwise(0)), F.lit(0)).cast("long").alias(name)
            for name, cond in checks.items()
        ],
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(name).alias("bad_rows")) for name in checks
        ])).alias("_c"),
        "total_rows",
    ).select("table_name", "_c.check_name", "_c.bad_rows", "total_rows")


def _with_parent_flag(rows: DataFrame, key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """``rows`` plus ``_has_parent``: NULL when no parent row has the key."""
    parent_ids = parents.select(F.col(parent_key).alias("_parent_id")).distinct().withColumn(
        "_has_parent", F.lit(True)
    )
    return rows.join(parent_ids, rows[key] == parent_ids["_parent_id"], "left")


def data_quality_report(
    crime: DataFrame,
    victim: DataFrame,
    covid_19: DataFrame,
    patient: DataFrame,
    valid_from: dt.date = dt.date(2010, 1, 1),
    valid_until: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """Twelve checks the trend analyses rely on, with failing and total row counts."""
    date_type = crime.schema["date_"].dataType
    description = F.col("crime_code_description")
    # Crime rows are grouped once by all columns: the group sizes give the repeated rows,
    # and every other crime check is weighted by them, so the table is read once.
    per_row = crime.groupBy(*crime.columns).agg(F.count(F.lit(1)).alias("_copies"))
    crime_checks = _check_rows("crime", per_row, {
        "null_date": F.col("date_").isNull(),
        "date_out_of_range": (F.col("date_") < date_bound(valid_from, date_type))
        | (F.col("date_") >= date_bound(valid_until, date_type)),
        "null_description": description.isNull(),
        "untidy_description": description.isNotNull() & (description != tidy_whitespace_upper(description)),
        "null_area": F.col("area_name").isNull(),
        "null_premise": F.col("premise_code_description").isNull(),
    }, weight=F.col("_copies"))
    repeated = per_row.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("bad_rows"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
    ).select(F.lit("crime").alias("table_name"), F.lit("repeated_row").alias("check_name"), "bad_rows", "total_rows")
    victims = _with_parent_flag(victim, "victim_of", per_row, "crime_id")
    victim_checks = _check_rows("victim", victims, {
        "invalid_age": F.col("age").isNull() | (F.col("age") < 0),
        "unknown_descent": F.col("descent").isNull() | ~F.col("descent").rlike(r"\A[A-Z]\z"),
        "orphan": F.col("_has_parent").isNull(),
    })
    case_checks = _check_rows("covid_19", covid_19, {
        "unknown_status": F.col("current_status").isNull()
        | ~F.col("current_status").isin(CONFIRMED_STATUS, PROBABLE_STATUS),
    })
    patients = _with_parent_flag(patient, "infected_case", covid_19, "case_id")
    patient_checks = _check_rows("patient", patients, {"orphan": F.col("_has_parent").isNull()})
    parts = [crime_checks, repeated, victim_checks, case_checks, patient_checks]
    return reduce(DataFrame.unionByName, parts)


def duplicate_crime_records(crime: DataFrame) -> DataFrame:
    """Crime ids listed more than once: ``copies`` rows in ``versions`` distinct forms."""
    return copies_and_versions(crime, "crime_id").filter(F.col("copies") > 1)


def dedupe_crime_table(crime: DataFrame) -> DataFrame:
    """Each distinct crime row once; rows differing in any column all stay."""
    return distinct_rows(crime.select(CRIME_SCHEMA.fieldNames()))


def dedupe_case_table(covid_19: DataFrame) -> DataFrame:
    """Each distinct case row once."""
    return distinct_rows(covid_19.select(CASE_SCHEMA.fieldNames()))


def orphan_victims(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """Victim rows whose crime is absent, repeats kept.

    The crime side is reduced to distinct ids before the anti-join; adaptive execution
    splits a skewed victim partition of this join if one key is hot.
    """
    ids = crime.select(F.col("crime_id").alias("victim_of")).distinct()
    return victim.join(ids, ["victim_of"], "left_anti")


def cases_without_patient(covid_19: DataFrame, patient: DataFrame) -> DataFrame:
    """Distinct case ids without any patient row, with their number of case rows."""
    per_case = covid_19.groupBy("case_id").agg(F.count(F.lit(1)).alias("case_rows"))
    patients = patient.select(F.col("infected_case").alias("case_id")).distinct()
    return per_case.join(patients, ["case_id"], "left_anti")


def conflicting_case_statuses(covid_19: DataFrame) -> DataFrame:
    """Case ids with two or more distinct non-NULL statuses, listed in binary order.

    Statuses are first reduced to distinct (id, status) pairs, so a list holds at most
    the handful of distinct statuses of one case.
    """
    pairs = covid_19.filter(F.col("current_status").isNotNull()).select("case_id", "current_status").distinct()
    grouped = pairs.groupBy("case_id").agg(F.sort_array(F.collect_list("current_status")).alias("statuses"))
    return grouped.filter(F.size("statuses") >= 2)


QUARANTINE_REASONS = ("orphan", "missing_age", "negative_age")


def classify_victims(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """Every victim row with ``reason``: the first failed check, NULL when usable."""
    flagged = _with_parent_flag(victim, "victim_of", crime, "crime_id")
    reason = (
        F.when(F.col("_has_parent").isNull(), F.lit("orphan"))
        .when(F.col("age").isNull(), F.lit("missing_age"))
        .when(F.col("age") < 0, F.lit("negative_age"))
    )
    return flagged.select("victim_of", "age", "descent", reason.alias("reason"))


def quarantine_invalid_victims(crime: DataFrame, victim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split victims into (clean rows, quarantined rows with their reason)."""
    classified = classify_victims(crime, victim)
    clean = classified.filter(F.col("reason").isNull()).drop("reason")
    quarantined = classified.filter(F.col("reason").isNotNull())
    return clean, quarantined


def upsert_crime_corrections(current: DataFrame | None, updates: DataFrame, order: list[str]) -> DataFrame:
    """The current crime table after applying ``updates``: a later record replaces the
    one with the same ``crime_id``.

    ``updates`` carries ``order`` columns giving arrival order (for example the source
    file and row position); rows of ``current`` rank before every update.
    """
    if current is not None:
        base = current.select(*current.columns, *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order])
        stacked = base.unionByName(updates.select(*current.columns, *order))
    else:
        stacked = updates
    return latest_rows(stacked, "crime_id", order)


def apply_crime_corrections(
    spark, state_root: str, updates: DataFrame, order: list[str], batch: int | None = None
) -> tuple[int, DataFrame]:
    """Apply a batch of crime records to the current-state table under ``state_root``.

    Each ``crime_id`` keeps its last version in ``order`` (updates after the current state); only the buckets
    of the touched ids are rewritten (``monthwise.sources.current_state``). Returns the new version and its table.
    """
    apply_corrections(spark, state_root, updates, "crime_id", order, batch)
    return read_state(spark, state_root)
