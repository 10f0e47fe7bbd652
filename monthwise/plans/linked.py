"""One checked row per disease case, from everything its case, patient and outcome records say."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_start, percent_of, tidy_description
from monthwise.operators.parts import group_in_parts
from monthwise.vocabulary import CONFIRMED_STATUS, ETHNICITIES, PATIENT_AGE_GROUPS, PROBABLE_STATUS

PLACEHOLDER_DATE = dt.date(1900, 1, 1)
# Values that say something, by their text in upper case without white space; any other says nothing.
STATUSES = {"LABORATORY-CONFIRMEDCASE": CONFIRMED_STATUS, "PROBABLECASE": PROBABLE_STATUS}
AGE_GROUPS = dict(zip(("0-17", "18-49", "50-64", "65+"), PATIENT_AGE_GROUPS))
YES_OR_NO = {"YES": "Yes", "Y": "Yes", "NO": "No", "N": "No"}
ETHNIC_GROUPS = {name.upper(): name for name in ETHNICITIES}
LINKED = ("case_date", "current_status", "age_group", "hospitalized", "ethnicity")


def _bits(meanings: Mapping[str, Mapping[str, str]]) -> dict[str, dict[str, int]]:
    bits = count(1)
    return {column: {value: 1 << next(bits) for value in dict.fromkeys(meaning.values())} for column, meaning in meanings.items()}


# What records say of a case is one number: a bit for each value of each column, and one for having a case record.
IS_CASE = 1
MARKS = _bits({"current_status": STATUSES, "age_group": AGE_GROUPS, "hospitalized": YES_OR_NO, "ethnicity": ETHNIC_GROUPS})


def linked_case_records(covid_19: DataFrame, patient: DataFrame, case_outcome: DataFrame) -> DataFrame:
    """One row per case with the only value that its records give for each column.

    A column is NULL if no record says anything or if records contradict each other; ``conflicts`` names the
    latter. Spelling, repeats and the order of rows change nothing. Records without a case are left out.
    """
    date = F.when(F.col("case_date") != F.lit(PLACEHOLDER_DATE), F.col("case_date").cast("date"))
    ages = F.regexp_replace(F.regexp_replace("_form", "TO", "-"), "YEARS$", "")
    cases = _marked(covid_19, "current_status", STATUSES)
    patients = _marked(patient.filter(F.col("infected_case").isNotNull()), "age_group", AGE_GROUPS, ages)
    outcomes = case_outcome.filter(F.col("outcome_of").isNotNull())
    outcomes = _marked(_marked(outcomes, "hospitalized", YES_OR_NO), "ethnicity", ETHNIC_GROUPS)
    undated = F.lit(None).cast("date").alias("case_date")
    records = cases.select("case_id", date.alias("case_date"), (F.col("current_status") + F.lit(IS_CASE)).alias("said"))
    records = records.unionByName(patients.select(F.col("infected_case").alias("case_id"), undated, F.col("age_group").alias("said")))
    said = (F.col("hospitalized") + F.col("ethnicity")).alias("said")
    records = records.unionByName(outcomes.select(F.col("outcome_of").alias("case_id"), undated, said))
    linked = group_in_parts(records, "case_id", lambda rows: rows.groupBy("case_id").agg(
        F.min("case_date").alias("first_date"), F.max("case_date").alias("last_date"), F.bit_or("said").alias("said")
    )).filter(F.col("said").bitwiseAND(F.lit(IS_CASE)) != 0)
    single = {"case_date": F.when(F.col("first_date") == F.col("last_date"), F.col("first_date"))}
    several = {"case_date": F.col("first_date") != F.col("last_date")}
    for column, marks in MARKS.items():
        found = F.col("said").bitwiseAND(F.lit(sum(marks.values())))
        single[column] = F.coalesce(*[F.when(found == bit, F.lit(value)) for value, bit in marks.items()])
        several[column] = F.bit_count(found) > 1
    conflicts = F.array_compact(F.array(*[F.when(several[c], F.lit(c)) for c in LINKED]))
    return linked.select("case_id", *[single[c].alias(c) for c in LINKED], conflicts.alias("conflicts"))


def _marked(df: DataFrame, column: str, meaning: Mapping[str, str], form: Column | None = None) -> DataFrame:
    """``column`` as the bit of its meaning, 0 where its text has none. Each distinct text is looked at once."""
    texts = df.select(column).filter(F.col(column).isNotNull()).distinct()
    plain = texts.withColumn("_form", F.regexp_replace(tidy_description(column), " ", ""))
    known = F.create_map(*[F.lit(x) for text, value in meaning.items() for x in (text, MARKS[column][value])])
    named = plain.select(column, F.try_element_at(known, form if form is not None else F.col("_form")).alias("_mark"))
    return df.join(named, [column], "left").withColumn(column, F.coalesce("_mark", F.lit(0))).drop("_mark")


def hospitalization_rates_by_ethnicity(linked: DataFrame, start: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Per month and ethnicity, the share of cases in hospital, as it is and at the age mix of all cases.

    ``linked`` comes from :func:`linked_case_records`; cases that lack a value are left out. ``adjusted_rate`` is
    NULL where a row has no case of some age group.
    """
    used = linked.filter((F.col("case_date") >= F.lit(start)) & F.col("age_group").isNotNull() & F.col("hospitalized").isNotNull() & F.col("ethnicity").isNotNull())
    counts = used.groupBy(month_start("case_date").alias("month_start"), "ethnicity", "age_group").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("hospitalized") == "Yes").alias("ill")
    )
    every_age = Window.partitionBy()  # over four rows at most
    mix = used.groupBy("age_group").agg(F.count(F.lit(1)).alias("of_age")).withColumns(
        {"all": F.sum("of_age").over(every_age), "groups": F.count(F.lit(1)).over(every_age)}
    )
    rated = counts.join(F.broadcast(mix), ["age_group"])
    adjusted = F.sum(F.col("of_age") * percent_of("ill", "n") / F.col("all"))
    return rated.groupBy("month_start", "ethnicity").agg(
        F.sum("n").alias("cases"), F.sum("ill").alias("hospitalized"), percent_of(F.sum("ill"), F.sum("n")).alias("rate"),
        F.when(F.count(F.lit(1)) == F.max("groups"), adjusted).alias("adjusted_rate"),
    )
