"""Every analysis as a job of ``(spark, location)``: read the tables under
``location`` (``<name>.parquet`` files or folders), run the analysis and return its
result as a lazy DataFrame.

Jobs whose purpose is to write (ingest, deduplicated tables, quarantine, series
export) write under a new folder of the session's shared folder (see
``monthwise.session``) and return what they wrote, read back. Nothing is overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.plans import age_groups, areas, counts, demographics, effects, linked, pages, premises, quality, reporting, trends
from monthwise.session import job_folder, run_folder
from monthwise.sources import ingest
from monthwise.sources.export import collect_series, export_series_json
from monthwise.sources.manifests import publish_manifest, read_manifest
from monthwise.sources.snapshots import latest_version, snapshot_path, write_next
from monthwise.sources.tables import SCHEMAS, load_tables, read_raw, scan_table, schema_check


def _t(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    tables = load_tables(spark, location, names)
    return [tables[n] for n in names]


# Checks and counts ------------------------------------------------------------------

def source_schema_check(spark: SparkSession, location: str) -> DataFrame:
    """The 13 columns the analyses use, with expected and found types; any row not ok stops the
    analyses."""
    raw = {name: read_raw(spark, location, name) for name in ("crime", "victim", "covid_19", "patient")}
    return schema_check(spark, raw)


def record_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row: the row count of each table and their total, from the same counts."""
    return counts.record_counts(*_t(spark, location, "crime", "victim", "patient", "covid_19"))


def data_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Twelve checks the trend analyses rely on, with failing and total row counts."""
    return quality.data_quality_report(*_t(spark, location, "crime", "victim", "covid_19", "patient"))


# Offence trends ---------------------------------------------------------------------

def crime_pct_change(spark: SparkSession, location: str) -> DataFrame:
    """Monthly count and percent change from the previous observed month for every description
    containing THEFT, ASSAULT or VANDALISM (case-sensitive)."""
    return trends.crime_pct_change(scan_table(spark, location, "crime"))


def crime_pct_change_filled(spark: SparkSession, location: str) -> DataFrame:
    """The keyword percent changes on the full grid, carried forward over gaps."""
    return trends.crime_pct_change_filled(scan_table(spark, location, "crime"))


def normalized_crime_pct_change(spark: SparkSession, location: str) -> DataFrame:
    """The keyword percent changes over tidied descriptions (NFKC, trimmed, single-spaced,
    upper case), so spelling variants of one offence form one series."""
    return trends.normalized_crime_pct_change(scan_table(spark, location, "crime"))


def description_variants(spark: SparkSession, location: str) -> DataFrame:
    """Every stored spelling of a description with its tidied form and row count."""
    return trends.description_variants(scan_table(spark, location, "crime"))


def monthly_crime_counts(spark: SparkSession, location: str) -> DataFrame:
    """Crimes per description and calendar month, rows with a NULL date left out."""
    return trends.monthly_crime_counts(scan_table(spark, location, "crime"))


def crime_trend_report(spark: SparkSession, location: str) -> DataFrame:
    """Chart series of the offence page: per keyword description, its filled percent changes;
    written as JSON."""
    filled = trends.crime_pct_change_filled(scan_table(spark, location, "crime"))
    series = collect_series(filled, ["crime_code_description"], "month_start", "percent_change")
    return _export(spark, "crime_trend_report", series)


# Age groups -------------------------------------------------------------------------

def age_group_monthly_change(spark: SparkSession, location: str) -> DataFrame:
    """Change of each (age_group, category) series from its previous observed month."""
    return age_groups.age_group_monthly_change(*_t(spark, location, "crime", "victim", "covid_19", "patient"))


def age_group_change_matrix(spark: SparkSession, location: str) -> DataFrame:
    """The age-group monthly changes as a month x twelve-series matrix."""
    return age_groups.age_group_change_matrix(*_t(spark, location, "crime", "victim", "covid_19", "patient"))


def victim_age_band_monthly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Monthly numbers of theft and assault victims per age band and of confirmed patients per
    age group: one row per (month, age_group, category) with pairs."""
    return age_groups.victim_age_band_monthly_counts(*_t(spark, location, "crime", "victim", "covid_19", "patient"))


def age_group_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Chart series of the age page: twelve monthly-change series with their axes; written as
    JSON."""
    series = age_groups.age_group_change_report(*_t(spark, location, "crime", "victim", "covid_19", "patient"))
    return _export(spark, "age_group_change_report", series)


def mean_victim_age_by_category_month(spark: SparkSession, location: str) -> DataFrame:
    """Number and mean age of theft and assault victims per month."""
    return age_groups.mean_victim_age_by_category_month(*_t(spark, location, "crime", "victim"))


def victim_age_band_share_by_description(spark: SparkSession, location: str) -> DataFrame:
    """Per description, the percentage of victims with a known age in each band."""
    return age_groups.victim_age_band_share_by_description(*_t(spark, location, "crime", "victim"))


def cumulative_confirmed_cases_by_age_group(spark: SparkSession, location: str) -> DataFrame:
    """Running total of laboratory-confirmed patients per age group, month by month."""
    return age_groups.cumulative_confirmed_cases_by_age_group(*_t(spark, location, "covid_19", "patient"))


def patient_age_group_share_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per month, each age group's percentage of laboratory-confirmed patients."""
    return age_groups.patient_age_group_share_by_month(*_t(spark, location, "covid_19", "patient"))


# Areas ------------------------------------------------------------------------------

def area_monthly_change(spark: SparkSession, location: str) -> DataFrame:
    """Per area, a month's crimes minus the previous calendar month's of the same year."""
    return areas.area_monthly_change(scan_table(spark, location, "crime"))


def area_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Chart series of the area page: per area, its same-year monthly changes; written as JSON."""
    return _export(spark, "area_change_report", areas.area_change_report(scan_table(spark, location, "crime")))


def area_pct_change(spark: SparkSession, location: str) -> DataFrame:
    """Per area, monthly crimes and percent change from the previous observed month."""
    return areas.area_pct_change(scan_table(spark, location, "crime"))


def area_monthly_counts_filled(spark: SparkSession, location: str) -> DataFrame:
    """Per area, crimes in every calendar month of the range (0 when empty) and the change from
    the previous calendar month, across year ends."""
    return areas.area_monthly_counts_filled(scan_table(spark, location, "crime"))


def empty_area_months(spark: SparkSession, location: str) -> DataFrame:
    """Area-months of the range in which an area with crimes in the range has none."""
    return areas.empty_area_months(scan_table(spark, location, "crime"))


def top_areas_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per month, the ``n`` areas with the most crimes, ties to the smaller name."""
    return areas.top_areas_by_month(scan_table(spark, location, "crime"))


def top_descriptions_by_area(spark: SparkSession, location: str) -> DataFrame:
    """Per area, the ``n`` most frequent descriptions, ties to the smaller description."""
    return areas.top_descriptions_by_area(scan_table(spark, location, "crime"))


def area_year_over_year_change(spark: SparkSession, location: str) -> DataFrame:
    """Per area and month, crimes against the same calendar month a year earlier."""
    return areas.area_year_over_year_change(scan_table(spark, location, "crime"))


def residential_share_by_area(spark: SparkSession, location: str) -> DataFrame:
    """Per area, residential and non-residential crimes and the residential share."""
    return areas.residential_share_by_area(scan_table(spark, location, "crime"))


def area_premise_covid_change(spark: SparkSession, location: str) -> DataFrame:
    """Residential and non-residential crimes per area and month with their changes from the
    area's previous row, beside the month's disease cases."""
    return areas.area_premise_covid_change(*_t(spark, location, "crime", "covid_19"))


def descent_share_by_area(spark: SparkSession, location: str) -> DataFrame:
    """Per area and month, the percentage of victims of each of ten descent groups."""
    return areas.descent_share_by_area(*_t(spark, location, "crime", "victim"))


def area_description_monthly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Crimes per area, description and calendar month (NULL dates left out)."""
    return areas.area_description_monthly_counts(scan_table(spark, location, "crime"))


def approx_distinct_crimes_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct crime ids per area and month, from HLL sketches."""
    return areas.approx_distinct_crimes_by_month(scan_table(spark, location, "crime"))


# Premises and cases -----------------------------------------------------------------

def premise_vs_covid_change(spark: SparkSession, location: str) -> DataFrame:
    """Per month with crimes: residential, non-residential and disease-case counts and their
    changes from the previous row."""
    return premises.premise_vs_covid_change(*_t(spark, location, "crime", "covid_19"))


def melt_premise_measures(spark: SparkSession, location: str) -> DataFrame:
    """The premise analysis in long form: one row per month and crime measure."""
    return premises.melt_premise_measures(premise_vs_covid_change(spark, location))


def premise_covid_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Chart series of the premise page: three change series on two axes; written as JSON."""
    series = premises.premise_covid_change_report(*_t(spark, location, "crime", "covid_19"))
    return _export(spark, "premise_covid_change_report", series)


def premise_monthly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Crimes per premise type and month, with the premise's residential flag."""
    return premises.premise_monthly_counts(scan_table(spark, location, "crime"))


def crime_covid_monthly_overlay(spark: SparkSession, location: str) -> DataFrame:
    """Per calendar month of the range (all present): theft, assault and vandalism crimes
    beside laboratory-confirmed cases; zeros where nothing matches."""
    return premises.crime_covid_monthly_overlay(*_t(spark, location, "crime", "covid_19"))


def covid_monthly_cases_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Disease cases per calendar month and status as stored."""
    return counts.covid_monthly_cases_by_status(scan_table(spark, location, "covid_19"))


# Demographics -----------------------------------------------------------------------

def victim_descent_share(spark: SparkSession, location: str) -> DataFrame:
    """Per description and month, each descent group's percentage of all victims."""
    return demographics.victim_descent_share(*_t(spark, location, "crime", "victim"))


def victim_descent_share_for_crime(spark: SparkSession, location: str) -> DataFrame:
    """The descent shares of the description seen first among those with victims."""
    return demographics.victim_descent_share_for_crime(*_t(spark, location, "crime", "victim"))


def crime_description_options(spark: SparkSession, location: str) -> DataFrame:
    """Descriptions with victims in range, in order of first appearance."""
    return demographics.crime_description_options(*_t(spark, location, "crime", "victim"))


def descent_share_report(spark: SparkSession, location: str) -> DataFrame:
    """Demographics page: the ordered description choices (Parquet) and ten descent series
    (JSON)."""
    options, series = demographics.descent_share_report(*_t(spark, location, "crime", "victim"))
    folder = run_folder(spark, "descent_share_report")
    options.write.parquet(os.path.join(folder, "choices"))
    written = export_series_json(series, os.path.join(folder, "series"))
    return spark.read.schema(series.schema).json(written)


def descent_share_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Per description and calendar year, each descent group's share of victims."""
    return demographics.descent_share_by_year(*_t(spark, location, "crime", "victim"))


def victim_descent_monthly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Victim pairs per calendar month and descent code as stored."""
    return demographics.victim_descent_monthly_counts(*_t(spark, location, "crime", "victim"))


def approx_victim_age_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Median and 90th-percentile victim age per description."""
    return demographics.approx_victim_age_quantiles(*_t(spark, location, "crime", "victim"))


# Counts and calendar trends ---------------------------------------------------------

def crime_victim_counts_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per month: crime rows, victim pairs of those rows and victims per crime."""
    return counts.crime_victim_counts_by_month(*_t(spark, location, "crime", "victim"))


def victims_per_crime_distribution(spark: SparkSession, location: str) -> DataFrame:
    """How many distinct crimes have 0, 1, 2, ... victim rows."""
    return counts.victims_per_crime_distribution(*_t(spark, location, "crime", "victim"))


def keyword_share_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per month, the percentage of all crimes mentioning each keyword."""
    return counts.keyword_share_by_month(scan_table(spark, location, "crime"))


def monthly_crime_totals(spark: SparkSession, location: str) -> DataFrame:
    """All crimes per calendar month of the range, empty months as 0, with the change from the
    previous calendar month (NULL for the first month)."""
    return counts.monthly_crime_totals(scan_table(spark, location, "crime"))


def rolling_three_month_crime_average(spark: SparkSession, location: str) -> DataFrame:
    """Per description, the moving average of monthly crimes over calendar months."""
    return counts.rolling_three_month_crime_average(scan_table(spark, location, "crime"))


def seasonal_profile_by_description(spark: SparkSession, location: str) -> DataFrame:
    """Per description, the mean number of crimes in each calendar month of the year, years
    without crimes counting as zero."""
    return counts.seasonal_profile_by_description(scan_table(spark, location, "crime"))


def pre_post_covid_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Per description, average monthly crimes in the ``months`` before ``split`` against the
    ``months`` after, and the percent change."""
    return counts.pre_post_covid_comparison(scan_table(spark, location, "crime"))


def crime_trend_slope(spark: SparkSession, location: str) -> DataFrame:
    """Per description, the least-squares line through monthly crimes y_t, t = 0 for the first
    month, empty months counting as 0."""
    return counts.crime_trend_slope(scan_table(spark, location, "crime"))


def description_year_over_year_change(spark: SparkSession, location: str) -> DataFrame:
    """Per description and month, crimes against the same calendar month a year earlier."""
    return counts.description_year_over_year_change(scan_table(spark, location, "crime"))


# Effects of the pandemic and late reports ---------------------------------------------

def hospitalization_effect_on_crime(spark: SparkSession, location: str) -> DataFrame:
    """Whether crimes fell or rose as hospitalisations grew, season and trend set aside. Also writes the monthly
    crimes of each offence group beside the month's hospitalisations."""
    series = effects.crimes_beside_hospitalizations(*_t(spark, location, "crime", "covid_19", "case_outcome"))
    return effects.hospitalization_effect_on_crime(_write_table(spark, "hospitalization_effect_on_crime", location, series))


def excess_crimes_since_covid(spark: SparkSession, location: str) -> DataFrame:
    """Per description and month since March 2020, crimes against what the ten years before suggest."""
    return effects.excess_crimes_since_covid(scan_table(spark, location, "crime"))


def reporting_delay_by_description(spark: SparkSession, location: str) -> DataFrame:
    """Per description, days until a crime is reported and the share reported in a later month."""
    return reporting.reporting_delay_by_description(*_t(spark, location, "crime", "crime_report"))


def nowcast_recent_crimes(spark: SparkSession, location: str) -> DataFrame:
    """Per description and month, crimes reported so far and those to expect once late reports are in."""
    return reporting.nowcast_recent_crimes(*_t(spark, location, "crime", "crime_report"))


def victim_descent_share_by_age_band(spark: SparkSession, location: str) -> DataFrame:
    """Descent shares of victims per description, month and age band, so the age mix can be held equal."""
    return demographics.victim_descent_share_by_age_band(*_t(spark, location, "crime", "victim"))


def hispanic_ratio_victims_vs_hospitalized(spark: SparkSession, location: str, description: str | None = None) -> DataFrame:
    """Hispanic to non-Hispanic ratio per month among the victims of each offence and among hospitalised patients."""
    tables = _t(spark, location, "crime", "victim", "covid_19", "case_outcome")
    return demographics.hispanic_ratio_victims_vs_hospitalized(*tables, description=description)


def area_offence_profile(spark: SparkSession, location: str) -> DataFrame:
    """How each area's mix of crimes differs from that of all other areas."""
    return areas.area_offence_profile(scan_table(spark, location, "crime"))


def linked_case_records(spark: SparkSession, location: str) -> DataFrame:
    """Write one checked row per disease case, from its case, patient and outcome records."""
    return _write_table(spark, "linked_case_records", location, linked.linked_case_records(*_t(spark, location, "covid_19", "patient", "case_outcome")))


def hospitalization_rates_by_ethnicity(spark: SparkSession, location: str) -> DataFrame:
    """Per month and ethnicity, how many cases were in hospital, also at equal ages."""
    return linked.hospitalization_rates_by_ethnicity(linked_case_records(spark, location))


def crime_trend_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Per description, the stretches of months between breaks of its trend."""
    return effects.crime_trend_breaks(scan_table(spark, location, "crime"))


def crime_forecast_by_area(spark: SparkSession, location: str) -> DataFrame:
    """Per area, crimes to expect in each of the twelve months after January 2023."""
    return areas.crime_forecast_by_area(scan_table(spark, location, "crime"))


def publish_trend_pages(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the chart data of all trend pages (JSON), the list of description choices and the record counts.

    The three appear together: a manifest names their folders once all are written."""
    crime, victim, covid_19, patient = _t(spark, location, "crime", "victim", "covid_19", "patient")
    series, choices = pages.trend_pages(crime, victim, covid_19, patient)
    root = job_folder(spark, "publish_trend_pages", location)
    version, _ = read_manifest(spark, root)
    folders = {name: f"{root}/{name}/{uuid.uuid4().hex}" for name in ("series", "choices", "record_counts")}
    series.orderBy("page", "selection", "position").write.option("ignoreNullFields", "false").json(folders["series"])
    choices.orderBy("position").write.parquet(folders["choices"])
    counts.record_counts(crime, victim, patient, covid_19).write.parquet(folders["record_counts"])
    publish_manifest(spark, root, version, folders)
    return spark.read.schema(series.schema).json(folders["series"])


# Quality, cleaning and ingest -------------------------------------------------------

def duplicate_crime_records(spark: SparkSession, location: str) -> DataFrame:
    """Crime ids listed more than once: ``copies`` rows in ``versions`` distinct forms."""
    return quality.duplicate_crime_records(scan_table(spark, location, "crime"))


def orphan_victims(spark: SparkSession, location: str) -> DataFrame:
    """Victim rows whose crime is absent, repeats kept."""
    return quality.orphan_victims(*_t(spark, location, "crime", "victim"))


def cases_without_patient(spark: SparkSession, location: str) -> DataFrame:
    """Distinct case ids without any patient row, with their number of case rows."""
    return quality.cases_without_patient(*_t(spark, location, "covid_19", "patient"))


def conflicting_case_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Case ids with two or more distinct non-NULL statuses, listed in binary order."""
    return quality.conflicting_case_statuses(scan_table(spark, location, "covid_19"))


def dedupe_crime_table(spark: SparkSession, location: str) -> DataFrame:
    """Write the crime table without identical repeated rows."""
    return _write_table(spark, "dedupe_crime_table", location, quality.dedupe_crime_table(scan_table(spark, location, "crime")))


def dedupe_case_table(spark: SparkSession, location: str) -> DataFrame:
    """Write the case table without identical repeated rows."""
    return _write_table(spark, "dedupe_case_table", location, quality.dedupe_case_table(scan_table(spark, location, "covid_19")))


def quarantine_invalid_victims(spark: SparkSession, location: str) -> DataFrame:
    """Write usable victim rows and a quarantine of invalid ones with their reason; returns the
    quarantine."""
    clean, quarantined = quality.quarantine_invalid_victims(*_t(spark, location, "crime", "victim"))
    folder = run_folder(spark, "quarantine_invalid_victims")
    clean.write.parquet(os.path.join(folder, "victim_clean"))
    quarantined.write.parquet(os.path.join(folder, "victim_quarantine"))
    return spark.read.parquet(os.path.join(folder, "victim_quarantine"))


def refresh_source_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load all six source tables and publish them together; returns what was loaded."""
    target = job_folder(spark, "refresh_source_tables", location)
    folders = ingest.publish_together({name: read_raw(spark, location, name) for name in SCHEMAS}, target)
    return counts.loaded_tables({name: spark.read.parquet(folder) for name, folder in folders.items()})


def _ingest(spark: SparkSession, location: str, name: str) -> DataFrame:
    target = os.path.join(job_folder(spark, f"ingest_{name}", location), name)
    written = ingest.ingest_table(name, read_raw(spark, location, name), target)
    return spark.read.parquet(written).select(*ingest.prepare(name, read_raw(spark, location, name)).columns)


def ingest_crime_table(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the crime table with its declared schema and month column, as a new version."""
    return _ingest(spark, location, "crime")


def ingest_victim_table(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the victim table with its declared schema, as a new version."""
    return _ingest(spark, location, "victim")


def ingest_case_table(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the case table with its declared schema and month column, as a new version."""
    return _ingest(spark, location, "covid_19")


def ingest_patient_table(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the patient table with its declared schema, as a new version."""
    return _ingest(spark, location, "patient")


# Writers ----------------------------------------------------------------------------

def _write_table(spark: SparkSession, job: str, location: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the next version of the job's table."""
    target = os.path.join(job_folder(spark, job, location), "table")
    version = write_next(df, target, latest_version(spark, target))
    return spark.read.parquet(snapshot_path(spark, target, version))


def _export(spark: SparkSession, job: str, series: DataFrame) -> DataFrame:
    written = export_series_json(series, os.path.join(run_folder(spark, job), "series"))
    return spark.read.schema(series.schema).json(written)


def crime_covid_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Per description and lag of 0-3 months, the correlation of monthly crimes with earlier
    confirmed cases."""
    return premises.crime_covid_correlation(*_t(spark, location, "crime", "covid_19"))


def premise_pre_post_covid_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Per area and premise class (residential or non-residential), average monthly crimes in
    the ``months`` before ``split`` against the ``months`` after."""
    return premises.premise_pre_post_covid_comparison(scan_table(spark, location, "crime"))


def victim_age_band_pre_post_covid(spark: SparkSession, location: str) -> DataFrame:
    """Per victim category (theft, assault) and age band, average monthly victims in the
    ``months`` before ``split`` against the ``months`` after, and the percent change."""
    return age_groups.victim_age_band_pre_post_covid(*_t(spark, location, "crime", "victim"))


def area_covid_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Per area and lag of 0-3 months, the correlation of monthly crimes with earlier confirmed
    cases."""
    return premises.area_covid_correlation(*_t(spark, location, "crime", "covid_19"))


def covid_wave_crime_change(spark: SparkSession, location: str) -> DataFrame:
    """Per description, average monthly crimes in wave months (confirmed cases above the median
    month of the range) against the other months of the range, and the percent change from
    the other months to the wave months."""
    return premises.covid_wave_crime_change(*_t(spark, location, "crime", "covid_19"))


def victim_descent_share_pre_post_covid(spark: SparkSession, location: str) -> DataFrame:
    """Per description and period (``before`` the ``months`` before ``split``, ``after`` the
    ``months`` from it), the number of victims and each descent group's percentage, so a
    shift in who is harmed can be read beside the change in counts."""
    return demographics.victim_descent_share_pre_post_covid(*_t(spark, location, "crime", "victim"))
