"""Hand-derived results on the golden data set."""

from __future__ import annotations

import datetime as dt

import pytest

from monthwise.plans import age_groups, areas, counts, demographics, premises, trends
from tests.conftest import rows

D = dt.date


def test_crime_pct_change(golden):
    out = trends.crime_pct_change(golden["crime"])
    assert out.columns == ["crime_code_description", "month_start", "month_label", "num_crimes", "percent_change"]
    assert rows(out, "crime_code_description", "month_label", "num_crimes", "percent_change") == [
        ("ASSAULT AND THEFT", "APR-20", 1, None),
        ("PETTY THEFT", "DEC-19", 2, 100.0),
        ("PETTY THEFT", "FEB-20", 1, -50.0),
        ("PETTY THEFT", "NOV-19", 1, None),
        ("SIMPLE ASSAULT", "FEB-20", 2, 100.0),
        ("SIMPLE ASSAULT", "JAN-20", 1, None),
        ("VANDALISM", "JAN-23", 1, None),
    ]


def test_crime_pct_change_filled(golden):
    out = trends.crime_pct_change_filled(golden["crime"])
    assert out.count() == 24
    petty = {r["month_start"]: r["percent_change"] for r in out.filter("crime_code_description = 'PETTY THEFT'").collect()}
    assert petty == {
        D(2019, 11, 1): None, D(2019, 12, 1): 100.0, D(2020, 1, 1): 100.0,
        D(2020, 2, 1): -50.0, D(2020, 4, 1): -50.0, D(2023, 1, 1): -50.0,
    }
    simple = {r["month_start"]: r["percent_change"] for r in out.filter("crime_code_description = 'SIMPLE ASSAULT'").collect()}
    assert simple[D(2020, 1, 1)] is None and simple[D(2023, 1, 1)] == 100.0
    assert D(2020, 3, 1) not in petty


def test_age_group_monthly_change(golden):
    out = age_groups.age_group_monthly_change(golden["crime"], golden["victim"], golden["covid_19"], golden["patient"])
    assert rows(out, "month_start", "monthly_change", "age_group", "category") == sorted(
        [
            (D(2019, 11, 1), None, "0-17", "Theft Victims"),
            (D(2019, 12, 1), 1, "0-17", "Theft Victims"),
            (D(2020, 4, 1), -1, "0-17", "Theft Victims"),
            (D(2020, 2, 1), None, "50-64", "Assault Victims"),
            (D(2020, 1, 1), None, "65+", "Assault Victims"),
            (D(2020, 2, 1), 1, "65+", "Assault Victims"),
            (D(2020, 1, 1), None, "18 to 49 years", "COVID-19 Patients"),
            (D(2020, 2, 1), 1, "18 to 49 years", "COVID-19 Patients"),
        ],
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def test_age_group_change_matrix(golden):
    out = age_groups.age_group_change_matrix(golden["crime"], golden["victim"], golden["covid_19"], golden["patient"])
    got = {r["month_start"]: r.asDict() for r in out.collect()}
    assert sorted(got) == [D(2019, 12, 1), D(2020, 2, 1), D(2020, 4, 1)]
    assert len(out.columns) == 13
    assert got[D(2019, 12, 1)]["theft_0_17"] == 1.0
    assert got[D(2020, 2, 1)]["assault_65_plus"] == 1.0 and got[D(2020, 2, 1)]["covid_18_49"] == 1.0
    assert got[D(2020, 4, 1)]["theft_0_17"] == -1.0
    assert sum(v for k, v in got[D(2020, 4, 1)].items() if k != "month_start") == -1.0


def test_area_monthly_change(golden):
    out = areas.area_monthly_change(golden["crime"])
    assert rows(out) == [("North", D(2019, 12, 1), 1), ("North", D(2020, 2, 1), 2)]


def test_premise_vs_covid_change(golden):
    out = premises.premise_vs_covid_change(golden["crime"], golden["covid_19"])
    assert rows(out) == [
        (D(2019, 11, 1), 1, 0, 0, 0, 0, None),
        (D(2019, 12, 1), 1, 1, 0, 0, 1, 0),
        (D(2020, 1, 1), 0, 0, 1, -1, -1, 1),
        (D(2020, 2, 1), 1, 2, 3, 1, 2, 2),
        (D(2020, 4, 1), 2, 0, 0, 1, -2, -3),
    ]


def test_victim_descent_share(golden):
    out = demographics.victim_descent_share(golden["crime"], golden["victim"])
    got = {(r["month_label"], r["crime_code_description"]): r for r in out.collect()}
    assert len(got) == 6
    assert got[("NOV-19", "PETTY THEFT")]["black"] == 100.0
    assert got[("DEC-19", "PETTY THEFT")]["white"] == pytest.approx(100 / 3)
    assert got[("FEB-20", "PETTY THEFT")]["korean"] == 100.0
    assert got[("FEB-20", "SIMPLE ASSAULT")]["black"] == pytest.approx(100 / 3)
    assert got[("FEB-20", "SIMPLE ASSAULT")]["white"] == pytest.approx(200 / 3)
    assert got[("APR-20", "ASSAULT AND THEFT")]["vietnamese"] == 100.0


def test_description_options_and_default_choice(golden):
    options = demographics.crime_description_options(golden["crime"], golden["victim"])
    ordered = [r["crime_code_description"] for r in options.orderBy("position").collect()]
    assert ordered == ["PETTY THEFT", "SIMPLE ASSAULT", "ASSAULT AND THEFT"]
    chosen = demographics.victim_descent_share_for_crime(golden["crime"], golden["victim"])
    assert {r["crime_code_description"] for r in chosen.collect()} == {"PETTY THEFT"}
    assert chosen.count() == 3
    assert demographics.victim_descent_share_for_crime(golden["crime"], golden["victim"], "ARSON").count() == 0


def test_record_counts(golden):
    out = counts.record_counts(golden["crime"], golden["victim"], golden["patient"], golden["covid_19"])
    assert [tuple(r) for r in out.collect()] == [(10, 11, 5, 5, 31)]


def test_empty_tables_keep_schemas(golden):
    empty = {k: v.limit(0) for k, v in golden.items()}
    assert trends.crime_pct_change(empty["crime"]).count() == 0
    assert trends.crime_pct_change_filled(empty["crime"]).count() == 0
    assert premises.premise_vs_covid_change(empty["crime"], empty["covid_19"]).count() == 0
    out = counts.record_counts(empty["crime"], empty["victim"], empty["patient"], empty["covid_19"])
    assert [tuple(r) for r in out.collect()] == [(0, 0, 0, 0, 0)]
    assert demographics.victim_descent_share_for_crime(empty["crime"], empty["victim"]).count() == 0


def test_quality_report_has_twelve_rows_for_empty_tables(golden):
    from monthwise.plans import quality

    empty = {k: v.limit(0) for k, v in golden.items()}
    out = quality.data_quality_report(empty["crime"], empty["victim"], empty["covid_19"], empty["patient"]).collect()
    assert len(out) == 12
    assert all(r["bad_rows"] == 0 and r["total_rows"] == 0 for r in out)


def test_quality_report_on_golden_rows(golden):
    from monthwise.plans import quality

    out = {(r[0], r[1]): (r[2], r[3]) for r in quality.data_quality_report(
        golden["crime"], golden["victim"], golden["covid_19"], golden["patient"]).collect()}
    assert out[("crime", "null_area")] == (1, 10)
    assert out[("crime", "null_premise")] == (1, 10)
    assert out[("crime", "date_out_of_range")] == (0, 10)
    assert out[("crime", "repeated_row")] == (0, 10)
    assert out[("victim", "invalid_age")] == (2, 11)
    assert out[("victim", "unknown_descent")] == (1, 11)
    assert out[("victim", "orphan")] == (1, 11)
    assert out[("patient", "orphan")] == (0, 5)
