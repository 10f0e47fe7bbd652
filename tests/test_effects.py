"""Regressions against numpy's least squares with all terms, on the small tables and on invented ones."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from monthwise.operators.regression import effect_beside_season
from monthwise.plans import effects, jobs
from monthwise.sources.tables import CASE_SCHEMA, CRIME_SCHEMA, OUTCOME_SCHEMA
from tests.conftest import d, ts
from tests.duckdb_compare import duckdb_rows

MONTHS = [dt.date(2010 + t // 12, t % 12 + 1, 1) for t in range(157)]
SERIES = """
SELECT k, date_trunc('month', date_)::DATE AS m, COUNT(*) FROM crime, unnest(['ALL', 'THEFT', 'ASSAULT', 'VANDALISM']) AS u(k)
WHERE (k = 'ALL' OR contains(crime_code_description, k)) AND date_ >= DATE '2010-01-01' AND date_ < DATE '2023-02-01' GROUP BY 1, 2
"""
HOSPITALIZED = """
SELECT date_trunc('month', case_date)::DATE, COUNT(*) FROM covid_19 JOIN case_outcome ON case_id = outcome_of
WHERE hospitalized = 'Yes' AND case_date >= DATE '2010-01-01' AND case_date < DATE '2023-02-01' GROUP BY 1
"""


def terms(count: int) -> np.ndarray:
    """A level per month of the year and the trend."""
    t = np.arange(count)
    return np.column_stack([t % 12 == m for m in range(12)] + [t]).astype(float)


def fitted(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and their covariance."""
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    rest = y - x @ beta
    return beta, rest @ rest / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)


def test_effect_equals_a_full_fit(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    crimes = {(k, m): n for k, m, n in duckdb_rows(folder, SERIES)[1]}
    cases = dict(duckdb_rows(folder, HOSPITALIZED)[1])
    h = np.array([cases.get(m, 0) for m in MONTHS], float)
    found = {r.category: r for r in jobs.hospitalization_effect_on_crime(spark, folder).collect()}
    assert set(found) == {"ALL", "THEFT", "ASSAULT", "VANDALISM"}
    for category, r in found.items():
        y = np.array([crimes.get((category, m), 0) for m in MONTHS], float)
        beta, covariance = fitted(np.column_stack([terms(157), h]), y)
        error = covariance[-1, -1] ** 0.5
        assert (r.crimes, r.hospitalizations) == (y.sum(), h.sum())
        assert r.effect == pytest.approx(beta[-1], rel=1e-8) and r.std_error == pytest.approx(error, rel=1e-8)
        assert r.conclusion == ("none" if abs(beta[-1]) <= 1.96 * error else "rise" if beta[-1] > 0 else "fall")


def test_effect_without_crimes_or_hospitalizations(spark):
    cases = spark.createDataFrame([(1, d("2021-01-05"), None), (1, d("2021-01-05"), None)], CASE_SCHEMA)
    outcomes = spark.createDataFrame([(1, "Yes", None), (1, "yes", None), (2, "Yes", None)], OUTCOME_SCHEMA)
    crime = spark.createDataFrame([(1, ts("2020-01-01 00:00:00"), "theft", None, None)], CRIME_SCHEMA)
    found = effects.hospitalization_effect_on_crime(effects.crimes_beside_hospitalizations(crime, cases, outcomes)).collect()
    by = {r.category: tuple(r)[1:] for r in found}
    assert by["THEFT"] == (0, 2, 0.0, 0.0, "none") and by["ALL"][:2] == (1, 2) and by["ALL"][4] == "none"
    none = effects.hospitalization_effect_on_crime(effects.crimes_beside_hospitalizations(crime.limit(0), cases, outcomes.limit(0)))
    assert [tuple(r)[1:] for r in none.collect()] == [(0, 0, None, None, None)] * 4


def test_a_cause_that_is_only_season_and_trend(spark):
    rows = [(m, t, 3 * t + 40 * (t % 12), t % 7) for t, m in enumerate(MONTHS)]
    series = spark.createDataFrame(rows, "month_start date, t int, cause int, value int")
    assert effect_beside_season(series, [], "value", "cause").collect()[0][:] == (None, None)


def test_excess_equals_a_full_fit(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sql = "SELECT crime_code_description, date_trunc('month', date_)::DATE, COUNT(*) FROM crime WHERE date_ >= DATE '2010-01-01' AND date_ < DATE '2023-02-01' GROUP BY 1, 2"
    crimes = {(k, m): n for k, m, n in duckdb_rows(folder, sql)[1]}
    found = {(r.crime_code_description, r.month_start): r for r in jobs.excess_crimes_since_covid(spark, folder).collect()}
    assert set(found) == {(k, m) for k, _ in crimes for m in MONTHS[122:]}
    for description in {k for k, _ in crimes}:
        y = np.array([crimes.get((description, m), 0) for m in MONTHS], float)
        beta, covariance = fitted(terms(122), y[:122])
        for t in range(122, 157):
            r, x = found[description, MONTHS[t]], terms(157)[t]
            assert r.crimes == y[t] and r.expected == pytest.approx(x @ beta, rel=1e-7, abs=1e-8)
            rest = y[:122] - terms(122) @ beta
            error = (x @ covariance @ x + rest @ rest / 109) ** 0.5
            assert r.std_error == pytest.approx(error, rel=1e-7, abs=1e-8) and r.excess == pytest.approx(y[t] - r.expected)
            assert r.unusual == (abs(r.excess) > 1.96 * r.std_error)
