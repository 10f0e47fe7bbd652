from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from monthwise.session import RECOMMENDED_CONF
from monthwise.sources.tables import CASE_SCHEMA, CRIME_SCHEMA, PATIENT_SCHEMA, VICTIM_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("monthwise-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8").config("spark.ui.showConsoleProgress", "false")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="monthwise-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="monthwise-test-run-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="session")
def golden(spark):
    """A small hand-checked data set: ten crimes, eleven victims, five cases, five patients.

    The rows are invented. Crime 10 has a time of day; victim 99 has no crime; crime 4
    has no premise; case 4 is probable and case 5's patient age is Missing.
    """
    crime = spark.createDataFrame(
        [
            (1, ts("2019-11-05 00:00:00"), "PETTY THEFT", "North", "STREET"),
            (2, ts("2019-12-03 00:00:00"), "PETTY THEFT", "North", "DRIVEWAY"),
            (3, ts("2019-12-20 00:00:00"), "PETTY THEFT", "North", "SIDEWALK"),
            (4, ts("2020-01-10 00:00:00"), "SIMPLE ASSAULT", "North", None),
            (5, ts("2020-02-02 00:00:00"), "PETTY THEFT", "North", "SIDEWALK"),
            (6, ts("2020-02-14 00:00:00"), "SIMPLE ASSAULT", "North", "PATIO*"),
            (7, ts("2020-02-15 00:00:00"), "SIMPLE ASSAULT", "North", "PATIO"),
            (8, ts("2020-04-01 00:00:00"), "ASSAULT AND THEFT", "North", "STREET"),
            (9, ts("2020-04-09 00:00:00"), "ARSON", None, "STREET"),
            (10, ts("2023-01-31 10:00:00"), "VANDALISM", "South", "STREET"),
        ],
        CRIME_SCHEMA,
    )
    victim = spark.createDataFrame(
        [(1, 17, "B"), (2, 0, "W"), (2, 17, "H"), (3, None, None), (4, 65, "B"), (5, -1, "K"),
         (6, 70, "B"), (7, 99, "W"), (7, 64, "W"), (8, 5, "V"), (99, 30, "B")],
        VICTIM_SCHEMA,
    )
    covid_19 = spark.createDataFrame(
        [(1, d("2020-01-20"), "Laboratory-confirmed case"), (2, d("2020-02-03"), "Laboratory-confirmed case"),
         (3, d("2020-02-04"), "Laboratory-confirmed case"), (4, d("2020-02-05"), "Probable Case"),
         (5, d("2020-03-01"), "Laboratory-confirmed case")],
        CASE_SCHEMA,
    )
    patient = spark.createDataFrame(
        [(1, "18 to 49 years"), (2, "18 to 49 years"), (3, "18 to 49 years"), (4, "18 to 49 years"), (5, "Missing")],
        PATIENT_SCHEMA,
    )
    return {"crime": crime, "victim": victim, "covid_19": covid_19, "patient": patient}


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples of the given columns (all columns by default)."""
    cols = cols or tuple(df.columns)
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
