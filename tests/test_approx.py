"""Estimates against exact answers computed by brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from monthwise.plans import areas, demographics
from monthwise.sources.tables import scan_table


def test_distinct_crimes_within_stated_error(spark, data_dir):
    crime = scan_table(spark, os.path.join(data_dir, "sf0.01"), "crime")
    est = {(r[0], r[1]): r[2] for r in areas.approx_distinct_crimes_by_month(crime).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in crime.filter(F.col("date_").isNotNull())
        .groupBy("area_name", F.trunc("date_", "MM"))
        .agg(F.countDistinct("crime_id"))
        .collect()
    }
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(est.values()) >= 1


def test_age_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.01")
    crime, victim = scan_table(spark, folder, "crime"), scan_table(spark, folder, "victim")
    out = {r["crime_code_description"]: r for r in demographics.approx_victim_age_quantiles(crime, victim).collect()}
    by_id = defaultdict(list)
    for r in crime.filter(F.col("crime_code_description").isNotNull()).select("crime_id", "crime_code_description").collect():
        by_id[r[0]].append(r[1])
    ages = defaultdict(list)
    for r in victim.filter(F.col("age").isNotNull() & (F.col("age") >= 0)).select("victim_of", "age").collect():
        for desc in by_id.get(r[0], []):
            ages[desc].append(r[1])
    assert set(out) == set(ages)
    for desc, values in ages.items():
        values.sort()
        n = len(values)
        assert out[desc]["victims"] == n
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "median_age"), (0.9, "p90_age")):
            target = math.ceil(q * n)
            allowed = set(values[max(0, target - 1 - slack): target + slack])
            assert out[desc][col] in allowed
