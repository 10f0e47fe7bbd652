"""Trend breaks against trying every way to cut, and the pages against the single reports."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from monthwise.plans import jobs
from monthwise.plans.effects import trend_segments


def every_cut(counts: np.ndarray) -> list[tuple[int, int]]:
    """Best stretches among all ways to cut a short series."""
    n = len(counts)
    t = np.arange(n)
    terms = np.column_stack([t % 12 == m for m in range(12)] + [t]).astype(float)
    levels = np.linalg.lstsq(terms, counts, rcond=None)[0][:12]
    z = counts - levels[t % 12] + levels.mean()
    price = 4 * np.log(n) * max(np.mean(np.diff(z) ** 2) / 2, 1)

    def miss(a, b):
        return np.sum((z[a:b] - np.polyval(np.polyfit(t[a:b], z[a:b], 1), t[a:b])) ** 2)

    ways = [(0, *cuts, n) for k in range(4) for cuts in combinations(range(3, n - 2), k)]
    ways = [w for w in ways if min(np.diff(w)) >= 3]
    best = min(ways, key=lambda w: sum(miss(a, b) for a, b in zip(w, w[1:])) + price * (len(w) - 2))
    return [(a, b - 1) for a, b in zip(best, best[1:])]


def test_best_of_all_cuts():
    numbers = np.random.default_rng(2)
    for jump in (0, 30, 60):
        counts = numbers.poisson(50, 30).astype(float)
        counts[11:19] += jump
        assert [(a, b) for a, b, _, _ in trend_segments(counts)] == every_cut(counts)


def test_a_break_is_found_where_it_is():
    t = np.arange(157)
    counts = 1000 + 50 * (t % 12) - 3.0 * t * (t < 122) + 400 * (t >= 122) + np.random.default_rng(3).normal(0, 8, 157)
    segments = trend_segments(counts)
    assert (122 in [a for a, _, _, _ in segments]) and len(segments) <= 4


def test_breaks_cover_all_months(spark, data_dir):
    found = jobs.crime_trend_breaks(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    for _, rows in found.groupby("crime_code_description", dropna=False):
        months = sum((b.year - a.year) * 12 + b.month - a.month + 1 for a, b in zip(rows.first_month, rows.last_month))
        assert months == 157 and rows.crimes.sum() > 0


def test_pages_hold_the_single_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pages = jobs.publish_trend_pages(spark, folder).collect()
    by = {(r.page, r.selection, r.series): (r.position, [tuple(p) for p in r.points]) for r in pages}
    assert len(by) == len(pages)

    def same(page, report, name):
        expected = {(page, None, r[name]): [(m, None if v is None else float(v)) for m, v in r.points] for r in report}
        assert {k: v[1] for k, v in by.items() if k[0] == page} == expected

    same("trends", jobs.crime_trend_report(spark, folder).collect(), "crime_code_description")
    same("ages", jobs.age_group_change_report(spark, folder).collect(), "series")
    same("areas", jobs.area_change_report(spark, folder).collect(), "area_name")
    same("premises", jobs.premise_covid_change_report(spark, folder).collect(), "series")
    choices = [r.crime_code_description for r in jobs.crime_description_options(spark, folder).collect() if r.crime_code_description is not None]
    assert {s for p, s, _ in by if p == "demographics"} == set(choices)
    default = jobs.descent_share_report(spark, folder).collect()
    first = min(jobs.crime_description_options(spark, folder).collect(), key=lambda r: r.position).crime_code_description
    for r in default:
        assert [v for _, v in by["demographics", first, r.series][1]] == pytest.approx([p.share for p in r.points])
    for page, selection in {(p, s) for p, s, _ in by}:
        names = sorted((v[0], k[2]) for k, v in by.items() if k[:2] == (page, selection))
        assert [n for n, _ in names] == list(range(1, len(names) + 1))
        if page in ("trends", "areas"):
            assert [n for _, n in names] == sorted(n for _, n in names)
