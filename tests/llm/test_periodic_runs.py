"""Runs of repeated words against a comparison of every text with itself, on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm.periodic_runs import _restored, _transformed, collapse_runs, find_runs
from monthwise.llm.words import split_words


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by trying all periods from the smallest."""
    codes = np.unique(words, return_inverse=True)[1] if words else np.empty(0, int)
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = np.concatenate(([False], codes[:-period] == codes[period:], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            length = end - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str]:
    pick = random.Random(12)
    rows = [" ".join(pick.choices("ab", k=pick.randrange(60))) for _ in range(150)]
    rows += [" ".join(pick.choices("abcdefgh", k=pick.randrange(20)) * pick.randrange(1, 9)) for _ in range(60)]
    for size in (37, 90, 250):  # long periods between other words, cut anywhere
        part = [str(pick.randrange(400)) for _ in range(size)]
        rows.append(" ".join(["x", "y"] + (part * 4)[: int(2.3 * size)] + ["z"] + part))
    return rows + ["a " * 3000, "a " * 900 + "b" + " a" * 900, "", " \n", "one"]


def found_in(rows: list[str]) -> list[list[tuple[int, int, int]]]:
    words = split_words(pa.array(rows))
    runs = find_runs(words)
    row = words.rows[runs.start]
    found = [[] for _ in rows]
    for r, start, length, period in zip(row, runs.start - words.bounds[:-1][row], runs.length, runs.period):
        found[r].append((int(start), int(length), int(period)))
    return found


def test_all_runs_are_found():
    assert found_in(texts()) == [runs_of(t.split()) for t in texts()]


def test_sequence_that_deceives_hashes():
    # The Thue-Morse sequence gives equal polynomial hashes for stretches that differ.
    row = ["ab"[bin(i).count("1") % 2] for i in range(1 << 13)]
    assert found_in([" ".join(row + row[5:3000])]) == [runs_of(row + row[5:3000])]


def test_transform_and_back():
    rows = np.random.default_rng(1).integers(0, 2013265921, (3, 64)).astype(np.uint64)
    assert (_restored(_transformed(rows)) == rows).all()


def test_collapsed_texts(spark):
    rows = [(i, t, "taken name") for i, t in enumerate(texts())] + [(None, None, None), (1, "a b " * 9, None), (1, "a b " * 9, None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    assert found.columns == ["doc_id", "text", "n_words", "runs"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    expected = sorted((str(i), collapsed(w), len(w), runs_of(w)) for (i, _, _), w in zip(rows, words))
    assert sorted((str(r.doc_id), r.text, r.n_words, [tuple(x) for x in r.runs]) for r in found.collect()) == expected
    assert found.limit(0).collect() == []


@pytest.mark.parametrize("columns", ["text string", "text string, _ int"])
def test_few_columns_and_no_rows(spark, columns):
    assert collapse_runs(spark.createDataFrame([], columns)).collect() == []
