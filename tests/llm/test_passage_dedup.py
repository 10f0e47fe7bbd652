"""Passage removal against a brute-force version on invented word sequences."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm.passage_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def expected(rows: list[tuple], size: int) -> list[tuple]:
    split = [(i if i is not None else float("inf"), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    first: dict[tuple, float] = {}
    for i, words in split:
        for p in range(len(words) - size + 1):
            key = tuple(words[p : p + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, words), row in zip(split, rows):
        gone = {q for p in range(len(words) - size + 1) if first[tuple(words[p : p + size])] < i for q in range(p, p + size)}
        out.append((row[0], " ".join(w for q, w in enumerate(words) if q not in gone), len(words), len(gone)))
    return sorted(out, key=str)


def compare(spark, rows: list[tuple], size: int) -> None:
    result = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), size, slot_bits=18)
    assert result.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted((tuple(r) for r in result.collect()), key=str) == expected(rows, size)


def test_copies_passages_and_odd_rows(spark):
    pick = random.Random(5)
    word = lambda: pick.choice("a b c d e f g é ü 0".split()) + str(pick.randrange(60))
    text = lambda n: [word() for _ in range(n)]
    shared, long = text(130), text(700)
    rows = [(i, " ".join(text(40) + shared[i : 60 + 3 * i] + text(30)), None) for i in range(20)]
    rows += [(100 + i, "\n".join(long[i * 7 :]), "clash") for i in range(6)]
    rows += [(7_000, "x " * 900, None), (7_001, "x " * 60, None), (3, " ".join(shared), None), (None, " ".join(long), None)]
    rows += [(8_000, None, None), (8_001, "", None), (8_002, " \t ", None), (100, rows[20][1], "clash")]
    for size in (50, 9):
        compare(spark, rows, size)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.lists(st.sampled_from("ab"), max_size=40)), min_size=1, max_size=8), st.integers(2, 7))
def test_repetitive_texts(spark, docs, size):
    compare(spark, [(i, " ".join(words), None) for i, words in docs], size)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA), slot_bits=18).count() == 0


def test_extra_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "kept")], "doc_id long, text string, start int, doc string")
    assert [tuple(r) for r in drop_repeated_passages(docs, 2, slot_bits=18).drop("n_words", "n_removed").collect()] == [(1, "a b c", 5, "kept")]
