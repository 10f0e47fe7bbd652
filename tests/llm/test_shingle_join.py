"""Shingle groups against all pairs, on invented word sequences."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm.components import connected_components
from monthwise.llm.shingle_join import similar_documents


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def expected(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[p : p + size]) for p in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group = smallest_reachable(sets, links)
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def found(spark, rows, size, percent):
    result = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent, slot_bits=18)
    return sorted(tuple(r) for r in result.select("doc_id", "n_shingles", "component_id").collect())


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_large_groups_of_near_copies_and_chains(spark, size, percent):
    pick = random.Random(11)
    base, other = [[f"v{pick.randrange(400)}" for _ in range(200)] for _ in range(2)]
    rows = [(i, edited(pick, base, pick.randrange(9))) for i in range(150)]
    rows += [(200 + i, edited(pick, other[:90] + base[:60], pick.randrange(5))) for i in range(40)]
    drift = list(other)
    for i in range(40):  # every text is close to the next one, the ends are far apart
        for _ in range(2):
            drift[pick.randrange(200)] = f"d{pick.randrange(10**6)}"
        rows.append((300 + i, " ".join(drift)))
    rows += [(400, None), (401, ""), (402, " \n"), (403, "one two"), (404, "One  TWO"), (405, "one"), (406, "É x y z"), (407, "é x y z")]
    rows += [(500 + i, " ".join(f"u{pick.randrange(10**6)}" for _ in range(50))) for i in range(20)]
    assert found(spark, rows, size, percent) == expected(rows, size, percent)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=14), min_size=2, max_size=14))
def test_short_texts(spark, texts):
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert found(spark, rows, 2, 80) == expected(rows, 2, 80)


@pytest.mark.parametrize("percent", [50, 66, 67])
def test_small_sets_of_frequent_words(spark, percent):
    words = [f"{c}{i}" for i in range(12) for c in "abx"]
    rows = [(i, " ".join(words + [f"u{i}x{j}" for j in range(200)])) for i in range(20)]  # makes the words frequent
    rows += [(100 + 2 * i + j, text) for i in range(12) for j, text in enumerate((f"a{i} x{i} b{i}", f"a{i} b{i}"))]
    assert found(spark, rows, 1, percent) == expected(rows, 1, percent)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, "no copy of any other")]
    result = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), slot_bits=18)
    assert sorted(map(tuple, result.collect()), key=str) == [(7, 2, 7), (7, 2, 7), (None, 1, None), (None, 2, 7)]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string"), slot_bits=18).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(500, 500)]
    links += [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(60)]
    pick.shuffle(links)
    result = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in result.collect()} == smallest_reachable(nodes, links)
