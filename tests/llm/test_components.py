"""Components of random links against a plain search."""

from __future__ import annotations

import random

import pytest

from monthwise.llm import components


def searched(links: list[tuple[int, int]]) -> dict[int, int]:
    beside: dict[int, set[int]] = {}
    for a, b in links:
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for node in sorted(beside):
        reached = [] if node in found else [node]
        while reached:
            x = reached.pop()
            if x not in found:
                found[x] = node
                reached += beside[x]
    return found


@pytest.mark.parametrize("parts", [1, 40])
def test_same_as_a_search(spark, parts):
    pick = random.Random(parts)
    links = [(i, i + 1) for i in range(-300, 300) if i % 50] + [(pick.randrange(10**6), pick.randrange(10**6)) for _ in range(200)]
    links += [(pick.randrange(1000, 1100), pick.randrange(1000, 1100)) for _ in range(60)] + [(7777, 7777), links[0]]
    pick.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(parts)).collect()
    assert {r.node: r.component for r in found} == searched(links) and len(found) == len(searched(links))


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
