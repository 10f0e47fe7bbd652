"""Leaks planted in invented texts are found, other texts are left alone."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from monthwise.llm.benchmark_leaks import benchmark_leaks


def test_planted_items(spark):
    pick = random.Random(4)
    text = lambda n: [f"{pick.choice('abcdefgh')}{int(pick.paretovariate(0.4)) % 3000}" for _ in range(n)]
    items = [text(pick.randrange(16, 60)) for _ in range(90)]
    docs, planted = [], set()
    for i in range(120):
        words = text(pick.randrange(5, 900))
        if i % 3 == 0:
            item = pick.randrange(90)
            at = pick.randrange(len(words))
            words[at:at] = items[item]
            planted.add((i, item))
        if i % 3 == 1:  # a question without its answer is no leak
            item = items[pick.randrange(90)]
            words += item[: len(item) // 2]
        docs.append((i, " \n".join(words).upper()))
    docs += [(500, None), (501, ""), (502, " \t"), (0, docs[0][1]), (None, "a1 a1")]
    rows = [(i, " ".join(x)) for i, x in enumerate(items)] + [(900, None), (901, ""), (0, " ".join(items[0]))]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    for index_items in (2048, 30):
        found = [(r.doc_id, r.item_id) for r in benchmark_leaks(*tables, index_items=index_items).collect()]
        assert len(found) == len(set(found)) and set(found) == planted
    assert benchmark_leaks(tables[0], tables[1].limit(0)).count() == 0
    assert benchmark_leaks(tables[0].limit(0), tables[1]).count() == 0


def test_scores_do_not_depend_on_the_index_size(spark):
    pick = random.Random(5)
    items = [[f"{pick.choice('abc')}{int(pick.paretovariate(0.5)) % 500}" for _ in range(pick.randrange(20, 50))] for _ in range(60)]
    docs = [(i, " ".join(item[3:])) for i, item in enumerate(items)]  # copied in part
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    whole, split = ({(r.doc_id, r.item_id): r.score for r in benchmark_leaks(*tables, index_items=n).collect()} for n in (2048, 9))
    assert len(whole) > 30 and split == pytest.approx(whole)


def test_scores_equal_plain_bm25(spark):
    pick = random.Random(6)
    draw = lambda n: [f"{pick.choice('ab')}{int(pick.paretovariate(0.5)) % 200}" for _ in range(n)]
    items = [draw(pick.randrange(12, 40)) for _ in range(70)]
    docs = []
    for _ in range(80):  # items copied with some of their words replaced, between other words
        copied = [w if pick.random() > 0.08 else "other" for w in pick.choice(items)]
        docs.append(draw(pick.randrange(0, 150)) + copied + draw(pick.randrange(0, 150)))
    held = Counter(w for item in items for w in set(item))
    mean, longest = sum(map(len, items)) / len(items), max(map(len, items))
    idf = {w: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    weights = [{w: idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, n in Counter(item).items()} for item in items]
    windows = lambda words: [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    share = lambda part, passage: sum(w in passage for w in windows(part)) / len(windows(part))
    expected = {}
    for d, words in enumerate(docs):
        for start in range(0, max(1, len(words) - longest), longest):
            passage = words[start : start + 2 * longest]
            own, own_windows = set(passage), set(windows(passage))
            for i, (item, weight) in enumerate(zip(items, weights)):
                score = sum(x for w, x in weight.items() if w in own) / sum(weight.values())
                cut = len(item) - round(len(item) / 4)
                if score >= 0.6 and min(share(item[:cut], own_windows), share(item[cut:], own_windows)) >= 0.6:
                    expected[d, i] = max(score, expected.get((d, i), 0))
    tables = [spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(t)], f"{c} long, text string") for t, c in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks(*tables).collect()}
    assert len(expected) > 20 and found == pytest.approx(expected)
