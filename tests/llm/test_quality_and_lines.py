"""Quality measures and shared-line removal against plain Python, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from monthwise.llm.line_dedup import drop_shared_lines
from monthwise.llm.quality_rules import ablation, passes, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[tuple]:
    pick = random.Random(9)
    lines = [" ".join(pick.choice(["Tree", "é#", "a", "b*", "sun"]) for _ in range(pick.randrange(0, 9))) for _ in range(25)]
    rows = [(i, "\n".join(pick.choice(["", "  "]) + pick.choice(lines) for _ in range(pick.randrange(1, 12)))) for i in range(60)]
    return rows + [(100, None), (101, ""), (102, "\n \n"), (None, "no id"), (3, "again")]


def measured(text: str | None) -> tuple:
    words, seen, doubled = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        doubled += line in seen and bool(WORD.search(line))
        seen.add(line)
    windows = [tuple(words[p : p + 8]) for p in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {q for p, w in enumerate(windows) if count[w] > 1 for q in range(p, p + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, len(repeated)


def test_measures_and_base_rules(spark):
    ledger = rule_ledger(spark.createDataFrame(texts(), "doc_id long, text string"))
    found = ledger.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", passes("base").alias("ok")).collect()
    assert len(found) == len(texts())
    for r in found:
        assert tuple(r)[2:7] == measured(r.text)
        assert r.ok == (r.n_words >= 20 and 100 * r.n_repeat_words <= 30 * r.n_words)
    short = ablation(ledger, "base").where("rule = 'too_short'").first()
    assert short.failed == sum(r.n_words < 20 for r in found)


def test_shared_lines_go_everywhere(spark):
    rows = texts()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    spread = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = sorted((str(i), "\n".join(x for x in (t or "").split("\n") if not key(x) or spread[key(x)] < 10)) for i, t in rows)
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), filter_bits=1 << 19).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == expected


def test_many_rows_without_an_id(spark):
    shared = [f"shared {i}" for i in range(10)]
    rows = [(None, "\n".join([*shared, f"own {i // 2}"])) for i in range(4000)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), filter_bits=1 << 19)
    assert sorted(r.text for r in found.collect()) == sorted(f"own {i // 2}" for i in range(4000))
    assert found.where("n_lines = 11 and n_dropped = 10").count() == 4000
