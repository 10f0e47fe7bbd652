"""Backoff scores and chat renderings against plain Python, on invented rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from monthwise.llm.chat_perspectives import chat_perspectives
from monthwise.llm.language_model import backoff_scores


@pytest.mark.parametrize("block_bytes", [8_000_000, 2000, 300, 1])
def test_scores(spark, block_bytes):
    pick = random.Random(8)
    docs = {i: [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(pick.randrange(0, 90))] for i in range(60)}
    words = Counter(w for d in docs.values() for w in d)
    total = sum(words.values())
    pairs = Counter(p for d in docs.values() for p in zip(d, d[1:]))
    expected = {}
    for i, d in docs.items():
        own, own_pairs, score = Counter(d), Counter(zip(d, d[1:])), 0.0
        for before, w in zip([None, *d], d):
            others = pairs[before, w] - own_pairs[before, w]
            if others > 0:
                score += math.log(others / max(words[before] - own[before], 1))
            else:
                score += math.log(max(words[w] - own[w], 1) / total * (1 if before is None else 0.4))
        expected[i] = (len(d), score / len(d) if d else None)
    rows = [(i, " ".join(d)) for i, d in docs.items()] + [(900, None)]
    found = {r.doc_id: (r.n_words, r.score) for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes).collect()}
    assert found.pop(900) == (0, None) and found.keys() == expected.keys()
    for i, (n, score) in expected.items():
        assert found[i] == (n, score if score is None else pytest.approx(score))


def test_scores_of_repeated_rows(spark):
    """Repeated rows know each other; rows that share an id, or have none, give one sum."""
    rows = [(1, "a b a")] * 3 + [(2, "a b"), (2, "c"), (None, "b a"), (None, None), (3, " \n")]
    found = {r.doc_id: (r.n_words, r.score) for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    # 14 words: a 8, b 5, c 1; a-b 4, b-a 4.
    one = math.log(6 / 14) + math.log(3 / 6) + math.log(3 / 4)
    two = math.log(7 / 14) + math.log(3 / 7) + math.log(1 / 14)
    none = math.log(4 / 14) + math.log(3 / 4)
    assert found == {1: (9, pytest.approx(one / 3)), 2: (3, pytest.approx(two / 3)), None: (2, pytest.approx(none / 2)), 3: (0, None)}


def test_scores_of_nothing(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_participant_is_the_assistant_once(spark):
    rows = [  # invented chat turns
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (1, 4, "ann", "Bye"),
        (2, 0, "system", "alone"), (3, None, "ann", "late"), (3, 300, None, "who?"), (None, 0, "ann", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.participant, r.part): r for r in chat_perspectives(turns, part_turns=256).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "cy", 0), (3, "ann", None), (3, "ann", 1), (None, "ann", 0)}
    ann = found[1, "ann", 0]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é<|im_end|>\n<|im_start|>user name=bob\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    said = lambda r: [r.text[s.start : s.start + s.length] for s in r.learned]
    assert said(ann) == ["Hi é<|im_end|>\n", "Bye<|im_end|>\n"] and said(found[1, "bob", 0]) == ["Hello<|im_end|>\n"]
    assert found[3, "ann", 1].text == "<|im_start|>user\nwho?<|im_end|>\n" and said(found[3, "ann", 1]) == []
    late = next(r for r in chat_perspectives(turns).collect() if r.conv_id == 3)
    assert (late.part, late.n_turns) == (0, 2) and late.text.endswith("<|im_start|>assistant\nlate<|im_end|>\n") and said(late) == ["late<|im_end|>\n"]
    assert chat_perspectives(turns.limit(0)).count() == 0


def test_long_dialogues_stay_whole(spark):
    pick = random.Random(3)
    # Invented turns; some are repeated as they are.
    rows = [(7, i, pick.choice(["ann", "bob", "system", None]), pick.choice(["yes", "no é", "", None])) for i in range(5000)]
    rows += rows[::50]
    order = sorted(rows, key=lambda r: (r[1], r[2] or "", r[3] or ""))
    found = chat_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.participant for r in found) == ["ann", "bob"]
    for r in found:
        text, spans = "", []
        for _, _, role, words in order:
            kind = "assistant" if role == r.participant else "system" if role == "system" else f"user name={role}" if role else "user"
            text += f"<|im_start|>{kind}\n"
            body = (words or "") + "<|im_end|>\n"
            if role == r.participant:
                spans.append((len(text), len(body)))
            text += body
        assert (r.part, r.n_turns, r.text, [tuple(s) for s in r.learned]) == (0, len(rows), text, spans)
