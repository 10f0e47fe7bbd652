"""Languages of texts in invented languages: held-out accuracy, shares of mixed texts and odd rows."""

from __future__ import annotations

import random

import pytest

from monthwise.llm.language_mix import language_shares, learn_languages

# Syllables of four made-up languages; some are shared.
SYLLABLES = {
    "aa": "ka lo mi ta re so en".split(), "bb": "sch ung ver ten ich ka en".split(),
    "cc": "eau oir é que lo re ment".split(), "dd": "ция но ста ко ра ми".split(),
}


def text(pick: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(3)
    rows = [(text(pick, lang, 40), lang) for lang in SYLLABLES for _ in range(60)]
    return learn_languages(spark.createDataFrame(rows + [(None, "aa"), ("12 !", None), ("", "bb")], "text string, lang string"))


def judged(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r for r in language_shares(docs, model).orderBy("doc_id").collect()]


def test_held_out_texts(spark, model):
    pick = random.Random(5)
    truth = [pick.choice(list(SYLLABLES)) for _ in range(400)]
    found = judged(spark, model, [text(pick, lang, pick.randrange(6, 60)) for lang in truth])
    assert sum(r.lang_pred == lang for r, lang in zip(found, truth)) >= 396
    assert sum(len(r.languages) == 1 for r in found) >= 380
    assert all(0 < r.score <= 1 for r in found)


def test_shares_of_mixed_texts(spark, model):
    pick = random.Random(6)
    mixed = [text(pick, "aa", 70) + "\n" + text(pick, "dd", 30) for _ in range(20)]
    mixed += [text(pick, "bb", 100) + " " + text(pick, "cc", 60) + " " + text(pick, "aa", 40) for _ in range(20)]
    for i, r in enumerate(judged(spark, model, mixed)):
        truth = {"aa": 0.7, "dd": 0.3} if i < 20 else {"bb": 0.5, "cc": 0.3, "aa": 0.2}
        assert {x.lang for x in r.languages} == set(truth)
        assert all(abs(x.share - truth[x.lang]) < 0.1 for x in r.languages)
        assert abs(sum(x.share for x in r.languages) - 1) < 1e-6


def test_texts_without_a_language(spark, model):
    found = judged(spark, model, [None, "", " \n", "12 -- 4!", "KALOMI 7"])
    assert [(r.lang_pred, r.score, r.languages) for r in found[:4]] == [("und", 0.0, [])] * 4
    assert found[4].lang_pred == "aa"


def test_nothing_to_learn_from_and_taken_names(spark):
    empty = learn_languages(spark.createDataFrame([(None, "aa"), ("some text", None)], "text string, lang string"))
    docs = spark.createDataFrame([("some text", 5)], "text string, score int")
    found = language_shares(docs, empty)
    assert found.columns == ["text", "languages", "lang_pred", "score"]
    assert [tuple(r) for r in found.collect()] == [("some text", [], "und", 0.0)]
    assert language_shares(docs.limit(0), empty).collect() == []
