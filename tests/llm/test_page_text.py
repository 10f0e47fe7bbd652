"""Main text of pages: exact on invented pages in several layouts, none of which the training saw."""

from __future__ import annotations

import random
import tracemalloc

from monthwise.llm.page_text import blocks, main_text, train

EXTRAS = [
    "<aside class='sidebar'><h3>{0}</h3><ul><li>{1}</li></ul></aside>", '<form><label>{0}</label><input name="q"><p>{1}</p></form>',
    '<div class="cookie notice"><p>{0}</p></div>', '<section id="comments"><div class="comment"><p>{0}</p><p>{1}</p></div></section>',
]


def page(pick: random.Random, i: int) -> tuple[str, str]:
    text = lambda: " ".join(pick.choice(["the", "of", "river", "stone", "light", "été", "winter"]) for _ in range(pick.randrange(3, 50)))
    parts = [text() for _ in range(pick.randrange(1, 9))]
    extra = pick.choice(EXTRAS).format(text(), text())
    before, after = (extra, "") if i % 2 else ("", extra)
    body = "".join(f"<p>{p.replace(' ', '  ', 1)}<br>\n" for p in parts[1:])
    made = (
        f"<!DOCTYPE html><html><head><title>{text()}</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        f"{before}<article><h1>{parts[0]}</h1>{body}</article>{after}<!-- <p>no</p> --><footer>&copy; {text()}</footer></body></html>"
    )
    return made, "\n".join(parts)


def test_articles_are_extracted_exactly(spark):
    pick = random.Random(6)
    made = [page(pick, i) for i in range(240)]
    rows = [(i, h, "clash") for i, (h, _) in enumerate(made)] + [(900, None, None), (901, "", None), (902, "<nav>a</nav>", None)]
    result = main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    found = {r.page_id: r.text for r in result}
    assert all(r.n_chars == len(r.text) for r in result)
    assert found[900] == found[901] == ""
    assert sum(found[i] == text for i, (_, text) in enumerate(made)) >= 235
    assert main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_training_pages_come_from_the_whole_table(spark):
    pick = random.Random(7)
    plain = [f"<div><p>site {i}</p></div>" for i in range(1200)]  # no markup names their parts
    made = [page(pick, i) for i in range(60)]
    rows = list(enumerate(plain + [h for h, _ in made]))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, html string").coalesce(1)).collect()}
    assert sum(found[1200 + i] == text for i, (_, text) in enumerate(made)) >= 57


def test_pages_without_named_main_text(spark):
    rows = [(1, "<nav>menu</nav><div><p>one</p><p>two</p></div><footer>end</footer>"), (2, "<nav class='main'>menu</nav>")]
    result = main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert {r.page_id: r.text for r in result.collect()} == {1: "one\ntwo", 2: ""}


def test_training_uses_whole_pages():
    long = [(("body", "nav"), f"link {i}") for i in range(80)] + [(("body", "article", "p"), f"some longer words of the text {i}") for i in range(9)]
    assert [list(x) for x in train([long]).label([long])] == [[False] * 80 + [True] * 9]


def test_blocks():
    found = blocks("a < b &amp;&nbsp;c<p class='x y'>1<b>2</b>\n 3<p>4</div></p><style>p{}</style>5")
    assert found == [((), "a < b & c"), (("p", "x", "y"), "12 3"), (("p",), "4"), ((), "5")]


def test_one_long_page_among_small_ones_needs_little_memory():
    small = [(("body", "nav"), "a link"), (("body", "article", "p"), "some longer words of the text")]
    network, long = train([small], steps=2), small * 4000
    tracemalloc.start()
    labels = network.label([small] * 255 + [long])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in labels] == [2] * 255 + [8000] and peak < 100 << 20
