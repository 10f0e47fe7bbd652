"""Main text of web pages, chosen block by block by a recurrent labeller.

A page becomes the sequence of its text blocks. Each block is described by its tag path and its words,
both hashed into short vectors, and a bidirectional LSTM labels every block in view of the whole page.
The network is trained on pages whose markup names their parts (``article``, ``nav``, ``footer``, ...). In
training, these pages get further parts and other names for their containers, so that it also learns other layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import hashed, slices, split_words

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 24, 16
TRAINING_PAGES = 200
STEPS = 150
# Blocks that are labelled at a time, with those that fill shorter pages up; a longer page is labelled alone.
BATCH_BLOCKS = 1 << 15

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset("article main post content entry story".split())
OTHER = frozenset("nav header footer aside form ad ads advert sidebar menu notice cookie banner comments comment promo related".split())

Block = tuple[tuple[str, ...], str]


def main_text(pages: DataFrame, page_html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``: the main text and its number of characters.

    Blocks are joined by a newline; white space inside a block is one space. Existing columns of
    those names are replaced. Null and empty pages, and pages without main text, have an empty text. Repeated rows
    are judged alike, and an empty table gives an empty result. Pages are read whole. The network is trained
    on up to :data:`TRAINING_PAGES` pages from the whole table whose markup names their main text, then labels all of them. If no
    page has such markup, all blocks outside navigation, footers and the like are main text.
    """
    spark = pages.sparkSession
    network = spark.sparkContext.broadcast(train(_training_pages(pages, page_html)))
    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    source = pages.select(F.struct(*others).alias("row"), F.coalesce(page_html, F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [blocks(x) for x in batch.column("html").to_pylist()]
            labels = network.value.label(found)
            texts = pa.array(["\n".join(t for (_, t), keep in zip(b, own) if keep) for b, own in zip(found, labels)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    shape = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(extract, f"row {shape}, text string").select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def _training_pages(pages: DataFrame, page_html: str) -> list[list[Block]]:
    """Distinct pages whose markup names their main text, drawn by hash so that every part of the table has its share."""
    place = F.shiftrightunsigned(F.xxhash64(page_html), 11)
    texts = pages.where(F.length(page_html) > 0).select(place.alias("place"), F.col(page_html).alias("html"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(_is_main(path) for path, _ in blocks(x)) for x in batch.column("html").to_pylist()], pa.bool_()))

    share = 4 * TRAINING_PAGES / max(pages.count(), 1)
    while True:
        drawn = texts.where(F.col("place") < int(min(share, 1) * 2**53)).groupBy("place").agg(F.first("html").alias("html"))
        found = drawn.mapInArrow(named, "place long, html string").orderBy("place").limit(TRAINING_PAGES).collect()
        if len(found) == TRAINING_PAGES or share >= 1:
            return [blocks(row.html) for row in found]
        share *= 8


def _is_main(path: tuple[str, ...]) -> bool:
    return bool(MAIN & set(path)) and not OTHER & set(path)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, each with the tags and names that it lies in."""
    found: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    words: list[str] = []

    def close() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            found.append((tuple(n for _, names in path for n in names), text))
        words.clear()

    for piece in _PIECE.finditer(page):
        tag = piece[3]
        if tag is None:
            if piece[1] is None and (piece[0][0] != "<" or len(piece[0]) == 1):
                words.append(piece[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        close()
        if piece[2]:
            if any(name == tag for name, _ in path):
                while path.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if path and tag == path[-1][0] and tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
                path.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(piece[4])) if "=" in piece[4] else ""
            path.append((tag, (tag, *re.split(r"[\s_-]+", names.lower().strip())) if names else (tag,)))
    close()
    return found


@lru_cache(maxsize=100_000)
def _path_slots(names: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({crc32(n.encode()) % PATH_SIZE for n in names})


def features(pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, one row per block: its hashed path, its hashed words, its length and its place."""
    texts = pa.array([text for page in pages for _, text in page], pa.string())
    words = split_words(texts)
    slots = (hashed(words.vocabulary) % np.uint64(WORD_SIZE)).astype(np.int64)[words.ids]
    counts = np.bincount(words.rows * WORD_SIZE + slots, minlength=len(texts) * WORD_SIZE).reshape(-1, WORD_SIZE)
    x = np.zeros((len(texts), PATH_SIZE + WORD_SIZE + 2), np.float32)
    paths = [_path_slots(path) for page in pages for path, _ in page]
    x[np.repeat(np.arange(len(texts)), [len(p) for p in paths]), [slot for p in paths for slot in p]] = 1
    x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    x[:, -2] = np.log1p(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) / 8
    x[:, -1] = np.concatenate([np.arange(len(page)) / max(len(page), 1) for page in pages])
    return np.split(x, np.cumsum([len(page) for page in pages])[:-1])


@dataclass
class Labeller:
    """Weights of the two directions and of the output; without any, only the names of containers decide."""

    weights: dict[str, np.ndarray]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        if not self.weights:
            return [np.array([not OTHER & set(path) for path, _ in page], bool) for page in pages]
        out: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: -len(pages[i]))
        while order:
            fitting = max(1, BATCH_BLOCKS // len(pages[order[0]]))
            chosen, order = order[:fitting], order[fitting:]
            x, mask = _padded(features([pages[i] for i in chosen]))
            scores = self.forward(x, mask, learning=False)[0]
            for i, row in zip(chosen, scores.T):
                out[i] = row[: len(pages[i])] > 0
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray, learning: bool = True) -> tuple[np.ndarray, list]:
        sides = [_lstm(x, mask, self.weights[k], k == "back", learning) for k in ("ahead", "back")]
        hidden = np.concatenate([s[0] for s in sides], 2)
        return hidden @ self.weights["out"][:-1] + self.weights["out"][-1], [hidden, sides]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((longest, len(pages), 1), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i], mask[: len(p), i] = p, 1
    return x, mask


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, backward: bool, learning: bool) -> tuple[np.ndarray, list]:
    """Hidden states of all steps, and when learning what their gradient needs.

    ``w`` stacks the input's, the state's and the bias weights.
    """
    size = x.shape[2]
    given = x @ w[:size] + w[-1]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, memory = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x))[:: -1 if backward else 1]:
        z = given[t] + h @ w[size:-1]
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, 1)
        cell = (f * c + i * new) * mask[t]
        squashed = np.tanh(cell)
        if learning:
            memory.append((t, h, c, i, f, o, new, squashed))
        h, c = o * squashed * mask[t], cell
        states[t] = h
    return states, memory


def _lstm_gradient(x: np.ndarray, mask: np.ndarray, w: np.ndarray, memory: list, above: np.ndarray) -> np.ndarray:
    size = x.shape[2]
    grad = np.zeros_like(w)
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t, h, c, i, f, o, new, squashed in reversed(memory):
        dh = (dh + above[t]) * mask[t]
        dcell = (dc + dh * o * (1 - squashed**2)) * mask[t]
        dz = np.concatenate((dcell * new * i * (1 - i), dcell * c * f * (1 - f), dh * squashed * o * (1 - o), dcell * i * (1 - new**2)), 1)
        grad[:size] += x[t].T @ dz
        grad[size:-1] += h.T @ dz
        grad[-1] += dz.sum(0)
        dh, dc = dz @ w[size:-1].T, dcell * f
    return grad


def train(pages: list[list[Block]], steps: int = STEPS) -> Labeller:
    """A labeller fitted to those pages whose markup names their main text; without weights if there are none."""
    named = [p for p in pages if any(_is_main(path) for path, _ in p)]
    if not named:
        return Labeller({})
    pick, numbers = random.Random(1), np.random.default_rng(1)
    size = PATH_SIZE + WORD_SIZE + 2
    weights = {k: numbers.normal(0, 0.1, (size + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for k in ("ahead", "back")}
    weights["out"] = numbers.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)
    network = Labeller(weights)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, steps + 1):
        made = [_varied(pick.choice(named), pick) for _ in range(32)]
        x, mask = _padded(features([[b for b, _ in p] for p in made]))
        truth = np.zeros(mask.shape[:2], np.float32)
        for i, p in enumerate(made):
            truth[: len(p), i] = [own for _, own in p]
        scores, (hidden, sides) = network.forward(x, mask)
        error = (_sigmoid(scores) - truth) * mask[:, :, 0] / mask.sum()
        grads = {"out": np.append(np.tensordot(error, hidden, ([0, 1], [0, 1])), error.sum())}
        above = error[:, :, None] * weights["out"][:-1]
        for k, (_, memory), part in zip(("ahead", "back"), sides, (above[:, :, :HIDDEN], above[:, :, HIDDEN:])):
            grads[k] = _lstm_gradient(x, mask, weights[k], memory, part)
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            weights[k] -= (0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def _varied(page: list[Block], pick: random.Random) -> list[tuple[Block, bool]]:
    """A page with its labels, some of its containers renamed and parts of other kinds added."""
    body = pick.choice(("article", "article", "main", "div content", "div post", "section story", "div entry")).split()
    out: list[tuple[Block, bool]] = []
    for path, text in page:
        renamed = tuple(n for p in path for n in (body if p == "article" else [p]))
        out.append(((renamed, text), _is_main(path)))
    texts = [t for _, t in page]
    first = next((i for i, (_, own) in enumerate(out) if own), 0)
    last = next((i for i in range(len(out), 0, -1) if out[i - 1][1]), 0)
    for _ in range(pick.randrange(4)):
        kind = pick.choice(sorted(OTHER))
        path = ("html", "body", *(body if pick.random() < 0.3 else ()), *((kind,) if kind in ("nav", "header", "footer", "aside", "form") else (pick.choice(("div", "section")), kind)))
        added = [((*path, pick.choice(("p", "li", "div", "h3"))), pick.choice(texts)) for _ in range(pick.randrange(1, 4))]
        at = pick.choice((0, first, last, len(out), pick.randint(first, last)))
        out[at:at] = [(b, False) for b in added]
    return out
