"""Removal of word passages that an earlier document already has.

A passage counts as repeated when a window of ``min_words`` consecutive words also starts in a
document with a smaller id. Lengths are doubled level by level: windows of half the length are looked at
first, and only where such a window is found in more than one document are windows of the
full length compared. From every full window just one half window is taken, the one with the
smallest hash, so equal full windows always meet under the same half window, and only about one
position in ``min_words / 4`` is sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.key_classes import SLOT_BITS, key_classes
from monthwise.llm.stages import stage
from monthwise.llm.words import STEP, Words, mixed, slices, split_words, window_hashes

MIN_WORDS = 50
_STEP_BACK = pow(STEP, -1, 1 << 64)


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """``docs`` with a ``text`` that lacks words of passages found in documents with a smaller id.

    Needs ``doc_id`` (long) and ``text``; other columns pass through, except that ``n_words``
    (before) and ``n_removed`` are replaced. The kept words are joined by one space. Windows are
    judged on the input, not on what is left, and compared by 64-bit hashes.

    A null or empty text has no words and comes back empty. A null id counts as larger than
    all others. Rows with the same id do not remove each other's words, so repeated rows stay
    equal. An empty table gives an empty result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    half = min_words // 2
    last_id = F.lit((1 << 63) - 1)
    keyed = docs.withColumns({"_text_key": F.xxhash64("text"), "_order": F.coalesce("doc_id", last_id)})
    texts = keyed.select("_order", "_text_key", "text")

    def half_windows(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for part in slices(iter([batch])):
            words = split_words(part.column("text"))
            runs = _Runs(words, min_words, half)
            found.append(np.unique(np.stack((runs.rows.astype(np.uint64), runs.keys), 1), axis=0)[:, 1])
        return np.concatenate(found)

    send = texts.sparkSession.sparkContext.broadcast
    halves = send(key_classes(texts.select("text"), half_windows, slot_bits=slot_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = _Runs(split_words(batch.column("text")), min_words, half)
            again = np.flatnonzero(halves.value.repeated(runs.keys))
            kept = [batch.column(c).take(pa.array(runs.rows[again])) for c in ("_order", "_text_key")]
            numbers = [pa.array(x[again].view(np.int64)) for x in (runs.keys, runs.spans())]
            places = [pa.array(x[again], pa.int32()) for x in (runs.in_text, runs.sizes)]
            yield pa.RecordBatch.from_arrays([*kept, *numbers, *places], ["doc", "text_key", "half", "span", "start", "starts"])

    kind = "doc long, text_key long, half long, span long, start int, starts int"
    found = stage(texts.mapInArrow(candidates, kind), "repeated-half-windows")
    spans = stage(found.groupBy("half", "span").agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "spans")
    # A span that an earlier document has as a whole is settled. Of spans with the same half window, the
    # first document's are compared window by window.
    whole = found.join(spans.where("first < last").select("span", "first", "half"), ["half", "span"]).where("doc > first").select(
        "doc", "text_key", "start", "starts"
    )
    several = spans.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unsettled = spans.join(several, "half").select("span", "first")
    chosen = send(key_classes(unsettled, _twice, slot_bits=max(slot_bits - 2, 16)))

    def full_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of the chosen spans, with their texts and their starts."""
        runs = _Runs(split_words(batch.column("text")), min_words, half)
        doc = batch.column("_order").to_numpy(zero_copy_only=False).view(np.uint64)
        name = _span_name(runs.spans(), doc[runs.rows])
        return runs.windows(np.flatnonzero(halves.value.repeated(runs.keys) & chosen.value.repeated(name)))

    def window_keys(batch: pa.RecordBatch) -> np.ndarray:
        parts = [full_windows(part)[:2] for part in slices(iter([batch]))]
        pairs = [np.unique(np.stack((keys, rows.astype(np.uint64)), 1), axis=0)[:, 0] for keys, rows in parts]
        return np.concatenate(pairs) if pairs else np.empty(0, np.uint64)

    again = send(key_classes(texts, window_keys, slot_bits=max(slot_bits - 2, 16)))

    def repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, rows, start = full_windows(batch)
            seen = again.value.repeated(keys)
            kept = [batch.column(c).take(pa.array(rows[seen])) for c in ("_order", "_text_key")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(start[seen], pa.int32()), pa.array(keys[seen].view(np.int64))], ["doc", "text_key", "start", "window"]
            )

    windows = stage(texts.mapInArrow(repeated_windows, "doc long, text_key long, start int, window long"), "repeated-windows")
    earliest = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    single = windows.join(earliest, "window").where("doc > first").select("doc", "text_key", "start", F.lit(1).alias("starts"))
    covers = whole.union(single).groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "starts")).alias("covers"))

    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    joined = keyed.select("_order", "_text_key", "text", F.struct(*others).alias("row")).join(
        covers, (F.col("_order") == F.col("doc")) & (F.col("_text_key") == F.col("text_key")), "left"
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, total, removed = _without(batch.column("text"), batch.column("covers"), min_words)
            yield pa.RecordBatch.from_arrays([batch.column("row"), text, total, removed], ["row", "text", "n_words", "n_removed"])

    shape = joined.schema["row"].dataType.simpleString()
    cleaned = joined.select("row", "text", "covers").mapInArrow(clean, f"row {shape}, text string, n_words long, n_removed long")
    order = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in order], "n_words", "n_removed")


class _Runs:
    """Neighbouring full windows that share their smallest half window, as runs of starts.

    ``keys`` holds each run's half-window hash, ``starts`` and ``sizes`` its first start and number of
    starts, ``rows`` its text and ``in_text`` the first start counted from the text's beginning.
    """

    LONGEST = 64

    def __init__(self, words: Words, min_words: int, half: int) -> None:
        self.min_words, self.hashes = min_words, words.hashes()
        halves = mixed(window_hashes(self.hashes, half))
        smallest = _sliding_minimum(halves, min_words - half + 1)
        start = np.flatnonzero(np.arange(len(smallest)) + min_words <= words.ends()[: len(smallest)])
        keys, rows = smallest[start], words.rows[start]
        new = np.ones(len(start), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        run = np.flatnonzero(new)
        new |= (np.arange(len(start)) - np.repeat(run, np.diff(run, append=len(start)))) % self.LONGEST == 0
        first = np.flatnonzero(new)
        self.keys, self.rows, self.starts = keys[first], rows[first], start[first]
        self.sizes = np.diff(first, append=len(start))
        self.in_text = self.starts - words.bounds[:-1][self.rows]

    def spans(self) -> np.ndarray:
        """A hash of all words of each run."""
        power = np.full(len(self.hashes) + 1, STEP, np.uint64)
        back = np.full(len(self.hashes) + 1, _STEP_BACK, np.uint64)
        power[:1] = back[:1] = 1
        power, back = np.multiply.accumulate(power), np.multiply.accumulate(back)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * power[:-1])))
        words = self.sizes + self.min_words - 1
        return mixed((total[self.starts + words] - total[self.starts]) * back[self.starts] + mixed(words.astype(np.uint64)))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the chosen runs, each full window's hash, text and start in it."""
        hashes = mixed(window_hashes(self.hashes, self.min_words))
        sizes = self.sizes[chosen]
        step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner = np.repeat(chosen, sizes)
        return hashes[self.starts[owner] + step], self.rows[owner], self.in_text[owner] + step


def _span_name(span: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mixed(span ^ mixed(doc))


def _twice(batch: pa.RecordBatch) -> np.ndarray:
    """Names of the spans in their documents, each twice, so that it counts as repeated."""
    span, doc = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))
    return np.repeat(_span_name(span, doc), 2)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position."""
    if len(values) < width:
        return np.empty(0, values.dtype)
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _without(texts: pa.Array, covers: pa.Array, min_words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Texts without their covered words, with the numbers of words before and removed."""
    words = split_words(texts)
    change = np.zeros(len(words.ids) + 1, np.int64)
    flat = covers.flatten()
    if len(flat):
        owner = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(covers), 0).to_numpy(zero_copy_only=False))
        start = flat.field(0).to_numpy(zero_copy_only=False) + words.bounds[:-1][owner]
        np.add.at(change, start, 1)
        np.add.at(change, start + flat.field(1).to_numpy(zero_copy_only=False) + min_words - 1, -1)
    kept = np.cumsum(change[:-1]) == 0
    total, left = np.diff(words.bounds), np.bincount(words.rows[kept], minlength=len(texts))
    bounds = pa.array(np.concatenate(([0], np.cumsum(left))), pa.int32())
    text = pc.binary_join(pa.ListArray.from_arrays(bounds, words.vocabulary.take(pa.array(words.ids[kept]))), " ")
    return text, pa.array(total), pa.array(total - left)
