"""Token stores and packed sequences: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from monthwise.llm.packing import best_fit, cross, evolve, pack, token_pieces
from monthwise.llm.token_store import read_document, read_tokens, write_tokens
from monthwise.llm.tokens import vocabulary_path

ROWS = [
    (5, "Plain words, and  two spaces.\nA new line \n\n and  more "), (3, None), (9, ""), (1, " leading"), (None, "no id"), (5, "again"),
    (12, "é ü   ñ x don't 1234 " * 900), (7, "a <|endoftext|> b"), (14, "end<|endoftext|>"), (8, "tab\there \r\n end\t"), (10, "　日本 語"),
] + [(100 + i, "word " * i + "end") for i in range(60)]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in ROWS]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_store_returns_what_was_written(spark, scratch, ids):
    path = f"file://{scratch}/store"
    write_tokens(spark.createDataFrame(ROWS, "doc_id long, text string"), path, vocabulary_path())
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), list(r.ids)) for r in rows) == sorted((str(i), x) for i, x in ids)
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in ids)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert all(r.ids_crc32 == crc(r.ids) and r.n_tokens == len(r.ids) for r in rows)
    assert [x.tolist() for x in read_document(spark, path, 12)] == [ids[6][1]]
    assert len(read_document(spark, path, 5)) == 2 and not read_document(spark, path, 4)


def test_empty_store(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"file://{scratch}/store", vocabulary_path())
    assert read_tokens(spark, f"file://{scratch}/store").count() == 0


def test_packed_sequences_hold_every_id_once(spark, ids):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    rows = pack(token_pieces(docs, vocabulary_path(), 128), 128, shard_pieces=40).collect()
    texts = {str((i, len(x), crc(x[: len(x) % 128 or 128]))): x for i, x in ids}
    assert sum(r.length for r in rows) == sum(len(x) for _, x in ids)
    for r in rows:
        assert any(str(r.doc_id) in k and crc(x[r.start : r.start + r.length]) == r.ids_crc32 for k, x in texts.items())
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 128
    assert len(sequences) <= -(-sum(r.length for r in rows) // 128) + 4


def test_packing_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_crossing_keeps_all_lengths():
    pick = random.Random(2)
    lengths = sorted((pick.randrange(1, 60) for _ in range(400)), reverse=True)
    one, other = best_fit([], lengths, 100), best_fit([], pick.sample(lengths, 400), 100)
    for child in (cross(one, other, 100, pick), cross(other, one, 100, pick)):
        assert sorted((x for b in child for x in b), reverse=True) == lengths and max(map(sum, child)) <= 100


def test_crossing_beats_plain_best_fit():
    saved = 0
    for seed in range(6):
        pick = random.Random(seed)
        lengths = sorted((pick.randrange(20, 101) for _ in range(400)), reverse=True)
        packed = evolve(lengths, 150, pick, [evolve(lengths, 150, pick, []) for _ in range(2)])
        assert sorted((x for b in packed for x in b), reverse=True) == lengths and max(map(sum, packed)) <= 150
        saved += len(best_fit([], lengths, 150)) - len(packed)
    assert saved >= 4
