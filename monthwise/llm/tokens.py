"""Token ids of whole texts, with every distinct word encoded only once per task process.

Byte-level vocabularies of this kind split text before each single space that has a
character other than white space on both sides, and encode the parts independently. Texts with
only such spaces are therefore encoded word by word from a store of known words; any other text, and any that
holds the string of a special token, is encoded as a whole. Both ways give the same ids.
"""

from __future__ import annotations

import ctypes
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthwise.llm.words import hashed

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# Texts where white space of any kind touches a space, or stands at the end.
_SPACE = r"\s\v\x{1C}-\x{1F}\x{85}\p{Z}"
_IRREGULAR = rf"[{_SPACE}] | [{_SPACE}]|^ |[{_SPACE}]\z"
# Words kept by a process, in about 60 MB.
STORED_WORDS = 1_200_000
JOINED_WORDS = 2_000
# Strings handed to the tokenizer at a time; what it returns takes far more room than the ids.
BATCH = 16
SECOND_KEY = "fedcba9876543210"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per process, so its store of known words lasts from task to task."""
    return Encoder(path)


def put_away() -> None:
    """Drop the encoder and give its memory back, for the tasks of other kinds that this process runs next.

    Python workers outlive their tasks, and all of an executor share its memory.
    """
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    system = ctypes.CDLL(None)
    if hasattr(system, "malloc_trim"):
        system.malloc_trim(0)


class Encoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row and the bounds of each text; null counts as empty.

        Every text ends with :data:`END_OF_DOCUMENT`.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        whole |= pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        parts, lengths = self._by_word(texts.filter(pa.array(~whole)))
        others = self._batch(texts.filter(pa.array(whole)).to_pylist())
        sizes = np.empty(len(texts), np.int64)
        sizes[~whole], sizes[whole] = lengths, [len(x) for x in others]
        bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
        ids = np.full(bounds[-1], END_OF_DOCUMENT, np.int32)
        ids[_places(bounds[:-1][~whole], lengths)] = parts
        for start, x in zip(bounds[:-1][whole], others):
            ids[start : start + len(x)] = x
        return ids, bounds

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        words = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        first = np.concatenate(([0], np.cumsum(counts)[:-1]))
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
        # The word that opens a text has no space before it, so it is a word of its own kind.
        opening, opening_codes = np.unique(codes[first], return_inverse=True)
        inner = np.zeros(len(vocabulary), bool)
        rest = np.ones(len(codes), bool)
        rest[first] = False
        inner[codes[rest]] = True
        if len(self.slots) > STORED_WORDS:
            self._forget()
        keys, checks = hashed(coded.dictionary), hashed(coded.dictionary, SECOND_KEY)
        slots = np.full(len(vocabulary), -1, np.int64)
        slots[inner] = self._slots(vocabulary[inner], keys[inner], checks[inner], " ")
        place = slots[codes]
        place[first] = self._slots(vocabulary[opening], ~keys[opening], checks[opening], "")[opening_codes]
        sizes = self.sizes[place]
        ids = self.ids[_places(self.starts[place], sizes)]
        return ids, np.add.reduceat(sizes, first)

    def _slots(self, words: np.ndarray, keys: np.ndarray, checks: np.ndarray, space: str) -> np.ndarray:
        """Places of the words in the store, after encoding those that are new, with ``space`` before each.

        A word is known by two 64-bit hashes, which take less room than the word.
        """
        slots = np.full(len(words), -1, np.int64)
        if len(self.keys):
            near = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            slots = np.where((self.keys[near] == keys) & (self.checks[near] == checks), self.slots[near], -1)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            missing = missing[np.argsort(keys[missing])]
            new = [space + w for w in words[missing]]
            if space:
                found = self._batch(["".join(new[i : i + JOINED_WORDS]) for i in range(0, len(new), JOINED_WORDS)])
                sizes = np.concatenate([np.diff(np.flatnonzero(self.begins[x]), append=len(x)) for x in found])
            else:
                found = self._batch(new)
                sizes = np.array([len(x) for x in found])
            slots[missing] = np.arange(len(new)) + len(self.sizes)
            at = np.searchsorted(self.keys, keys[missing])
            self.keys = np.insert(self.keys, at, keys[missing])
            self.checks = np.insert(self.checks, at, checks[missing])
            self.slots = np.insert(self.slots, at, slots[missing])
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.ids = np.concatenate((self.ids, *found))
        return slots

    def _batch(self, texts: list[str]) -> list[np.ndarray]:
        groups = (texts[i : i + BATCH] for i in range(0, len(texts), BATCH))
        return [np.array(e.ids, np.int32) for group in groups for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]

    def _forget(self) -> None:
        self.keys, self.checks, self.slots = np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)
