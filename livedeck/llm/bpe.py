"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Texts are split at special tokens and then into words by the byte-level pattern. All words of
an Arrow batch that were not seen before are merged together: their symbols lie in one flat
array, and each round looks up the rank of adjacent pairs by binary search over the sorted
pair keys and applies the lowest-ranked pair of every word at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from livedeck.llm.words import text_slices

VOCABULARY = "byte_bpe_50k.json"

#: How byte-level BPE cuts a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space between white space, or the last of several at the end.
_CROWDED = regex.compile(r"\s (?:\s|\Z)")

#: Bytes of distinct words and their tokens that a task remembers, about.
REMEMBERED = 96 << 20
#: What a word takes besides its letters and tokens.
WORD_BYTES = 220

_NONE = np.int64(1) << 40


def _byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks, token bytes and special tokens of one vocabulary file."""

    def __init__(self, spec: dict):
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.token_bytes.append(b"")  # stands for ids that the vocabulary lacks
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_tokens = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.forget()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged token of each pair; the rank is ``_NONE`` where nothing merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE), self.pair_tokens[at]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and where each word's tokens start in it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks, merged = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        if len(symbols) > 1:
            ranks[:-1], merged[:-1] = self._look_up(symbols[:-1], symbols[1:])
            ranks[:-1][owner[:-1] != owner[1:]] = _NONE
        done_symbols, done_owners = [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            counts = np.diff(np.r_[first, len(symbols)])
            best = np.minimum.reduceat(ranks, first)
            active = np.repeat(best < _NONE, counts)
            if not active.all():
                done_symbols.append(symbols[~active])
                done_owners.append(owner[~active])
                best = np.repeat(best, counts)[active]
                symbols, owner, ranks, merged = symbols[active], owner[active], ranks[active], merged[active]
                if not len(symbols):
                    break
            else:
                best = np.repeat(best, counts)
            hit = ranks == best
            # In a run such as "aaa" the same pair overlaps itself: take every other one.
            places = np.arange(len(hit))
            before = np.r_[False, hit[:-1]]
            run = np.maximum.accumulate(np.where(hit & ~before, places, 0))
            hit &= (places - run) % 2 == 0
            symbols[hit] = merged[hit]
            kept = ~np.r_[False, hit[:-1]]
            stale = hit[kept]
            symbols, owner, ranks, merged = symbols[kept], owner[kept], ranks[kept], merged[kept]
            stale[:-1] |= stale[1:]
            ranks[stale] = _NONE
            stale = np.flatnonzero(stale[:-1] & (owner[:-1] == owner[1:]))
            ranks[stale], merged[stale] = self._look_up(symbols[stale], symbols[stale + 1])
        owners = np.concatenate(done_owners) if done_owners else np.zeros(0, np.int64)
        order = np.argsort(owners, kind="stable")
        tokens = np.concatenate(done_symbols)[order] if done_symbols else owners
        return tokens.astype(np.int32), np.searchsorted(owners[order], np.arange(len(words)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and the number of tokens of each text."""
        if self.held > REMEMBERED:
            self.forget()
        known, numbers, borders = len(self.index), [], [0]
        for text in texts:
            parts = self.split.split(text or "") if self.split else [text or ""]
            for k, part in enumerate(parts):  # every second part is a special token
                numbers.extend(map(self.index.__getitem__, [(part,)] if k % 2 else _units(part)))
            borders.append(len(numbers))
        self._learn(list(islice(self.index, known, None)))
        numbers = np.fromiter(numbers, np.int64, len(numbers))
        lengths = np.diff(self.starts)[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(lengths.sum())
        return self.pool[places], np.diff(np.r_[0, ends][borders])

    def decode(self, tokens: np.ndarray) -> str:
        """The text of a token sequence; ids that the vocabulary lacks count for nothing."""
        tokens = np.where((tokens < 0) | (tokens >= self.size), self.size, tokens)
        return b"".join(map(self.token_bytes.__getitem__, tokens.tolist())).decode("utf-8", "replace")

    def forget(self) -> None:
        """Drop the remembered words."""
        self.index, self.pool, self.starts, self.held = _Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64), 0

    def _learn(self, units: list[str | tuple[str]]) -> None:
        """Add the tokens of new units to the pool, in the order in which they were numbered."""
        if not units:
            return
        words, counts, special = [], [], []
        for number, unit in enumerate(units):
            whole = unit[0] if isinstance(unit, tuple) else " " + unit
            if whole in self.special:
                special.append((number, self.special[whole]))
                found = []
            else:
                found = WORDS.findall(whole)
            words.extend(found)
            counts.append(len(found))
        tokens, starts = self.merge([w.encode() for w in words])
        starts = np.r_[starts, len(tokens)][np.r_[0, np.cumsum(counts)]]
        lengths = np.diff(starts)
        if special:
            tokens = np.insert(tokens, [starts[i] for i, _ in special], [token for _, token in special])
            lengths[[i for i, _ in special]] = 1
        self.held += WORD_BYTES * len(units) + 5 * sum(map(len, words))
        self.pool = np.r_[self.pool, tokens]
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(lengths)]


def _units(text: str) -> list[str | tuple[str]]:
    """The text in units that are cut into words alike wherever they stand.

    A string stands for a space and that string, a tuple for its string alone. Cutting at each
    space is far cheaper than the pattern and gives the same words, unless white space stands
    on both sides of a space.
    """
    if _CROWDED.search(text):
        return [(word,) for word in WORDS.findall(text)]
    units = text.split(" ")
    units[0] = (units[0],)
    return units


class _Numbers(dict):
    """Numbers units in the order in which they are first looked up."""

    def __missing__(self, unit: str | tuple[str]) -> int:
        number = self[unit] = len(self)
        return number


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> Vocabulary:
    """One per Python worker, kept between tasks."""
    return Vocabulary(json.loads(spec))


def read_vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The vocabulary file (a few MB) for all tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of a text as ``array<int>``; null and empty texts have no tokens.

    A special token's string in the text becomes that token, as the ``tokenizers`` library
    does by default. Texts are handled in slices of bounded size, each text whole.
    """

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _vocabulary(vocabulary.value)
        try:
            for texts in batches:
                found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
                for part in text_slices(texts):
                    values, lengths = model.encode(part.to_pylist())
                    found.append(values)
                    counts.append(lengths)
                yield pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), np.concatenate(found))
        finally:  # the worker may serve other tasks next
            model.forget()

    return tokens(text)


def decode(tokens: Column, vocabulary: Broadcast) -> Column:
    """The text of an array of token ids; null gives null."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        model = _vocabulary(vocabulary.value)
        return pa.array((None if not row.is_valid else model.decode(
            row.values.fill_null(-1).to_numpy(zero_copy_only=False)) for row in rows), pa.string())

    return text(tokens)
