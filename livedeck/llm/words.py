"""Hashes of all words and word n-grams of a batch of texts, computed on the Arrow buffer.

A text column arrives in Python as one buffer of UTF-8 bytes plus offsets. Word borders and
word hashes come from a few numpy passes over that buffer, so no Python object is made per
word. Upper-case ASCII letters hash like their lower-case forms, unless case is to match.
Hashes have 64 bits; two different words or n-grams are taken as equal with a chance of about
5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; keeps the temporary arrays at a few MB however long a text is.
PIECE = 1 << 18

_BYTES = np.arange(256)
#: Everything but ASCII white space belongs to a word.
NON_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: ASCII letters, digits and all non-ASCII characters belong to a word.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of splitmix64, a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_CODES = mix((_BYTES + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9DDFEA08EB382D69
_POWER = _powers(_BASE, PIECE + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE + 1)
#: One odd factor per place in an n-gram.
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class Words(NamedTuple):
    """Word hashes of a batch; text i has the words ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[pa.Array]:
    """The array in slices of at most ``limit`` bytes of text; a longer text is a slice alone."""
    _, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def _next_cut(data: np.ndarray, offsets: np.ndarray, start: int, in_word: np.ndarray) -> int:
    """Where a piece that begins at ``start`` can end without splitting a word."""
    end = start + PIECE
    while end < len(data):
        gaps = np.flatnonzero(~in_word[data[end - PIECE:end]])
        text = offsets[np.searchsorted(offsets, end, "right") - 1]
        cut = max(end - PIECE + gaps[-1] + 1 if len(gaps) else start, text)
        if cut > start:
            return int(cut)
        end += PIECE
    return len(data)


def hash_words(texts: pa.Array, in_word: np.ndarray = NON_SPACE, match_case: bool = False) -> Words:
    """Hash every word of every text. ``in_word`` tells for each byte if it belongs to words."""
    data, offsets = text_buffer(texts)
    codes = _CODES if match_case else _CODES[_LOWER]
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = _next_cut(data, offsets, at, in_word)
        piece = data[at:end]
        inside = in_word[piece]
        borders = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[borders] = inside[borders]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        last = borders[borders > 0] - 1
        ends[last] = inside[last]
        first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        power, inverse = _POWER, _INVERSE
        if len(piece) > PIECE:  # a single word longer than a piece
            power = _powers(_BASE, len(piece))
            inverse = _powers(pow(_BASE, -1, 1 << 64), len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * power[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[after] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for 64-bit keys far faster than numpy's hashing ``unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def n_grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; run i begins at word i."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for place in range(n):
        total += words[place:len(total) + place] * _PLACES[place]
    return mix(total)


def whole_sequence(words: np.ndarray) -> np.uint64:
    """Hash of a sequence that is shorter than an n-gram, apart from those of other lengths."""
    return mix(np.array([np.sum(words * _PLACES[:len(words)]) + np.uint64(len(words))], np.uint64))[0]
