"""Language identification with spans of mixed-language text.

Each word gets a score per language from the frequencies of its byte trigrams. The scripts of
the word's characters first narrow the languages to those written in them. Viterbi decoding
with a penalty for each switch then labels all words of a text, so that a stretch in another
language stands out while a single odd word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livedeck.llm.words import text_buffer, text_slices

#: Texts per language that the model learns from; more do not change its choices.
MAX_TEXTS = 4000
#: Cost of a change of language between two words, in nats.
SWITCH = 12.0
SEED = 7

_SLOTS = 1 << 16
_BYTES = np.arange(256)
_LETTERS = np.where(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122), _BYTES | 32, np.where(_BYTES >= 0x80, _BYTES, 0)).astype(np.uint32)
#: First UTF-8 byte of each script's characters; a word counts for the highest that it holds.
_SCRIPT_STARTS = {
    0x41: "Latin", 0xCD: "Greek", 0xD0: "Cyrillic", 0xD4: "Armenian", 0xD6: "Hebrew", 0xD8: "Arabic",
    0xE0: "Indic and Thai", 0xE1: "Latin additions and others", 0xE3: "Kana", 0xE4: "Han", 0xEA: "Hangul", 0xEE: "others",
}
_SCRIPTS = np.where(_BYTES < 0xC0, 0, np.searchsorted(list(_SCRIPT_STARTS), _BYTES, "right") - 1).astype(np.int8)
_N_SCRIPTS = len(_SCRIPT_STARTS)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trigram slot per byte (0: none), the word starts, and the first word of each text."""
    letters = _LETTERS[data]
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    one, two = np.zeros_like(letters), np.zeros_like(letters)
    one[1:] = letters[:-1]
    one[begins] = 0
    two[2:] = letters[:-2]
    two[one == 0] = 0
    slots = ((letters | one << np.uint32(8) | two << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    slots = np.where(inside, np.maximum(slots, 1), 0)
    starts = np.flatnonzero(begins)
    return slots, starts, np.searchsorted(starts, offsets)


@dataclass
class LanguageModel:
    """Languages, log probabilities per trigram slot, and which language uses which script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def word_scores(self, data: np.ndarray, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        scores = np.add.reduceat(self.scores[slots], starts, axis=0)
        written = self.uses[np.maximum.reduceat(_SCRIPTS[data], starts)]
        return np.where(written.any(axis=1, keepdims=True), np.where(written, scores, -1e4), 0)

    def known_scripts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each word, whether any language uses its script."""
        return self.uses[np.maximum.reduceat(_SCRIPTS[data], starts)].any(axis=1)


def train(texts: DataFrame, max_texts: int = MAX_TEXTS) -> Broadcast:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either teach nothing.

    Of each language about ``max_texts`` rows are read, drawn one by one, so that a language of few
    distinct texts is learnt too. Spark counts their trigrams; the driver gets one row per language and slot.
    """
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, max_texts / counts[lang]))) if languages else F.lit(None)
    drawn = F.rand(SEED) < F.element_at(share, F.col("lang")) if languages else F.lit(False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for lang in np.unique(names.astype(str)):
                found = np.zeros(_SLOTS + _N_SCRIPTS, np.int64)
                for part in text_slices(batch.column("text").filter(pa.array(names == lang))):
                    data, offsets = text_buffer(part)
                    slots, starts, _ = _trigrams(data, offsets)
                    found[:_SLOTS] += np.bincount(slots, minlength=_SLOTS)
                    if len(starts):
                        found[_SLOTS:] += np.bincount(np.maximum.reduceat(_SCRIPTS[data], starts), minlength=_N_SCRIPTS)
                held = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(found[held])], ["lang", "slot", "n"])

    found = texts.where(drawn).mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toArrow()
    table = np.zeros((_SLOTS + _N_SCRIPTS, len(languages)))
    index = {lang: i for i, lang in enumerate(languages)}
    table[found["slot"].to_numpy(), [index[lang] for lang in found["lang"].to_pylist()]] = found["n"].to_numpy()
    trigrams, scripts = table[:_SLOTS] + 0.5, table[_SLOTS:]
    scores = np.log(trigrams / trigrams[1:].sum(axis=0)).astype(np.float32)
    scores[0] = 0
    uses = scripts > 0.001 * scripts.sum(axis=0)
    return texts.sparkSession.sparkContext.broadcast(LanguageModel(languages, scores, uses))


def best_labels(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi labels of all words; text i has the words ``first[i]:first[i + 1]``.

    All texts advance together, word by word. Ties stay with the language before, then go to
    the first language.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    starts, lengths = first[:-1][order], lengths[order]
    back = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int16)
    own = np.arange(scores.shape[1])
    best = scores[starts].astype(np.float64)
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    for step in range(1, len(alive)):
        n = alive[step]
        before, at = best[:n], starts[:n] + step
        top = before.max(axis=1, keepdims=True) - switch
        stays = before >= top
        back[at] = np.where(stays, own, before.argmax(axis=1)[:, None])
        best[:n] = np.where(stays, before, top) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    state = best.argmax(axis=1) if len(lengths) else np.zeros(0, np.int64)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = starts[:n] + step
        labels[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return labels


def identify(text: Column, model: Broadcast, switch: float = SWITCH) -> Column:
    """``struct<lang, score, spans>`` of a text.

    ``lang`` is the language of most bytes of its words and ``score`` their share, 0 to 1; words in a
    script that no language uses speak for none;
    ``spans`` lists the languages of consecutive words with their numbers. A null text, a text
    without a letter, or a model without languages give ``und``, 0 and no spans.
    """

    @F.arrow_udf("struct<lang string, score double, spans array<struct<lang string, words int>>>")
    def labelled(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_label(part, model.value, switch) for part in text_slices(texts)])

    return labelled(text)


def _label(texts: pa.Array, model: LanguageModel, switch: float) -> pa.Array:
    data, offsets = text_buffer(texts)
    slots, starts, first = _trigrams(data, offsets)
    if not len(starts) or not model.languages:
        starts, first, labels, sizes, told = starts[:0], np.zeros(len(texts) + 1, np.int64), starts[:0], starts[:0], starts[:0]
    else:
        labels = best_labels(model.word_scores(data, slots, starts), first, switch)
        sizes = np.add.reduceat(slots > 0, starts, dtype=np.int64)
        told = sizes * model.known_scripts(data, starts)
    ascii_letters = np.r_[0, np.cumsum((_LETTERS[data] > 0) & (data < 0x80))][offsets]
    spelled = np.diff(ascii_letters) > 0
    for row in np.flatnonzero(~spelled & (np.diff(first) > 0)):
        spelled[row] = any(map(str.isalpha, texts[row].as_py()))
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    n = max(len(model.languages), 1)
    shares = np.bincount(rows * n + labels, weights=told, minlength=len(texts) * n).reshape(-1, n)
    top, known = shares.argmax(axis=1), spelled & (np.diff(first) > 0)
    names = np.array([*model.languages, "und"], object)
    opens = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    opens = opens[known[rows[opens]]]
    ends = np.flatnonzero((np.diff(rows, append=-1) != 0) | (np.diff(labels, append=-1) != 0))
    ends = ends[known[rows[ends]]]
    spans = pa.StructArray.from_arrays(
        [pa.array(names[labels[opens]], pa.string()), pa.array(ends - opens + 1, pa.int32())], ["lang", "words"])
    borders = np.searchsorted(rows[opens], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(known, top, len(model.languages))], pa.string()),
         pa.array(np.where(known, shares.max(axis=1) / np.maximum(np.bincount(rows, weights=sizes, minlength=len(texts)), 1), 0.0)),
         pa.ListArray.from_arrays(borders, spans)], ["lang", "score", "spans"])
