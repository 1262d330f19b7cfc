"""Personal data and credentials in texts: exact patterns plus boosted trees over candidates.

Strict patterns with their checks (address parts, check digits, numbers of digits) always count.
Beyond them, generators with high recall propose number and key-like strings, which may
overlap. Boosted trees judge each from its format and its surroundings; they learn from all
candidates of the texts themselves. Positives are values assigned to a credential name, and phone
numbers that a strict pattern found, shown without the plus sign by which it did. A threshold per
kind, set on held-out candidates for a wanted precision, decides which are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livedeck.llm.blocks import matrix
from livedeck.llm.boosting import BoostedTrees
from livedeck.runtime import Scratch

#: Kinds of strict matches, in the order in which equal starts are listed; then the added kinds.
KINDS = ["email", "ip", "card", "phone", "number", "secret"]
STRICT = KINDS[:4]

PRECISION = 0.9
#: Thresholds are multiples of one part in this many.
SCORES = 1000

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so the rest of a run is never tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,64}[0-9])(?=[0-9_-]{0,64}[A-Za-z])[A-Za-z0-9_-]{16,}+")
_ASSIGNED = re.compile(r"(?i)(?:token|key|secret|passw(?:or)?d|credential)s?\s*[:=]\s*[\"']?$")
_CALL = re.compile(r"(?i)(?:tel|phone|call|fax|mobile|card|account|iban|ssn|id)\b\W*$")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    kind: int
    end: int
    score: float = 1.0


def _passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and _LOCAL_PART.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        after = found.end() if found else at + 1
        if found:
            yield Span(start, 0, after)
        at = text.find("@", after)


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict patterns that pass their checks, leftmost and non-overlapping per kind."""
    spans = list(_emails(text)) if "@" in text else []
    if any(digit in text for digit in "0123456789"):
        spans += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for match in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", match.group())
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(Span(match.start(), 2, match.end()))
        spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return sorted(spans)


def candidates(text: str) -> list[Span]:
    """Strings that might be personal: digit groups of seven or more, and long mixed tokens."""
    if not any(digit in text for digit in "0123456789"):
        return []
    return [Span(m.start(), kind, m.end()) for kind, pattern in ((4, _NUMBER), (5, _SECRET)) for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a candidate."""
    found, before, after = text[span.start:span.end], text[max(0, span.start - 24):span.start], text[span.end:span.end + 1]
    digits, letters = sum(map(str.isdigit, found)), sum(map(str.isalpha, found))
    return [
        len(found), digits, letters, len(found) - digits - letters, len(set(found)) / len(found),
        sum(map(str.isupper, found)), found.count("."), found.count("-") + found.count(" "),
        before.endswith("+"), before[-1:] in ("\"", "'"), after in ("\"", "'"), before[-2:].strip()[-1:] in ("=", ":"),
        _CALL.search(before) is not None, before[-1:].isalnum(), after.isalnum(),
    ]


#: Numbers that ``features`` returns.
N_FEATURES = len(features("0", Span(0, 4, 1)))


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span.start < o.end and o.start < span.end for o in others)


def _examples(text: str) -> Iterator[tuple[str, Span, bool]]:
    """Candidates to learn from, each with the text that it stands in and whether it is personal.

    Candidates within strict matches are never judged later, so they teach nothing as they are.
    A phone number does without its plus sign.
    """
    strict = strict_spans(text)
    for span in candidates(text):
        if not _overlaps(span, strict):
            yield text, span, _ASSIGNED.search(text[max(0, span.start - 24):span.start]) is not None
    for phone in strict:
        if phone.kind == STRICT.index("phone"):
            nearby = text[max(0, phone.start - 40):phone.start] + text[phone.start + 1:phone.end + 40]
            start = min(phone.start, 40)
            yield from ((nearby, span, True) for span in candidates(nearby) if span.start == start and span.kind == 4)


class Detector(NamedTuple):
    """Trees and the least score at which a candidate of each added kind is taken."""

    trees: BoostedTrees
    thresholds: dict[int, float]

    def spans(self, text: str | None) -> list[Span]:
        """Strict spans and the accepted candidates between them, by start and kind."""
        if not text:
            return []
        found = strict_spans(text)
        proposed = [c for c in candidates(text) if not _overlaps(c, found)]
        if proposed:
            scores = self.trees.predict(np.array([features(text, c) for c in proposed], float))
            # Of equal scores the longest goes first, so that a credential is not cut to the digits that it begins with.
            ranked = sorted(zip(-scores, [c.start - c.end for c in proposed], proposed, strict=True))
            for score, _, span in ranked:
                if -score >= self.thresholds.get(span.kind, 2.0) and not _overlaps(span, found):
                    found.append(span._replace(score=float(-score)))
        return sorted(found)


def train_detector(texts: DataFrame, precision: float = PRECISION) -> Broadcast:
    """Fit trees and thresholds on the candidates of every row of ``text``.

    Repeated candidates count once; a third of them is held out for the thresholds. Without any, in
    an empty table for example, only the strict patterns find something.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kinds, labels = [], [], []
            for text in batch.column("text").to_pylist():
                for text, span, positive in _examples(text):
                    rows.append(list(map(float, features(text, span))))
                    kinds.append(span.kind)
                    labels.append(positive)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(kinds, pa.int64()), pa.array(labels, pa.bool_())],
                ["features", "kind", "positive"])

    with Scratch(texts.sparkSession, "personal-data") as scratch:
        examples = scratch.store(texts.select("text").where("text IS NOT NULL").mapInArrow(
            described, "features array<double>, kind long, positive boolean").distinct())
        held_out = F.pmod(F.xxhash64("features", "kind", "positive"), F.lit(3)) == 0
        trees = BoostedTrees().fit(examples.where(~held_out))
        thresholds = _thresholds(examples.where(held_out), trees, precision)
    return texts.sparkSession.sparkContext.broadcast(Detector(trees, thresholds))


def _thresholds(examples: DataFrame, trees: BoostedTrees, precision: float) -> dict[int, float]:
    """Per kind the least score from which on the wanted share of ``examples`` is personal."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                level = np.floor(trees.predict(matrix(batch.column("features"))) * SCORES).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(level), batch.column("positive")],
                                                 ["kind", "level", "positive"])

    counts = examples.mapInArrow(scored, "kind long, level long, positive boolean").groupBy("kind", "level").agg(
        F.count_if("positive").alias("right"), F.count("*").alias("all")).collect()
    thresholds = {}
    for kind in {row.kind for row in counts}:
        mine = sorted((row for row in counts if row.kind == kind), key=lambda row: -row.level)
        right = total = 0
        for row, below in zip(mine, [*(row.level for row in mine[1:]), 0], strict=True):
            right, total = right + row.right, total + row["all"]
            if right >= precision * total:
                # Halfway to the next lower score that was seen.
                thresholds[kind] = max(0.5, (row.level + below) / 2 / SCORES)
    return thresholds


def find_personal_data(text: Column, detector: Broadcast) -> Column:
    """``array<struct<kind, start, end, score, strict>>`` of a text, by start and kind.

    Places are code points from 0, ends exclusive. Null and empty texts have no spans.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("score", pa.float64()), ("strict", pa.bool_())])

    @F.arrow_udf("array<struct<kind string, start int, end int, score double, strict boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(([
            {"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score, "strict": s.kind < len(STRICT)}
            for s in detector.value.spans(text.as_py())] for text in texts), pa.list_(item))

    return spans(text)


def redact(text: Column, detector: Broadcast) -> Column:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        results = []
        for value in texts:
            text, parts, at = value.as_py(), [], 0
            for span in detector.value.spans(text):
                if span.start >= at:
                    parts += [text[at:span.start], f"<{KINDS[span.kind].upper()}>"]
                at = max(at, span.end)
            results.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(results, pa.string())

    return redacted(text)
