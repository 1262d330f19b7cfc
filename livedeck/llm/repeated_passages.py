"""Removal of passages that a document shares with an earlier one.

A text is its sequence of words, parted by ASCII white space. Every run of ``window`` consecutive
words gets a Rabin-Karp hash. The hashes of the whole corpus are dealt by their leading bits into
parts of bounded size, where equal ones meet, and every occurrence outside the document with the
smallest id is repeated. Repeated windows that touch or overlap merge into one interval of words.

Hashes have 64 bits: two different windows are taken as equal with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livedeck.llm.words import hash_words, mix, text_slices

#: Bytes of text whose windows a part holds on average, at most: about 3 million windows.
PART_TEXT = 1 << 24
#: Bytes of text that a task compares at once before it sends their windows to the parts.
SLICE = 1 << 23

_BASE = 0x9DDFEA08EB382D69
SHORTENED = pa.struct([
    ("n_words", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("kept", pa.string())])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``window`` word hashes, from one pass of prefix sums."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[window:] - sums[:-window]) * _powers(pow(_BASE, -1, 1 << 64), len(words) - window + 1))


def _pack(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all first bytes, all second ones and so on.

    The values of a part agree in some bytes, which then stand together and compress well.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _repeats(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows sorted by hash and id, and whether a smaller id has the same hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    return order, ids != ids[new][np.cumsum(new) - 1]


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(groups)])


def _by_part(bits: int, window: int):
    """Packed windows of each slice of documents, one row per part they are sent to.

    Of equal windows in a slice, only those of the smallest id can be the first of the corpus,
    so a passage of a third of all documents puts one entry per slice into its part. The others
    are decided already. They travel as such, dealt by document.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, doc_ids = 0, batch.column("doc_id").to_numpy()
            for texts in text_slices(batch.column("text"), SLICE):
                words = hash_words(texts, match_case=True)
                hashes = window_hashes(words.hashes, window)
                row = np.searchsorted(words.first, np.arange(len(hashes)), "right") - 1
                inside = np.arange(len(hashes)) + window <= words.first[row + 1]
                hashes, ids = hashes[inside], doc_ids[at + row[inside]]
                order, decided = _repeats(hashes, ids)
                hashes, ids = hashes[order], ids[order]
                # A document that repeats its own words sends each of its windows once.
                fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])][:len(hashes)]
                hashes, ids, decided = hashes[fresh], ids[fresh], decided[fresh]
                part = np.where(decided, mix(ids.view(np.uint64)), hashes) >> np.uint64(64 - bits)
                group = part.astype(np.int64) * 2 + decided
                order = np.lexsort((ids, group))
                hashes, ids, group = hashes[order], ids[order], group[order]
                starts = _starts(group)
                spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(group)], strict=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[starts] // 2), pa.array(group[starts] % 2 == 1),
                     pa.array([_pack(hashes[a:b]) for a, b in spans], pa.binary()),
                     pa.array([_pack(np.diff(ids[a:b], prepend=0)) for a, b in spans], pa.binary())],
                    ["part", "decided", "hashes", "id_steps"])
                at += len(texts)

    return rows


def _windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document ids of packed rows."""
    hashes = [np.zeros(0, np.uint64), *(_unpack(h) for h in rows["hashes"])]
    ids = [np.zeros(0, np.int64), *(np.cumsum(_unpack(s).view(np.int64)) for s in rows["id_steps"])]
    return np.concatenate(hashes), np.concatenate(ids)


def _repeated_in_part(rows: pa.Table) -> pa.Table:
    """The repeated windows that came to one part, each with its document."""
    decided = rows["decided"].to_numpy()
    hashes, ids = _windows(rows.filter(pa.array(~decided)))
    order, repeated = _repeats(hashes, ids)
    known, owners = _windows(rows.filter(pa.array(decided)))
    hashes = np.concatenate([hashes[order][repeated], known])
    ids = np.concatenate([ids[order][repeated], owners])
    order = np.argsort(ids, kind="stable")
    return pa.table([pa.array(ids[order]), pa.array(hashes[order].view(np.int64))], ["doc_id", "hash"])


def _intervals(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _without(words: np.ndarray, text: bytes, repeated: np.ndarray, window: int) -> dict:
    """A text without the words that its repeated windows cover."""
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(window_hashes(words, window), repeated))
    covered[starts] += 1
    covered[starts + window] -= 1
    gone = np.cumsum(covered)[:-1] > 0
    kept = compress(text.split(), (~gone).tolist())
    return {"n_words": len(words), "removed": _intervals(gone), "kept": b" ".join(kept).decode()}


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, n_words, removed, kept)``: every document without what earlier ones hold.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A word goes if it lies in
    a run of ``window`` words that also stands in a document with a smaller id, whatever is removed
    from that one. ``removed`` lists the intervals of removed words (from 0, end exclusive), and
    ``kept`` is the other words joined by one space. Null and empty texts have no words. Rows that
    share an id do not shorten each other; a row without an id keeps all its words.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // PART_TEXT).bit_length())

    @F.arrow_udf("struct<n_words long, removed array<struct<start long, end long>>, kept string>")
    def shortened(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        parts, at, no_windows = [], 0, pa.array([], pa.int64())
        for piece in text_slices(texts, SLICE):
            words = hash_words(piece, match_case=True)
            parts.append(pa.array([
                _without(words.hashes[words.first[i]:words.first[i + 1]], (text.as_py() or "").encode(),
                         (repeated[at + i].values if repeated[at + i].is_valid else no_windows).to_numpy().view(np.uint64), window)
                for i, text in enumerate(piece)], SHORTENED))
            at += len(piece)
        return pa.concat_arrays(parts) if parts else pa.array([], SHORTENED)

    repeated = (
        documents.where("doc_id IS NOT NULL")
        .mapInArrow(_by_part(bits, window), "part long, decided boolean, hashes binary, id_steps binary")
        .groupBy("part").applyInArrow(_repeated_in_part, "doc_id long, hash long")
        .groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))
    )
    return documents.join(repeated, "doc_id", "left").select("doc_id", shortened("text", "hashes").alias("found")).select(
        "doc_id", "found.*")
