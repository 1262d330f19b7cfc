"""All-against-all comparisons within groups, in blocks of bounded size.

The rows of a group are dealt into parts of about BLOCK rows, and each two parts meet in one
block. A hot group so becomes many tasks' work, and only what a comparison finds is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
#: Pairs that a task looks at in one go.
PAIRS = 1 << 18


def deal_into_blocks(rows: DataFrame, sizes: DataFrame, group: str, member: str) -> DataFrame:
    """``rows`` once per block of theirs, with the columns ``block`` and ``side``.

    ``sizes`` has the row ``count`` of each ``group``. In a block of two parts, ``side`` tells
    them apart; only rows of different sides are to be compared there.
    """
    parts = F.ceil(F.col("count") / BLOCK)
    return (
        rows.join(sizes.select(group, parts.alias("parts")), group)
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("side", F.col("own") > F.col("other"))
        .withColumn("block", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("parts", "own", "other")
    )


def by_block(rows: DataFrame) -> DataFrame:
    """Bring the rows of each block together, one after the other."""
    return rows.repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that end where a block ends."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        rest += [batch] if batch is not None and len(batch) else []
        if not rest:
            continue
        rows = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
        # The last block may go on in the next batch.
        whole = len(rows) if batch is None else int(block_starts(rows)[-1])
        rest = [rows.slice(whole)]
        if whole:
            yield rows.slice(0, whole)


def block_starts(rows: pa.RecordBatch) -> np.ndarray:
    """Positions at which the blocks of ``rows`` begin."""
    blocks = rows.column("block").to_numpy()
    return np.r_[0, np.flatnonzero(blocks[1:] != blocks[:-1]) + 1]


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block of two or more rows."""
    for rows in whole_blocks(batches):
        borders = [*block_starts(rows).tolist(), len(rows)]
        for start, end in zip(borders[:-1], borders[1:], strict=True):
            if end - start > 1:
                yield rows.slice(start, end - start)


def pairs_to_compare(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows that are to be compared, about PAIRS at a time.

    ``rows`` holds whole blocks. Most blocks have a few rows only, so the pairs of many blocks
    come in one array.
    """
    starts = block_starts(rows)
    lengths = np.diff(np.r_[starts, len(rows)])
    side = rows.column("side").to_numpy(zero_copy_only=False)
    two_sided = np.repeat(np.logical_or.reduceat(side, starts), lengths)
    partners = np.repeat(starts + lengths, lengths) - np.arange(len(rows)) - 1
    before = np.cumsum(partners) - partners
    cuts = np.flatnonzero(np.diff(before // PAIRS, prepend=-1)).tolist()
    for low, high in zip(cuts, [*cuts[1:], len(rows)], strict=True):
        counts = partners[low:high]
        first = np.repeat(np.arange(low, high), counts)
        second = first + 1 + np.arange(len(first)) - np.repeat(before[low:high] - before[low], counts)
        wanted = ~two_sided[first] | (side[first] != side[second])
        yield first[wanted], second[wanted]


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
