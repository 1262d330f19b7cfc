"""A set of 64-bit keys folded into a bitmap of fixed size, sent to all tasks.

Its size does not depend on how many keys there are, so it can always be broadcast. It never
misses a key; false hits grow as it fills, so callers use it only to keep rows away from a
shuffle and let an exact join decide about the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**25 bits are 4 MB.
BITS = 25


def broadcast_bitmap(keys: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Bitmap of the long column ``column``; the driver gets ``2**bits / 64`` numbers at most."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    found = (
        keys.where(F.col(column).isNotNull())
        .select(slot.alias("slot"))
        .select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, CAST(slot & 63 AS INT))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (bits - 6), np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, whether it may be in the set."""
    bits = len(bitmap).bit_length() - 1 + 3
    slot = keys >> np.uint64(64 - bits)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
