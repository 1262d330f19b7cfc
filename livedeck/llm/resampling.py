"""Quality selection by importance resampling with hashed n-gram models.

Words and word pairs are hashed into a fixed number of buckets. The bucket frequencies of good
example texts and of all texts are two generative models; the ratio of the probabilities that
they give a text is its importance weight. Adding Gumbel noise to the log weights and taking
the largest keys draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livedeck.llm.words import hash_words, n_grams, text_slices
from livedeck.runtime import Scratch

BUCKETS = 1 << 14
#: Log weights are scaled to texts of this many n-grams, so that length decides nothing.
SCALE = 100


def _bucketed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of each slice of texts, and the text of the slice each is from."""
    for part in text_slices(texts):
        words = hash_words(part)
        rows = np.repeat(np.arange(len(part)), np.diff(words.first))
        pairs = n_grams(words.hashes, 2)
        inside = rows[1:] == rows[:-1]
        hashes = np.concatenate([words.hashes, pairs[inside]])
        yield (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([rows, rows[1:][inside]])


def _frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed share of each bucket in all n-grams of ``text``; the driver gets one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _ in _bucketed(batch.column("text")):
                found += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "n"])

    total = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(BUCKETS)
    counts[total["bucket"].to_numpy()] += total["n"].to_numpy()
    return counts / counts.sum()


def log_weight(text: Column, ratios: Broadcast) -> Column:
    """Mean log ratio of the text's n-grams times SCALE; 0 for a text without words."""

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        means = [np.zeros(0)]
        for part, (buckets, rows) in zip(text_slices(texts), _bucketed(texts), strict=True):
            counts = np.bincount(rows, minlength=len(part))
            sums = np.bincount(rows, weights=ratios.value[buckets], minlength=len(part))
            means.append(SCALE * sums / np.maximum(counts, 1))
        return pa.array(np.concatenate(means))

    return weight(text)


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact ``k``-th largest value of a double column, by histograms of ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        inside = rows.where(F.col(column).between(low, high))
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = sorted(inside.groupBy(slot.alias("slot")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True)
        for row in found:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(documents: DataFrame, examples: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """``(doc_id, log_weight, sample_key, kept)`` for every row of ``documents`` (``doc_id``, ``text``).

    ``examples`` has the column ``text``. The ``share`` (0 to 1) of rows with the largest keys is
    kept, rounded up; rows whose key equals the last one kept are kept too. Weights and noise
    follow from the text and the id, so repeated rows share their fate and a rerun draws the
    same sample. Null and empty texts weigh nothing (log weight 0), as do all texts without
    examples. Other columns are ignored.
    """
    if examples.where("text IS NOT NULL").isEmpty():
        ratios = np.zeros(BUCKETS)
    else:
        ratios = np.log(_frequencies(examples) / _frequencies(documents))
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    with Scratch(documents.sparkSession, "resampling") as scratch:
        weighted = scratch.keep(
            documents.select("doc_id", log_weight(F.col("text"), shared).alias("log_weight"), uniform.alias("u"))
            .select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("u"))).alias("sample_key")))
    rows = weighted.count()
    wanted = min(rows, int(np.ceil(share * rows)))
    least = kth_largest(weighted, "sample_key", wanted) if wanted else float("inf")
    return weighted.withColumn("kept", F.col("sample_key") >= least)
