"""License scan by diagonal voting, in DataFrame operations only.

Every pair of neighbouring words of a text is hashed and joined to the places of the same pair
in license templates, short wordings or whole texts. Hits of one template whose offset (place in text minus place in
template) is equal lie on a diagonal; neighbouring diagonals are merged, so that a few added
or missing words do not break a match, and the share of the template that they cover decides.

The places that a diagonal holds are bits of as many longs as the longest template needs.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Longer wordings; a text holds one if it covers most of it in order.
TEMPLATES = {
    "all rights reserved": "proprietary",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the apache license version 2 0 the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "licensed under a creative commons attribution": "cc-by",
    "this work is dedicated to the public domain": "public-domain",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: Offsets this close to each other belong to one span, or closer than this share of a long template.
NEAR = 3
NEAR_SHARE = 0.02
#: Share of a template's word pairs that a span must hold.
COVERAGE = 0.8
#: Templates of up to this many words together are sent to all tasks; more are joined by a shuffle.
MAX_BROADCAST_WORDS = 1_000_000


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; null is empty."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


def _word_count(text: str) -> int:
    return len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))


def _bits(masks: list[str]) -> Column:
    """How many bits are set in all of the columns ``masks`` together."""
    return reduce(add, (F.coalesce(F.bit_count(mask), F.lit(0)) for mask in masks))


def _pair_hashes(of: Column) -> Column:
    return F.zip_with(F.slice(of, 1, F.greatest(F.size(of) - 1, F.lit(0))), F.slice(of, 2, F.size(of)),
                      lambda a, b: F.xxhash64(a, b))


def _template_places(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """``(pair, template, place, pairs, label, exact)``: every word pair of every template."""
    texts = [(t, label, exact) for group, exact in ((phrases, True), (templates, False)) for t, label in group.items()]
    return (
        spark.createDataFrame([(i, *row) for i, row in enumerate(texts)],
                              "template int, wording string, label string, exact boolean")
        .withColumn("pair_list", _pair_hashes(words(F.col("wording"))))
        .select("template", "label", "exact", F.size("pair_list").alias("pairs"), F.posexplode("pair_list"))
        .withColumnsRenamed({"pos": "place", "col": "pair"})
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """License labels of every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_words``; ``n_base``, the places at which a phrase stands word for
    word; ``first_word`` and ``last_word``, the smallest and largest such place, counted from 0;
    ``base_labels``, the labels of these phrases; ``labels``, those of the templates too (both
    distinct, sorted, joined by commas); and ``score``, the largest share of a phrase or
    template found, 0 if none. Phrases and templates have two words or more; whole license texts
    are templates too.

    Null and empty texts have no words and no labels. Repeated rows give a row each. A null
    ``doc_id`` is kept. Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    lengths = [_word_count(text) for text in (*phrases, *templates)]
    masks = [f"held_{i}" for i in range(max(1, -(-max(lengths, default=0) // 64)))]
    places = _template_places(documents.sparkSession, phrases, templates)
    # The extra element at place -1 keeps documents without any hit in the inner join.
    marker = documents.sparkSession.createDataFrame(
        [(None, None, None, None, None, 0)], "template int, label string, exact boolean, pairs int, place int, pair long")
    places = places.unionByName(marker)
    if sum(lengths) <= MAX_BROADCAST_WORDS:
        places = F.broadcast(places)
    hits = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
        .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                F.posexplode(F.concat(F.array(F.lit(0).cast("long")), _pair_hashes(F.col("words")))).alias("at", "pair"))
        .join(places, "pair")
        .where("(at = 0) = (template IS NULL)")
    )
    row = ["doc_id", "text_key", "n_words"]
    diagonals = hits.groupBy(*row, "template", "label", "exact", "pairs", (F.col("at") - 1 - F.col("place")).alias("start")).agg(
        *(F.bit_or(F.when(F.floor(F.col("place") / 64) == i, F.expr("shiftleft(1L, place % 64)"))).alias(mask)
          for i, mask in enumerate(masks)),
        F.count("*").alias("copies"))
    by_offset = Window.partitionBy(*row, "template").orderBy("start")
    gap = F.col("start") - F.lag("start").over(by_offset)
    whole = F.col("held") == F.col("pairs")
    spans = (
        diagonals.withColumn("held", _bits(masks))
        .withColumn("opens", F.coalesce(gap > F.greatest(F.lit(NEAR), NEAR_SHARE * F.col("pairs")), F.lit(True)))
        .withColumn("span", F.sum(F.col("opens").cast("int")).over(by_offset))
        .withColumn("strongest", F.max(F.struct("held", "start")).over(Window.partitionBy(*row, "template", "span")).start)
        .withColumn("near", F.abs(F.col("start") - F.col("strongest")) <= NEAR + (1 - COVERAGE) * F.col("pairs"))
        .groupBy(*row, "template", "label", "exact", "pairs", "span").agg(
            *(F.bit_or(F.when(F.col("near"), F.col(mask))).alias(mask) for mask in masks),
            F.sum(whole.cast("long")).alias("whole"),
            F.min(F.when(whole, F.col("start"))).alias("first"),
            F.max(F.when(whole, F.col("start"))).alias("last"),
            F.max("copies").alias("copies"))
        .withColumn("covered", _bits(masks))
    )
    base = F.col("exact") & (F.col("whole") > 0)
    found = base | (~F.col("exact") & (F.col("covered") >= COVERAGE * F.col("pairs")))
    return (
        spans.groupBy(*row).agg(
            F.coalesce(F.sum(F.when(base, F.col("whole"))), F.lit(0)).cast("long").alias("n_base"),
            F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("last"))).cast("long").alias("last_word"),
            _joined(F.when(base, F.col("label"))).alias("base_labels"),
            _joined(F.when(found, F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("covered") / F.col("pairs"))), F.lit(0.0)).alias("score"),
            F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )
