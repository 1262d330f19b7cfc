"""Passage removal, manifests and ranked search against plain Python versions, on rows made for the test."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from livedeck.llm import merkle_manifest
from livedeck.llm.ranked_search import search_documents
from livedeck.llm.repeated_passages import remove_repeated_passages
from livedeck.runtime import Scratch

#: The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, hashes string, item string, tree string, part string"


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, source, "x", "x", "x", "x") for i, text, source in rows], SCHEMA)


def _rows():
    """Made-up texts of passages that several of them share, one of them very long, and odd ones."""
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "x" * 300]
    passages = [draw.choices(vocabulary, k=draw.choice([3, 8, 20])) for _ in range(12)]
    texts = [draw.choice([" ", "\n", " \t"]).join(w for p in draw.choices(passages, k=draw.randint(1, 6)) for w in p)
             for _ in range(90)]
    texts += [" ".join(draw.choices(vocabulary, k=60_000)), "same " * 40, "Same " * 40, None, "", " \n", " one word "]
    ids = draw.sample(range(-50, 1000), len(texts))
    return [(i, text, draw.choice(["hot", "hot", "é", "Z", "", None])) for i, text in zip(ids, texts, strict=True)]


def test_repeated_passages_equal_all_windows(spark):
    rows, window = _rows(), 6
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, _ in rows}
    first = {}
    for i in sorted(words, reverse=True):
        first.update((tuple(words[i][k:k + window]), i) for k in range(len(words[i]) - window + 1))
    expected = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = remove_repeated_passages(_documents(spark, rows).repartition(7), window).collect()
    assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in found} == expected
    assert all(a.end < b.start for r in found for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_passages_of_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text, ""), (1, text, ""), (2, f"new {text} end", ""), (None, text, "")]
    found = remove_repeated_passages(_documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, text), (1, text), (1, text), (2, "new end")]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _path(levels, place):
    path = []
    for level in levels[:-1]:
        start = place // 16 * 16
        path.append(("".join(level[start:place]), "".join(level[place + 1:start + 16])))
        place //= 16
    return path


def _manifest(rows, scratch):
    digest = merkle_manifest.row_digest(F.col("doc_id"), F.col("text"))
    return merkle_manifest.build_manifest(rows.select("doc_id", "text", "source"), "source", "doc_id", digest, scratch)


def test_proofs_equal_a_plain_tree(spark):
    rows = _rows() + [(2000 + i, "hot row", "hot") for i in range(300)] + [(3000 + i, None, f"s{i}") for i in range(20)]
    groups = {}
    for i, text, source in sorted(rows, key=lambda r: r[0]):
        value = "-" if text is None else f"{len(text.encode())}:{text}"
        groups.setdefault(source, []).append((i, _sha(f"{len(str(i))}:{i}{value}")))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([digest for _, digest in groups[name]]) for name in names]
    top = _levels([tree[-1][0] for tree in trees])
    expected = {i: (digest, tree[-1][0], _path(tree, k) + _path(top, g))
                for g, (name, tree) in enumerate(zip(names, trees, strict=True)) for k, (i, digest) in enumerate(groups[name])}
    with Scratch(spark, "test") as scratch:
        manifest = _manifest(_documents(spark, rows).repartition(5), scratch)
        assert manifest.root == top[-1][0]
        for asked in (manifest.leaves, manifest.leaves.where("doc_id % 7 = 0")):
            proofs = merkle_manifest.prove(manifest, asked.select("tree", "place", F.struct("doc_id", "leaf").alias("request")), scratch)
            found = proofs.select("*", merkle_manifest.fold(F.col("request.leaf"), F.col("path")).alias("root")).collect()
            assert {r.request.doc_id: (r.request.leaf, r.group_root, [tuple(n) for n in r.path]) for r in found} == {
                r.doc_id: expected[r.doc_id] for r in asked.select("doc_id").collect()}
            assert {r.root for r in found} == {manifest.root}


def test_manifest_of_repeated_rows_and_of_none(spark):
    with Scratch(spark, "test") as scratch:
        same = _manifest(_documents(spark, [(1, "a", "s")] * 40 + [(None, None, None)]), scratch)
        asked = same.leaves.select("tree", "place", F.col("leaf").alias("request"))
        proofs = merkle_manifest.prove(same, asked, scratch)
        assert proofs.where(merkle_manifest.fold(F.col("request"), F.col("path")) == same.root).count() == 41
        empty = _manifest(_documents(spark, []), scratch)
        assert empty.root is None and empty.records.isEmpty()
        assert merkle_manifest.prove(empty, empty.leaves.select("tree", "place", F.col("leaf").alias("request")), scratch).isEmpty()


def _ranked(documents, items, limit):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(text)), len(terms(text))) for i, text, _ in documents if i is not None]
    number, total = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            held = sum(term in c for _, c, _ in counted)
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * held + 1)))
            for i, c, n in counted:
                if term in c:
                    scores[i] += weight * (1000000000 * c[term] // (1000 * c[term] + 12 * (75 + 25 * n * number // total)))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:limit]
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(best, 1))


@pytest.mark.parametrize("limit", [1, 20])
def test_ranked_search_equals_scores_of_all(spark, limit):
    rows = [r for r in _rows() if r[1] is None or len(r[1]) < 100_000]
    rows += [(5000 - i, "Équal copies of one text w1", "") for i in range(150)] + [(None, "w1 w2", "")]
    items = [(1, "équal W1"), (2, "w2 w3 w2 unknown"), (3, "same"), (4, None), (5, ""), (6, "unknown"), (7, " ".join(f"w{i}" for i in range(40)))]
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = search_documents(_documents(spark, rows).repartition(6), asked, limit).collect()
    assert {tuple(r) for r in found} == set(_ranked(rows, items, limit)) and len(found) == len(set(found))


def test_empty_tables_give_empty_results(spark):
    none = _documents(spark, [])
    items = spark.createDataFrame([(1, "w")], "item_id int, text string")
    assert remove_repeated_passages(none).isEmpty()
    assert search_documents(none, items).isEmpty()
    assert search_documents(_documents(spark, [(1, "w", "")]), items.limit(0)).isEmpty()
