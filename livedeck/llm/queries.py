"""The operators applied to a folder of tables, with production settings.

Every function takes the session and a folder that holds ``documents.parquet`` and the other
tables, and covers all rows of its table.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.llm import (
    bpe,
    language_id,
    license_scan,
    merkle_manifest,
    personal_data,
    resampling,
    string_tiling,
    url_filter,
)
from livedeck.llm.embedding_dups import near_duplicate_vectors
from livedeck.llm.ngram_join import near_duplicates
from livedeck.llm.ranked_search import search_documents
from livedeck.llm.repeated_passages import remove_repeated_passages
from livedeck.runtime import Scratch

#: Labelled documents that the model of good texts learns from.
MAX_EXAMPLES = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _hex(text: Column) -> Column:
    return F.sha2(text, 256)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within equal labels."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items held."""
    return string_tiling.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by their 4-word shingles at 85 percent."""
    return near_duplicates(_table(spark, folder, "documents"), n=4, percent=85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of the token ids and of the decoded text."""
    vocabulary = bpe.read_vocabulary(spark)
    return (
        _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("tokens"))
        .select("doc_id", "tokens", bpe.decode(F.col("tokens"), vocabulary).alias("decoded"))
        .select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                _hex(F.array_join(F.col("tokens").cast("array<string>"), ",")).alias("ids_sha256"),
                _hex(F.col("decoded")).alias("decoded_sha256"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the rest is held out."""
    documents = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language_id.train(documents.where("NOT held_out"))
    return documents.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per strict kind, and the places of all spans."""
    documents = _table(spark, folder, "documents")
    detector = personal_data.train_detector(documents)
    strict = F.filter("found", lambda s: s.strict)
    return documents.select("doc_id", personal_data.find_personal_data(
        F.coalesce("text", F.lit("")), detector).alias("found")).select(
        "doc_id",
        *(_count(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.STRICT),
        _hex(_listed(strict)).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample of the documents that resemble those labelled good, as large as their share of the labels.

    The examples are at most MAX_EXAMPLES good documents, drawn by a hash of their ids.
    """
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select(
        "doc_id", F.coalesce(F.expr("quality = 1 AND coalesce(toxic, 0) = 0"), F.lit(False)).alias("good"))
    drawn = labels.where("good").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    examples = documents.join(F.broadcast(drawn), "doc_id", "left_semi")
    share = labels.agg(F.avg(F.col("good").cast("double"))).first()[0]
    return resampling.resample(documents, examples, 1.0 if share is None else share)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 13 words that documents with smaller ids hold too."""
    lengths = F.transform("removed", lambda i: i.end - i.start)
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        _hex(F.col("kept")).alias("kept_sha256"), "removed")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document against the root of all, checked on texts of which a fifth is altered.

    Where 5 divides the CRC of the id, the letters A-Z of the text are lower-cased before the
    check. Such a document is verified only if it has none.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = merkle_manifest.row_digest(*fields, F.col("text"))
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle_manifest.row_digest(*fields, lowered))
    documents = _table(spark, folder, "documents").select("doc_id", "source", digest.alias("digest"), shown.alias("altered"))
    with Scratch(spark, "document-proofs") as scratch:
        manifest = merkle_manifest.build_manifest(documents, "source", "doc_id", F.col("digest"), scratch)
        requests = manifest.leaves.select("tree", "place", F.struct("doc_id", "leaf", "altered").alias("request"))
        proofs = merkle_manifest.prove(manifest, requests, scratch)
        root = F.lit(manifest.root).cast("string")
        return scratch.keep(proofs.select(
            "request.doc_id", "request.leaf", F.col("group_root").alias("subroot"), root.alias("root"),
            _hex(merkle_manifest.siblings(F.col("path"))).alias("proof_sha256"),
            merkle_manifest.fold(F.coalesce("request.altered", "request.leaf"), F.col("path")).alias("folded_root"),
        ).withColumn("verified", F.col("folded_root") == root))


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each benchmark item."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), limit=20)
