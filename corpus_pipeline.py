"""Clean a document corpus for training and tokenise it, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of
the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.llm import bpe, language_id, personal_data
from livedeck.llm.ngram_join import near_duplicates
from livedeck.llm.string_tiling import contaminated
from livedeck.runtime import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: null texts and texts without a letter.

    Where no document names its language there is nothing to learn from; the same texts go.
    """
    model = language_id.train(docs)
    if not model.value.languages:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(F.col("text"), model)
    return docs.select(*COLUMNS).withColumn("found", found).where("found.lang <> 'und'").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id, one stays that is no near-duplicate of a smaller id, if there is
    any. Rows without an id are kept.
    """
    docs = docs.select(*COLUMNS)
    named = docs.where("doc_id IS NOT NULL")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.join(_copies(docs), "doc_id", "left_anti").select(*COLUMNS)
    with Scratch(spark, "repeated-ids") as scratch:
        # Numbers in the order of the ids tell apart the texts of one id.
        rows = scratch.store(
            named.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", F.xxhash64("text"))
            .withColumn("row", F.monotonically_increasing_id())
            .unionByName(docs.where("doc_id IS NULL").withColumn("row", F.lit(None).cast("long"))))
        copies = _copies(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
        kept = rows.join(copies, "row", "left_anti")
        return scratch.keep(kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(
            kept.where("doc_id IS NULL")).select(*COLUMNS))


def _copies(docs: DataFrame) -> DataFrame:
    """The ids of near-duplicates of a document with a smaller id."""
    return near_duplicates(docs, n=5, percent=80).where("component_id <> doc_id").select("doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item, in whatever order."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select(*COLUMNS).join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by the names of their kinds."""
    detector = personal_data.train_detector(docs)
    return docs.withColumn("text", personal_data.redact(F.col("text"), detector)).withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), bpe.read_vocabulary(spark)).alias("tokens"))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(STAGES[-1][1](spark, docs, sf_dir))
