"""Reading a staging folder of delivered CSV files as lines, and listing its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck.runtime import Scratch


def relative_path(path: Column, root: str) -> Column:
    """The part of a file's address below ``root``."""
    return F.substring_index(path, root.rstrip("/").split("://")[-1] + "/", -1)


def read_stage_lines(spark: SparkSession, url: str, scratch: Scratch) -> DataFrame:
    """Every file under ``url`` as lines: file_path (relative to ``url``), line_number from 1, line.

    Large files are read by many tasks, each its own blocks. A final line break does not start an
    extra line, and a carriage return before a line break is dropped. The lines are stored once, in
    ``scratch``.
    """
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(url)
    return number_lines(lines.select(
        relative_path(F.col("_metadata.file_path"), url).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), "value"), scratch)


def number_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """``file_path``, ``line_number`` and ``line`` of lines read as ``file_path``, ``block`` and ``value``.

    A task reads the lines of a block in order, so they are numbered within their block there.
    The numbers of lines in a file's earlier blocks are added from one row per block.
    """
    stored = scratch.store(lines.select(
        "file_path", "block", F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r$", "").alias("line")))
    in_file = Window.partitionBy("file_path").orderBy("block")
    blocks = stored.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines")).select(
        "file_path", "block", (F.sum("lines").over(in_file) - F.col("lines") - F.col("first") + 1).alias("shift"))
    return stored.join(blocks, ["file_path", "block"]).select(
        "file_path", (F.col("at") + F.col("shift")).alias("line_number"), "line")


def list_stage(spark: SparkSession, url: str) -> DataFrame:
    """The files under ``url`` with their sizes; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(url)
        .select(F.col("path").alias("file_path"), F.col("length").alias("bytes"))
    )


def read_staged_csv(spark: SparkSession, url: str, schema, quoted: bool = True, strict: bool = True) -> DataFrame:
    """Every CSV file under ``url`` with the given schema, skipping each file's header line.

    Fields may be enclosed in double quotes, with a doubled quote inside standing for one;
    ``\\N`` is NULL, a bare empty field is NULL and a quoted empty field an empty string.
    ``quoted=False`` reads files that never quote. ``strict`` fails the read on a malformed
    line instead of filling NULLs.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("nullValue", "\\N")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
    )
    reader = reader.option("quote", '"').option("escape", '"') if quoted else reader.option("quote", "")
    return reader.csv(url)
