"""Audits of declared table rules that Spark's Parquet tables do not enforce.

Every audit is an aggregation or an anti-join, so it runs distributed and returns only the
violations or a per-column summary. Large tables are dealt by a key before their rows are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livedeck.functions.text import char_length


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt by columns into all shuffle partitions, to compare rows that are equal in them.

    Compared as they are read, the rows of a whole file block would lie in one task's memory, and
    columns of ids unpack to many times their stored size. The number of partitions is given, as
    small rows would otherwise be put together again until a task holds millions of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def counted_rows(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``_n``, the number of times each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_rows (all rows, repeats included)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns])
        ).alias("_c")
    ).select(F.lit(table_name).alias("table_name"), "_c.*")


def key_rendering(cols: list[str]) -> Column:
    """A key written as its parts in order, as decimal integers joined by ``|``, NULL as ``NULL``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def key_violations(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key values with a NULL part or carried by more than one row.

    Returns table_name, key_value, rows (repeats included) and distinct_rows.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (
        counted_rows(dealt(df, *key))
        .groupBy(*key)
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(has_null | (F.col("rows") > 1))
        .select(F.lit(table_name).alias("table_name"), key_rendering(key).alias("key_value"), "rows", "distinct_rows")
    )


def orphan_values(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str],
                  small_parent: bool = False) -> DataFrame:
    """Distinct non-NULL child values absent from the parent, with the child rows carrying them.

    A NULL in any child column passes. ``small_parent`` broadcasts the parent side; pass it
    only for parents whose size has a known bound, such as a table keyed by a 16-bit id.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    counts = child.filter(present).groupBy(*child_cols).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(*[F.col(p).cast(child.schema[c].dataType).alias(c) for p, c in zip(parent_cols, child_cols)])
    keys = keys.dropDuplicates()
    if small_parent:
        keys = F.broadcast(keys)
    return counts.join(keys, child_cols, "left_anti")


def length_summary(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Per limited column: max_allowed, over_limit_rows and max_length in code points."""
    aggs = []
    for c, n in limits.items():
        aggs.append(F.count_if(char_length(F.col(c)) > n).alias(f"{c}__over"))
        aggs.append(F.max(char_length(F.col(c))).alias(f"{c}__max"))
    summary = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(n).cast("int").alias("max_allowed"),
            F.col(f"{c}__over").cast("long").alias("over_limit_rows"),
            F.col(f"{c}__max").cast("int").alias("max_length"),
        )
        for c, n in limits.items()
    ]
    return summary.select(F.explode(F.array(*rows)).alias("_c")).select(F.lit(table_name).alias("table_name"), "_c.*")


def rule_reasons(rules: dict[str, Column]) -> Column:
    """Names of the broken rules, sorted ascending; an empty array when none is broken.

    A rule whose test is NULL counts as not broken.
    """
    flags = [F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in sorted(rules.items())]
    return F.filter(F.array(*flags), lambda r: r.isNotNull())


def over_limit(c: str, n: int) -> Column:
    return char_length(F.col(c)) > n
