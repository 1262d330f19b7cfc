"""Writing model tables and views to the session catalog."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

DEFAULT_DATABASE = "livedeck"
STAGING_DATABASE = "staging"


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"{database}.{name}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def split_name(table: str) -> tuple[str, str]:
    """(database, name) of ``database.name``, or of a bare name in the current database."""
    if "." in table:
        database, name = table.split(".", 1)
        return database, name
    return "", table


def save_table(writer: DataFrameWriter, spark: SparkSession, table: str) -> None:
    """``saveAsTable`` with the table's folder given explicitly, under its database's folder.

    A session without a persistent catalog forgets its tables when it ends while their
    folders stay; a managed table could then not be created again at the same place. With
    an explicit folder the table is external and an overwrite simply replaces its files.
    """
    writer.option("path", table_folder(spark, table)).saveAsTable(table)


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder of a table written by ``save_table``."""
    database, name = split_name(table)
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return posixpath.join(location.rstrip("/"), name)


def replace_buckets(rows: DataFrame, table: str, column: str, buckets: list[int]) -> None:
    """Replace the partitions ``buckets`` of ``table`` (partitioned by ``column``) with ``rows``.

    The rows are written to a new folder, and then each partition is pointed at its new files
    in one catalog statement. ``rows`` may therefore read the partitions it replaces, and a
    stop at any moment leaves every partition whole, old or new. The folder lies inside the
    table's own, hidden from partition discovery: writing the table whole removes it.
    """
    spark = rows.sparkSession
    folder = posixpath.join(table_folder(spark, table), f"_version-{uuid.uuid4().hex}")
    rows.hint("rebalance", column).write.partitionBy(column).parquet(folder)
    written = {r[0] for r in spark.read.schema(rows.schema).parquet(folder).select(column).distinct().collect()}
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for bucket in buckets:
        files = posixpath.join(folder, f"{column}={bucket}") if bucket in written else None
        point_bucket(spark, table, f"{column}={bucket}", files, f"{column}={bucket}" in known)
    spark.catalog.refreshTable(table)


def point_bucket(spark: SparkSession, table: str, partition: str, files: str | None, known: bool) -> None:
    """Let a partition of ``table`` read the folder ``files``; without files, it has no rows."""
    if files is None:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition})")
    elif known:
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition}) SET LOCATION '{files}'")
    else:
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({partition}) LOCATION '{files}'")


def write_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace a catalog table whole with ``df`` and return the stored table.

    The old table is dropped first, so readers may find none while the new one is written; a
    job whose readers must not notice publishes through a view. Returning the table read
    back gives callers the stored rows, not a recomputation.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    save_table(writer, spark, qualified(name, database))
    return spark.table(qualified(name, database))


def write_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view of the session, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_typed_table(spark: SparkSession, database: str, name: str, schema) -> DataFrame:
    """Create (or replace) an empty table with a declared schema in ``database``.

    Loads then append or overwrite into it; the schema is fixed up front, never inferred
    from the files.
    """
    ensure_database(spark, database)
    return write_table(spark.createDataFrame([], schema), name, database)


class Release:
    """Tables of one database that readers see change together.

    Each table exists twice, as ``<name>_a`` and ``<name>_b``. A release writes the copies that
    are not in use. One statement then points the view ``release`` at them, and with it the views
    ``<name>`` that readers use. Stopped before that, it has changed nothing that they see. The next
    release writes over the copies that this one retires, so storage does not grow, and readers
    have until then to finish.

        with Release(spark, "nightly") as release:
            events = release.write("events", events)
            release.write("sessions", sessions(events))
    """

    def __init__(self, spark: SparkSession, database: str):
        ensure_database(spark, database)
        self.spark, self.database = spark, database
        known = spark.catalog.tableExists(f"{database}.release")
        self.copy = "b" if known and spark.table(f"{database}.release").first().copy == "a" else "a"
        self.names: list[str] = []

    def __enter__(self) -> Release:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None:
            self.publish()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the unused copy of a table; returns it as stored."""
        self.names.append(name)
        return write_table(df, f"{name}_{self.copy}", self.database)

    def publish(self) -> None:
        """Let readers see all tables that were written."""
        for name in self.names:
            self._view(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.release AS SELECT '{self.copy}' AS copy")

    def _view(self, name: str) -> None:
        """A view of the copy in use, made when both copies can be told apart by it."""
        own, other = f"{self.database}.{name}_{self.copy}", f"{self.database}.{name}_{'ab'[self.copy == 'a']}"
        columns = ", ".join(f"`{c}`" for c in self.spark.table(own).columns)
        if not self.spark.catalog.tableExists(other):
            write_table(self.spark.table(own).limit(0), other.split(".", 1)[1], self.database)
        if not self.spark.catalog.tableExists(f"{self.database}.release"):
            self.spark.sql(f"CREATE VIEW {self.database}.release AS SELECT 'none' AS copy")
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            in_use = f"(SELECT copy FROM {self.database}.release)"
            self.spark.sql(f"CREATE VIEW {self.database}.{name} AS " + " UNION ALL ".join(
                f"SELECT {columns} FROM {self.database}.{name}_{copy} WHERE {in_use} = '{copy}'" for copy in "ab"))
