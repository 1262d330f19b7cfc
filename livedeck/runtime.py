"""Session set-up and shared locations for durable job state."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "livedeck", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Timestamps are instants and every date the jobs derive is a UTC date, so the session time
    zone is pinned to UTC. Adaptive execution coalesces small shuffle partitions and splits
    skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the session settings every job needs, on a session the caller already built."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset does the job pick a
    folder beside the warehouse, which is shared storage by configuration, and register it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse.rstrip("/"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder under the checkpoint root for one run of one job."""
    return posixpath.join(checkpoint_root(spark), "livedeck", job, run_id or uuid.uuid4().hex)


class Scratch:
    """Intermediate tables of one job run, under the shared checkpoint folder.

    ``store`` writes a DataFrame once and returns it read back, which cuts its lineage: a lost
    executor then costs a re-read, not a recomputation from the source. Leaving the ``with``
    block removes every table the run stored, except those passed to ``keep``; a result that
    the caller still reads must be kept.

        with Scratch(spark, "links") as scratch:
            pairs = scratch.store(pairs)
            return scratch.keep(pairs.groupBy("a").count())
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = state_dir(spark, job)
        self._stored: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure) -> None:
        self.drop_all()

    def store(self, df: DataFrame) -> DataFrame:
        path = posixpath.join(self.folder, uuid.uuid4().hex)
        self._stored.append(path)
        return self._written(df, path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` outside the tables that leaving the block removes."""
        return self._written(df, posixpath.join(self.folder, "result-" + uuid.uuid4().hex))

    def drop_all(self) -> None:
        for path in self._stored:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._stored = []

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
