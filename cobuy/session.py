"""Session settings the jobs rely on.

Intermediate tables and lineage cuts go to the shared folder the cluster
names in ``spark.checkpoint.dir``; the jobs never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the context or from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder for one run's intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cobuy-{name}-{uuid.uuid4().hex}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    return bool(sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
                or sc.getConf().get("spark.checkpoint.dir"))


ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """A task for every ``rows_per_task`` rows, or as many as the session's shuffles have if that is more."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


@contextmanager
def shuffles_for(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> Iterator[None]:
    """Within a ``with`` block, shuffles have the ``tasks_for`` that many rows, so a task's memory doesn't grow with the table.

    This holds for tables that are written within the block. Its end restores the session's setting.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks_for(spark, rows, rows_per_task))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, for results that feed several branches of a plan.

    The rows are stored below the checkpoint folder, which also cuts the lineage: a
    lost executor costs a re-read. A session without such a folder keeps them in Spark's cache.
    """
    return stored(df, "table") if has_checkpoint_dir(df.sparkSession) else df.persist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it from there.

    Later readers fetch only the columns they need, and a lost executor costs a
    re-read. The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once and read from there within a ``with`` block, whose end deletes it.

    For steps that run again and again, so that their intermediate tables don't pile up.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
