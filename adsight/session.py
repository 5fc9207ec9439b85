"""Where jobs keep intermediate data: always under the cluster's checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a local master with none configured, a fresh folder is created and set, so tests
    and laptops work; on a cluster a missing setting is an error, because intermediate
    data must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="adsight-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's written tables."""
    root = checkpoint_root(spark)
    return _join(root, f"adsight-{label}-{uuid.uuid4().hex}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts lineage like a reliable checkpoint but computes the data once (a checkpoint of an
    uncached plan runs it twice: once for the action, once to write). The written table
    is on shared storage, so losing an executor later does not lose it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entries_of(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any storage that Spark can reach, without hidden ones and those that
    writers keep for themselves; none if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return [name for name in names if not name.startswith(("_", "."))]


class RoundTable:
    """The written table of an iteration, of which only the latest round is kept.

    Each round reads the table of the one before and is written under a new name; then the
    older one, which this object wrote itself, is removed. So an iteration takes the room of
    two rounds at most, however long it runs.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label, self._path = spark, label, None

    def replace(self, df: DataFrame) -> DataFrame:
        older, self._path = self._path, scratch_path(self._spark, self._label)
        df.write.parquet(self._path)
        if older is not None:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(older)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(self._path)
