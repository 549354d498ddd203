"""Where jobs keep their checkpoints and intermediate tables.

Jobs write state, staged inputs and sink output under the shared folder the
cluster names in ``spark.checkpoint.dir``, never under a machine-local
temporary folder, so a lost executor or a restarted driver finds them again.
Each run takes a fresh sub-folder; nothing here deletes anything.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Where materialized tables of this process are, for as long as someone holds them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without one (the machine is the whole cluster) gets
    a fresh folder of its own; any other session must name a shared folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardwindows-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "(SparkContext.setCheckpointDir or --conf spark.checkpoint.dir=...)"
        )
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "cardwindows", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its file system, unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder on its file system, in one step where that system can rename folders."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path(os.path.dirname(target)))
    if not store.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Have Spark remove the shuffle files of each query that ends within, instead of when the driver next frees memory.

    For queries whose result is written and read from there: on a long job the
    files of finished steps would otherwise fill the executors' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it from there.

    For inputs that are expensive to compute per row (decoded payloads) and
    are used by more than one branch of a plan: each branch reads the columns
    it needs of the written rows instead of recomputing them, and the lineage
    is cut, so a lost executor does not redo the work.
    """
    path = run_folder(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[written] = path
    return written


def remove_materialized(df: DataFrame) -> None:
    """Remove the files of a table that :func:`materialize` returned in this run, once nothing reads it any more."""
    path = _written.pop(df)
    hpath = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(hpath) and store.getFileStatus(hpath).isDirectory()
