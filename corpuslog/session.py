"""Session helpers: where jobs keep durable intermediate state."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream progress write below it, so the
    state survives the loss of any executor. The setting is read from the
    session and never invented here; a session without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no DataFrame needs any more.

    Spark only notices them when the driver's JVM collects garbage, which can
    come long after a job has filled the executors' disks.
    """
    gc.collect()
    # What the first collection lets go of can hold the last references to a shuffle.
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark's readers name files below it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose Spark write committed,
    that is, that hold a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(glob)
    if found is None:
        return []
    return sorted(st.getPath().getParent().toString() for st in found)


def new_attempt() -> str:
    """A fresh folder name for one attempt at writing a batch or version."""
    return f"attempt={uuid.uuid4().hex}"
