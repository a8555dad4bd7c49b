"""Session helpers: where jobs may write intermediate tables, and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` or from a directory already
    given to ``SparkContext.setCheckpointDir``. Only a local-mode session with
    neither (as in tests) gets a fresh local folder; on a cluster the setting
    is required, so jobs never write to a machine-local folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="keelson-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark)
    return _join(root, f"keelson-{label}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(_join(folder, f"{name}.parquet"))


def at_once[T](*steps: Callable[[], T]) -> list[T]:
    """The results of steps that start Spark jobs and don't need each other, all run at the same time.

    Many jobs of an iterative algorithm are too small for all cores; those of another step use the rest.
    """
    with ThreadPoolExecutor(len(steps)) as threads:
        running = [threads.submit(inheritable_thread_target(step)) for step in steps]
        return [step.result() for step in running]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between rounds of iterative algorithms so plans stay small and a lost
    executor never forces a recomputation from the first round. The rows are
    cached while the checkpoint is written, so they are computed only once,
    and the cache is released once the files are written.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back.

    An aggregate, and a checkpoint of one, keeps its rows partitioned by its
    keys, so Spark can't split the hot keys of a table that joins it. A stored
    table has no partitioning and a known size: the join splits hot keys at run
    time, or broadcasts the table where it is small.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
