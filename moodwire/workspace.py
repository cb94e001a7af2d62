"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TRIVIAL_BYTES = 512 * 1024
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors.

    Falls back to a temporary folder only in local mode, when none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="moodwire-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/moodwire/{purpose}-{uuid.uuid4().hex}"


def spread(rows: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition rows from a stored table for a step that is expensive relative to its input size.

    Otherwise, Spark would coalesce the small partitions into a few tasks.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, len(rows.inputFiles())), *partition_keys)


def repartition_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Repartition the table at ``path`` if it is too small to give most cores an input split."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = folders.size(spark, path)
    leaves_cores_idle = (
        _TRIVIAL_BYTES < size_bytes <= _SMALLEST_SPLIT_BYTES * parallelism / 2
    )
    return rows.repartition(parallelism) if leaves_cores_idle else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Faster than :func:`materialize` for aggregates."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, enabling pruning and size estimates downstream.

    The table is removed when the application ends.
    """
    return IterationStore().save(rows)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the table is removed when the block ends."""
    store = IterationStore()
    try:
        yield store.save(rows)
    finally:
        store.clear(rows.sparkSession)


class IterationStore:
    """Stores the latest state of an iterative job as a table and deletes the previous state.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics. Estimates propagated
    through repeated self-joins grow without bound and slow down query planning.
    """

    def __init__(self) -> None:
        self._folder: str | None = None

    def save(self, state: DataFrame) -> DataFrame:
        """Write ``state`` and read it back. Previously returned DataFrames become unreadable."""
        spark = state.sparkSession
        folder = new_folder_path(spark, "intermediate")
        state.write.parquet(folder)
        folders.remove_at_exit(spark, folder)
        self.clear(spark)
        self._folder = folder
        return spark.read.schema(state.schema).parquet(folder)

    def clear(self, spark: SparkSession) -> None:
        """Remove the stored state."""
        if self._folder:
            folders.remove(spark, self._folder)
        self._folder = None
