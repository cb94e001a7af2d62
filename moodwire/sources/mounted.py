"""Write, list and read large numbers of small files in a directory mounted on every executor.

Spark's readers keep the status of every file on the driver and plan each scan from it, which takes
far longer than reading the small files. Here the listing is a DataFrame and executors do the I/O.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace

_FILE_SCHEMA = "folder string, path string, file_name string, file_size bigint"
_FOLDERS_PER_TASK = 20_000


def list_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """List ``path``, ``file_name`` and ``file_size`` for files under each ``folder`` of ``root``.

    Only directories starting with ``prefix`` are scanned. As in Spark's readers, hidden,
    in-progress and empty files are skipped.
    """

    def walk_files(dir_name: str) -> Iterator[tuple[str, str, str, int]]:
        pending_dirs = [f"{root}/{dir_name}"]
        while pending_dirs:
            for entry in os.scandir(pending_dirs.pop()):
                if entry.name.startswith(("_", ".")) or entry.name.endswith(
                    "._COPYING_"
                ):
                    continue
                if entry.is_dir():
                    pending_dirs.append(entry.path)
                elif size := entry.stat().st_size:
                    yield dir_name, entry.path, entry.name, size

    with os.scandir(root) as entries:
        dir_names = [
            entry.name
            for entry in entries
            if entry.name.startswith(prefix) and entry.is_dir()
        ]
    sc = spark.sparkContext
    num_partitions = max(
        min(sc.defaultParallelism, len(dir_names)),
        1 + len(dir_names) // _FOLDERS_PER_TASK,
    )
    files_rdd = sc.parallelize(dir_names, num_partitions).flatMap(walk_files)
    return workspace.materialize(
        spark.createDataFrame(files_rdd, _FILE_SCHEMA, verifySchema=False)
    )


def read_content(path: Column | str) -> Column:
    """Read the small file at ``path`` as a binary column. Filtered-out rows trigger no reads."""

    def read_file(file_path: str) -> bytes:
        with open(file_path, "rb", buffering=0) as file:
            return file.readall()

    def read_all(file_paths: pa.Array) -> pa.Array:
        return pa.array(map(read_file, file_paths.to_pylist()), pa.binary())

    return F.arrow_udf(read_all, "binary")(path)


def write_partitioned(df: DataFrame, root: str) -> None:
    """Write (numeric partition value, line) rows as text files under ``<root>/<column>=<value>``.

    Each Spark partition must be sorted by the partition value. This bypasses Hadoop, which would
    spawn a process for each file and directory just to set its permissions.

    Creating a directory locks its parent, so tasks creating theirs directly in ``root`` would
    contend for the lock. Each task writes to its own hidden staging directory instead and moves
    the results into place.
    """
    partition_col, line_col = df.columns

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.txt"
        with tempfile.TemporaryDirectory(prefix="_staging-", dir=root) as staging_root:
            for partition_value, chunks in groupby(
                chain.from_iterable(map(_iter_partition_chunks, batches)), itemgetter(0)
            ):
                os.mkdir(staged_dir := f"{staging_root}/_draft")
                with open(f"{staged_dir}/{file_name}", "wb") as file:
                    file.writelines(text for _, text in chunks)
                _commit_staged_folder(
                    staged_dir, file_name, f"{root}/{partition_col}={partition_value}"
                )
        return iter(())

    terminated_line = (
        F.concat_ws("", line_col, F.lit("\n")).cast("binary").alias(line_col)
    )
    df.select(partition_col, terminated_line).mapInArrow(
        write_partition, "nothing int"
    ).collect()


def _iter_partition_chunks(block: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Group consecutive rows by partition value into (value, concatenated lines) pairs."""
    partition_values, lines = block.columns
    runs = pc.run_end_encode(partition_values)
    grouped_lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
    chunks = pc.binary_join(grouped_lines, pa.scalar(b"", lines.type))
    return zip(runs.values.to_pylist(), chunks.to_pylist())


def _commit_staged_folder(staged_dir: str, file_name: str, target_dir: str) -> None:
    """Rename ``staged_dir`` to ``target_dir``.

    If another task or attempt already created the target, move only the staged file into it.
    """
    try:
        os.rename(staged_dir, target_dir)
    except OSError:
        if not os.path.isdir(target_dir):
            raise
        os.replace(f"{staged_dir}/{file_name}", f"{target_dir}/{file_name}")
        os.rmdir(staged_dir)
