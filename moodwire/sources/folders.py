"""File and directory operations on any file system accessible to the Spark session."""

import os
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob matches any path. Its parent directory must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not fs.globStatus(hadoop_path.getParent()):
        raise FileNotFoundError(f"There is no folder to search for {pattern}")
    return bool(fs.globStatus(hadoop_path))


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory (empty if missing), fetching them from the JVM in one call."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [child.rpartition("/")[2] for child in joined_paths.split("\0") if child]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def mounted_at(spark: SparkSession, path: str) -> str | None:
    """Return the local path for ``path``, or None if it is only accessible through Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Atomically create a file or directory. Return False if it already exists.

    ``write`` populates a hidden staging path next to the target, which is then renamed into place.
    This relies on atomic renames, as Spark's own streaming checkpoints do.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    with _staging_path(spark, hadoop_path.getParent().toString()) as staged_path:
        write(staged_path)
        _move(fs, _path(spark, staged_path), hadoop_path)
    return True


def publish_partitions(
    spark: SparkSession, path: str, name: str, write: Callable[[str], None]
) -> None:
    """Like :func:`publish`, for each ``<path>/<partition>/<name>`` of a partitioned write.

    Each directory is committed independently. Existing ones are left unchanged, so a retry adds
    only the missing ones.
    """
    fs, _ = _resolve_hadoop_path(spark, path)
    path_cls = _get_hadoop_class(spark, "fs.Path")
    with _staging_path(spark, path) as staged_path:
        write(staged_path)
        for partition in (
            child for child in children(spark, staged_path) if "=" in child
        ):
            for subdir in (partition, f"{partition}/{name}"):
                if not fs.exists(target := path_cls(f"{path}/{subdir}")):
                    _move(fs, path_cls(f"{staged_path}/{subdir}"), target)
                    break


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def remove_children(spark: SparkSession, own_folder: str, names: Iterable[str]) -> None:
    """Like :func:`remove`, but delete only the subdirectories listed in ``names``.

    On a mounted file system, the deletes run in parallel on the executors.
    """
    if mount_path := mounted_at(spark, own_folder):
        paths = [
            f"{mount_path}/{name}"
            for name in set(os.listdir(mount_path)).intersection(names)
        ]
        spark.sparkContext.parallelize(paths).foreach(shutil.rmtree)
        return
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    path_cls = _get_hadoop_class(spark, "fs.Path")
    for name in set(children(spark, own_folder)).intersection(names):
        fs.delete(path_cls(hadoop_path, name), True)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Like :func:`remove`, but defer deletion until the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def _staging_path(spark: SparkSession, parent: str) -> Iterator[str]:
    staging_root = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        # Two hidden levels hide staged files even from readers whose glob matches the first level.
        yield f"{staging_root}/_draft"
    finally:
        remove(spark, staging_root)


def _move(fs: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(
            f"Could not publish {target.toString()}; is another job writing there?"
        )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path(spark, path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _path(spark: SparkSession, path: str) -> JavaObject:
    return _get_hadoop_class(spark, "fs.Path")(path)


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
