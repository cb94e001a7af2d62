"""Utilities for running this package's Python code on executors in size-limited batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.sources import folders

BATCH_BYTES = 6 * 1024 * 1024
SLICE_BYTES = 8 * 1024 * 1024
SLICE_ROWS = 2_500

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = "moodwire"
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func``, which maps an Arrow array to one of the same length, as an Arrow UDF.

    Each call receives at most ``SLICE_BYTES``, unless a single value is larger. In-flight batches
    also use off-heap memory, so the session's batch size limit is set to ``BATCH_BYTES`` if unset.
    """
    spark = SparkSession.active()
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Mark as nondeterministic so Spark does not inline the UDF into every filter and projection.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](batch: Rows) -> Iterator[Rows]:
    """Yield consecutive non-empty slices within ``SLICE_ROWS`` and ``SLICE_BYTES``.

    A single-row slice may exceed the byte limit.
    """
    if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
        half = len(batch) // 2
        yield from iter_slices(batch[:half])
        yield from iter_slices(batch[half:])
    elif len(batch):
        yield batch


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be preinstalled."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = workspace.new_folder_path(spark, "code")
    path = f"{folder}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
    folders.write_file(spark, path, buffer.getvalue())
    folders.remove_at_exit(spark, folder)
    context.addPyFile(path)
    _shipped_contexts.add(context)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_module_sources(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()
