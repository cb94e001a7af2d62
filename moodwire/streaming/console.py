"""Print all rows of a batch to the driver's console."""

import bz2
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from moodwire import workspace


def print_lines(lines: DataFrame) -> None:
    """Print the non-null strings of a single-column DataFrame.

    Executors compress the lines into blocks. The driver fetches them one partition at a time and
    decompresses them individually, so it never holds more than one uncompressed block.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = "".join(
                f"{line}\n" for line in batch.column(0).drop_null().to_pylist()
            )
            yield pa.record_batch({"block": [bz2.compress(text.encode())]})

    with workspace.cached(lines.mapInArrow(compress_batches, "block binary")) as blocks:
        # Materialize the cache in parallel; the iterator would compute one partition at a time.
        blocks.count()
        for row in blocks.toLocalIterator(prefetchPartitions=True):
            print(bz2.decompress(row.block).decode(), end="")
