"""Archive micro-batches by batch timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.sources import archive, folders

_BATCH_TIMESTAMP_COLUMN = "_batch_millis"


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp column required by :func:`archive_batch`.

    In a stream, ``current_timestamp`` is the batch start time recorded in the checkpoint, so a
    replayed batch gets the same timestamp and output directory as its first attempt.
    """
    return stream.withColumn(
        _BATCH_TIMESTAMP_COLUMN, F.unix_millis(F.current_timestamp())
    )


def archive_batch(batch: DataFrame, line: Column, path: str) -> None:
    """Write one ``line`` per row to a per-batch directory, skipping empty batches."""
    folders.create(batch.sparkSession, path)
    (batch_millis,) = batch.agg(F.max(_BATCH_TIMESTAMP_COLUMN)).first()
    if batch_millis is not None:
        archive.write_batch(batch.select(line), path, batch_millis)
