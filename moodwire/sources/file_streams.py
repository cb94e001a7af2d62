"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

# Limits micro-batch size when processing a backlog, so a failure loses at most one batch of work.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def open_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream rows from existing and new files in a directory or matching a glob."""
    if "maxFilesPerTrigger" not in options:
        default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options = {"maxBytesPerTrigger": str(batch_bytes or default_bytes), **options}
    return spark.readStream.load(path, file_format, schema, **options)
