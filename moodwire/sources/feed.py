"""Read the live feed from a landing directory populated by a receiver outside Spark.

Jobs accept any stream with the columns ``delivery_id``, ``received_at`` and ``payload``, so this
source can be swapped for another.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas
from moodwire.sources.file_streams import open_stream

FileFormat = Literal["parquet", "json"]


def read(
    spark: SparkSession, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read deliveries from the files currently in a directory."""
    return spark.read.load(path, file_format, schemas.DELIVERY)


def read_stream(
    spark: SparkSession, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Stream deliveries from existing and new files in a directory."""
    return open_stream(spark, path, schemas.DELIVERY, file_format)
