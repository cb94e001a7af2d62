"""Temporary overrides for Spark settings that cannot be passed as reader or writer options."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@contextmanager
def overridden(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the number of file listing tasks.

    By default Spark runs one listing task per directory, which is slow for small batches.
    """
    return overridden(
        spark, _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
    )
