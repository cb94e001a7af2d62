"""Time range filters for finding the stored rows that a new batch can affect.

A watermark would bound a job's state by dropping late data. Jobs that cannot drop rows keep their
history in a table instead, and read back only the time range that a batch affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.times import to_micros


class TimeRange:
    """The range from the minimum to the maximum value of a timestamp column in one batch."""

    def __init__(self, batch: DataFrame, column: str) -> None:
        epoch_micros = F.unix_micros(column)
        self._column = column
        self._first, self._last = batch.agg(
            F.min(epoch_micros), F.max(epoch_micros)
        ).first()

    def covers(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> Column:
        """Return a range predicate on the same column, extended by ``before`` and ``after``."""
        if self._first is None:
            return F.lit(False)
        bounds = (self._first - to_micros(before), self._last + to_micros(after))
        return F.col(self._column).between(
            *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )


def around(
    stored: DataFrame, batch: DataFrame, column: str, margin: timedelta = timedelta()
) -> DataFrame:
    """Return the ``stored`` rows within ``margin`` of the time range of ``batch``."""
    return stored.filter(TimeRange(batch, column).covers(margin, margin))
