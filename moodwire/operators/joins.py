"""Equi-joins that handle skewed join keys.

A side whose measured size is small enough is broadcast. Otherwise, the rows of each hot key are
distributed across several salts, and the other side's rows for that key are replicated once per
salt. With no hot keys, this reduces to a regular join.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from moodwire import workspace

BROADCAST_BYTES = 48 * 1024 * 1024
ROWS_PER_SALT = 100_000
MAX_SALTS = 2_000
# A key outside the 2,000 most frequent holds under 0.05% of the rows and is not salted.
MAX_HOT_KEYS = 2_000

_SLOT_BYTES = 8

Join = Callable[..., DataFrame]


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their estimated size is within the broadcast threshold."""
    row_bytes = F.lit(_SLOT_BYTES * (len(rows.columns) + 1))
    for field in rows.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def choose_join(largest_lookup: DataFrame) -> Join:
    """Choose a join function, with :func:`salted_join`'s signature, for lookups up to this size."""
    return _broadcast_join if fits_broadcast(largest_lookup) else salted_join


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` if small, else use a salted join. ``lookup`` should be cheap to read."""
    return choose_join(lookup)(rows, lookup, on, how)


def summary_join(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Run an inner :func:`lookup_join` with a summary whose ``size`` column counts rows per key.

    Hot keys are detected from that column, which avoids recounting the rows.
    """
    if fits_broadcast(summary):
        return _broadcast_join(rows, summary, on)
    return salted_join(
        rows, summary, on, counts=summary.select(*on, F.col(size).alias("count"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting any hot keys in ``rows``.

    Rows are counted by key unless ``counts`` provides the frequent keys and their ``count``.
    """
    return _Salting(rows.groupBy(*on).count() if counts is None else counts).join(
        rows, lookup, how
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner join, salting hot keys on both sides."""
    left_salting = _Salting(left.groupBy(*on).count())
    right_salting = _Salting(right.groupBy(*on).count())
    left = right_salting.repeat(left_salting.deal(left))
    right = left_salting.repeat(right_salting.deal(right))
    salt_columns = [*left_salting.columns, *right_salting.columns]
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], largest_lookup: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare ``rows`` once for repeated inner joins with different lookups.

    The rows are cached, pre-partitioned if needed, so only the lookups are shuffled or broadcast.
    """
    if fits_broadcast(largest_lookup):
        with workspace.cached(rows):
            yield lambda lookup: _broadcast_join(rows, lookup, on)
        return
    salting = _Salting(rows.groupBy(*on).count())
    join_keys = [*on, *salting.columns]
    salted = salting.deal(rows).repartition(*join_keys).sortWithinPartitions(*join_keys)
    with workspace.cached(salted):
        yield lambda lookup: salted.join(salting.repeat(lookup), join_keys).drop(
            *salting.columns
        )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return rows.join(F.broadcast(lookup), list(on), how)


def _row_hash(rows: DataFrame) -> Column:
    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.xxhash64(*starmap(to_hashable, rows.dtypes))


class _Salting:
    """Salting for up to ``MAX_HOT_KEYS`` hot keys, selected by their row ``count``.

    ``columns`` lists the salt column :meth:`deal` and :meth:`repeat` add (empty if no key is hot).
    """

    def __init__(self, counts: DataFrame) -> None:
        self._on = counts.drop("count").columns
        # Unique names avoid collisions with the caller's columns and those of other instances.
        self._salt, self._salts = (
            f"{prefix}_{uuid.uuid4().hex}" for prefix in ("_salt", "_salts")
        )
        salt_count = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
        hot_keys = (
            counts.filter(F.col("count") > ROWS_PER_SALT)
            .orderBy(F.desc("count"), *self._on)
            .limit(MAX_HOT_KEYS)
            .select(*self._on, salt_count.cast("int").alias(self._salts))
            .toArrow()
        )
        self.columns = [self._salt] if len(hot_keys) else []
        self._hot = (
            counts.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        joined = self.deal(rows).join(
            self.repeat(lookup), [*self._on, *self.columns], how
        )
        return joined.drop(*self.columns)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign salts round-robin, which spreads even exact duplicates within a partition.

        Each partition is first sorted by row hash, so a retried task assigns the same salts.
        """
        if not self.columns:
            return rows
        row_index = F.monotonically_increasing_id() + F.spark_partition_id()
        ordered = self._with_salts(rows).sortWithinPartitions(_row_hash(rows))
        salt = F.pmod(row_index, self._salts).cast("int")
        return ordered.withColumn(self._salt, salt).drop(self._salts)

    def repeat(self, rows: DataFrame) -> DataFrame:
        if not self.columns:
            return rows
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col(self._salts) - 1))
        return (
            self._with_salts(rows)
            .withColumn(self._salt, exploded_salts)
            .drop(self._salts)
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        joined = _broadcast_join(rows, self._hot, self._on, "left")
        return joined.withColumn(self._salts, F.coalesce(self._salts, F.lit(1)))
