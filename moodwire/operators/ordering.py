"""Deduplication, top-N and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire import workspace

ROWS_PER_SORT = 1_000_000

Order = Sequence[Column | str]


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by the ``order`` columns, plus ``aggregates``."""
    return _select_row_per_key(
        rows, keys, F.max_by(_non_key_struct(rows, keys), F.struct(*order)), aggregates
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by the ``order`` columns, plus ``aggregates``."""
    return _select_row_per_key(
        rows, keys, F.min_by(_non_key_struct(rows, keys), F.struct(*order)), aggregates
    )


def top(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``rank_no``. Each task keeps only ``count`` rows."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``rank_no``.

    Spark applies the limit in each task, so skewed groups are trimmed before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def collect_top_n(
    rows: DataFrame, group: str, order: Order, value: str, count: int
) -> DataFrame:
    """Collect ``value`` from the top ``count`` rows of each ``group`` into an ordered array."""
    top_values = F.sort_array(F.collect_list(F.struct("rank_no", value)))[value]
    return (
        top_per_group(rows, [group], order, count)
        .groupBy(group)
        .agg(top_values.alias(value))
    )


def add_row_numbers(
    rows: DataFrame,
    order: Order,
    name: str,
    groups: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``name``.

    Inputs of up to ``ROWS_PER_SORT`` rows use a single window. Larger inputs are range-partitioned
    and numbered in parallel, with each partition offset by the preceding partitions' row counts.
    The input is counted first unless ``at_most`` gives an upper bound on its row count.
    """
    if at_most is None:
        rows = workspace.checkpoint(rows)
        at_most = rows.count()
    if at_most <= ROWS_PER_SORT:
        row_num = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        return rows.withColumn(name, row_num.cast("bigint"))

    partition_keys = [*groups, "_slice"]
    partitioned = workspace.materialize(
        rows.repartitionByRange(*groups, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(*groups).orderBy("_slice"))
    counts = partitioned.groupBy(*partition_keys).count()
    offsets = counts.select(
        *partition_keys, (running_count - F.col("count")).alias("_start")
    )
    row_num = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
    numbered = partitioned.join(offsets, partition_keys).withColumn(
        name, F.col("_start") + row_num
    )
    return numbered.select(*rows.columns, name)


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in keys))


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Select a row by aggregation, so each task shuffles one row per key regardless of skew."""
    grouped = rows.groupBy(*keys).agg(row_selector.alias("_winner"), *aggregates)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])
