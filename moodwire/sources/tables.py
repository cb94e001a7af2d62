"""Result tables stored as partitioned Parquet, tolerant of failed writes and replayed batches.

Each batch is an immutable partition, ``batch=<key>``, that is committed atomically. An append
therefore writes only its own rows, and a replay is detected with one path lookup. A separate job,
``compact``, merges the small partitions of a long-running stream and expires old rows by writing
a new table version. Concurrent writers are not supported.
"""

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moodwire import settings
from moodwire.functions.emotion import sum_columns
from moodwire.functions.times import to_micros
from moodwire.operators import history, ordering
from moodwire.sources import editions, folders

HISTORY_PERIOD = timedelta(hours=3)

Transform = Callable[[DataFrame], DataFrame]

_TIME_ENCODING_SETTING = "spark.sql.parquet.outputTimestampType"
# A micro-batch key has the form <stream name>-<batch id>.
_STREAM_KEY_PATTERN = r"\A(.+)-(\d+)\z"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StoredTable:
    """A table that supports append and overwrite. ``options`` are passed to the Parquet writer.

    ``combine`` aggregates rows while preserving their schema, for example by summing them per key.
    Reads reapply it across batches, so its result must not depend on how the rows were batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform = _identity,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._options = options or {}

    def read(self, pre_combine: Transform = _identity) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        root = _current_root(self._spark, self._path)
        rows = pre_combine(_load(self._spark, self._schema, root).drop("batch"))
        return (
            rows if _has_at_most_one_batch(self._spark, root) else self._combine(rows)
        )

    def is_combined(self) -> bool:
        """Return whether the table has at most one batch, so that a read is a plain scan."""
        return _has_at_most_one_batch(
            self._spark, _current_root(self._spark, self._path)
        )

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        """Append ``rows``, unless a batch with the same key has already been committed."""
        batch_path = f"{_current_root(self._spark, self._path)}/batch={batch_key or uuid.uuid4().hex}"
        folders.publish(
            self._spark, batch_path, _make_writer(self._combine(rows), **self._options)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, without combining them, and return the stored rows."""
        write = _make_writer(rows, **self._options)
        version_path = editions.replace(
            self._spark, self._path, lambda path: write(f"{path}/batch=merged")
        )
        return self._spark.read.schema(rows.schema).parquet(
            f"{version_path}/batch=merged"
        )

    def compact(self) -> None:
        """Merge all batches that can no longer be replayed into one partition."""
        stored = _load(
            self._spark, self._schema, _current_root(self._spark, self._path)
        )
        finalized, replayable = _split_replayable_batches(stored)
        merged = self._combine(finalized.drop("batch")).withColumn(
            "batch", F.lit("merged")
        )
        write = _make_writer(merged.unionByName(replayable), "batch", **self._options)
        editions.replace(self._spark, self._path, write)


def open_totals_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> StoredTable:
    """Open a table that sums all non-key columns per key."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*sum_columns(*rows.drop(*keys).columns))

    return StoredTable(spark, path, schema, sum_by_key)


class KeyedTable:
    """A table with one row per key that supports upserts and deletes.

    A change may carry a *version*, a list of integer columns. For each key the highest version
    wins, with ties going to the latest write. Key filters are pushed down to the file scan.
    Columns missing from the input are written as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._changes = StoredTable(
            spark,
            path,
            f"{schema}, _removed boolean, _version array<bigint>, _written_at bigint",
            lambda changes: ordering.last_per_key(
                changes, keys, ["_version", "_written_at"]
            ),
            options,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._rows_of(self._changes.read())

    def read_where(self, condition: Column) -> DataFrame:
        """Return current rows matching ``condition``, without shuffling other rows' values."""
        if self._changes.is_combined():
            return self._rows_of(self._changes.read().filter(condition))
        value_columns = [name for name in self._schema.names if name not in self._keys]

        def mask_unmatched_rows(changes: DataFrame) -> DataFrame:
            is_match = ~F.col("_removed") & condition.eqNullSafe(True)
            flagged = changes.withColumn("_removed", ~is_match)
            return flagged.withColumns(
                {
                    name: F.when(~F.col("_removed"), F.col(name))
                    for name in value_columns
                }
            )

        return self._rows_of(self._changes.read(mask_unmatched_rows))

    def upsert(
        self,
        rows: DataFrame,
        batch_key: str | None = None,
        version: Sequence[Column] = (),
    ) -> None:
        """Upsert ``rows`` by key, keeping any existing row that has a higher version."""
        self._changes.append(self._as_changes(rows, version), batch_key)

    def remove(self, keys: DataFrame, version: Sequence[Column] = ()) -> None:
        """Delete any rows with these keys by writing tombstones."""
        self._changes.append(
            self._as_changes(keys.select(self._keys), version, removed=True)
        )

    def revise(self, rows: DataFrame, removed_keys: DataFrame, batch_key: str) -> None:
        """Upsert ``rows`` and delete ``removed_keys`` in a single write."""
        tombstones = self._as_changes(removed_keys.select(self._keys), removed=True)
        self._changes.append(self._as_changes(rows).union(tombstones), batch_key)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, whose keys must be unique."""
        self._changes.replace(self._as_changes(rows))

    def merge(self, rows: DataFrame) -> DataFrame:
        """Rewrite the table, upserting ``rows`` regardless of version. Keys must be unique.

        Keys with a versioned tombstone stay deleted. Returns the stored table with each row's
        ``action``: ``inserted``, ``replaced`` or ``untouched``.
        """
        old, new = F.col("old"), F.col("new")
        is_versioned_tombstone = old["_removed"] & (F.size(old["_version"]) > 0)
        action = F.when(new.isNull(), "untouched").when(~old["_removed"], "replaced")
        merged = (
            self._packed(self._changes.read(), "old")
            .join(self._packed(self._as_changes(rows), "new"), self._keys, "full")
            .withColumn(
                "row",
                F.when(is_versioned_tombstone, old).otherwise(F.coalesce(new, old)),
            )
            .select(*self._keys, "row.*", action.otherwise("inserted").alias("action"))
        )
        return self._rows_of(self._changes.replace(merged), "action")

    def update(self, rows: DataFrame) -> None:
        """Rewrite the table, updating only the columns in ``rows`` by key. Keys must be unique."""
        joined = self._changes.read().join(
            self._packed(rows, "new"), self._keys, "left"
        )
        updated_columns = {
            name: F.when(F.isnull("new"), F.col(name)).otherwise(F.col("new")[name])
            for name in rows.drop(*self._keys).columns
        }
        self._changes.replace(joined.withColumns(updated_columns).drop("new"))

    def compact(self) -> None:
        """Compact the change log to roughly one record per key."""
        self._changes.compact()

    def _rows_of(self, changes: DataFrame, *extra_columns: str) -> DataFrame:
        return changes.filter(~F.col("_removed")).select(
            *self._schema.names, *extra_columns
        )

    def _packed(self, rows: DataFrame, struct_name: str) -> DataFrame:
        return rows.select(
            *self._keys, F.struct(*rows.drop(*self._keys).columns).alias(struct_name)
        )

    def _as_changes(
        self, rows: DataFrame, version: Sequence[Column] = (), removed: bool = False
    ) -> DataFrame:
        def conform_column(field: StructField) -> Column:
            source = F.col(field.name) if field.name in rows.columns else F.lit(None)
            return source.cast(field.dataType).alias(field.name)

        return rows.select(
            *map(conform_column, self._schema),
            F.lit(removed).alias("_removed"),
            F.array(*version).cast("array<bigint>").alias("_version"),
            F.lit(time.time_ns()).alias("_written_at"),
        )


class HistoryTable:
    """A stream's processed rows, partitioned by time period and then by batch.

    A batch lists and reads only the periods that its rows touch, regardless of the history's size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, period_no bigint"
        self._columns = StructType.fromDDL(schema).names
        self._time = time_column

    def has_batch(self, batch_key: str) -> bool:
        """Return whether the batch with this key has been fully committed."""
        return folders.exists(
            self._spark, f"{_current_root(self._spark, self._path)}/_done/{batch_key}"
        )

    def around(
        self, batch: DataFrame, batch_key: str, margin: timedelta = timedelta()
    ) -> DataFrame | None:
        """Return rows from other batches, including all within ``margin`` of a row in ``batch``.

        Returns None if none of the relevant period partitions exist.
        """
        root = _current_root(self._spark, self._path)
        if not folders.exists(self._spark, root):
            return None
        periods = F.explode(F.sequence(self._period(-margin), self._period(margin)))
        paths = (
            f"{root}/period_no={period}"
            for (period,) in batch.select(periods).distinct().collect()
        )
        existing_paths = [path for path in paths if folders.exists(self._spark, path)]
        if not existing_paths:
            return None
        other_batches = _load(self._spark, self._schema, root, *existing_paths).filter(
            F.col("batch") != batch_key
        )
        return history.around(other_batches, batch, self._time, margin).select(
            self._columns
        )

    def append(self, rows: DataFrame, batch_key: str) -> None:
        """Append a batch. A retry adds only the partitions that a failed attempt left out."""
        root = _current_root(self._spark, self._path)
        write = self._by_period(
            rows.select(*self._columns, F.lit(batch_key).alias("batch"))
        )
        folders.publish_partitions(self._spark, root, f"batch={batch_key}", write)
        folders.create(self._spark, f"{root}/_done/{batch_key}")

    def compact(self, keep: timedelta | None = None) -> None:
        """Merge each period's batches and expire rows more than ``keep`` older than the latest."""
        stored = _load(
            self._spark, self._schema, _current_root(self._spark, self._path)
        )
        finalized, replayable = _split_replayable_batches(stored)
        if keep is not None:
            micros = F.unix_micros(self._time)
            finalized = finalized.filter(
                micros + to_micros(keep) >= stored.agg(F.max(micros)).first()[0]
            )
        rows = finalized.withColumn("batch", F.lit("merged")).unionByName(replayable)
        editions.replace(self._spark, self._path, self._by_period(rows))

    def _period(self, offset: timedelta = timedelta()) -> Column:
        return F.expr(
            f"(unix_micros({self._time}) + {to_micros(offset)}) DIV {to_micros(HISTORY_PERIOD)}"
        )

    def _by_period(self, rows: DataFrame) -> Callable[[str], None]:
        """Return a writer range-partitioned by time, to limit files yet split skewed periods."""
        num_partitions = self._spark.sparkContext.defaultParallelism
        repartitioned = rows.repartitionByRange(
            num_partitions, self._time, F.xxhash64(*self._columns)
        )
        return _make_writer(
            repartitioned.withColumn("period_no", self._period()), "period_no", "batch"
        )


class SnapshotTable:
    """A summary of one stream, rewritten in full as a new table version by each batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self) -> DataFrame:
        """Return the snapshot as of the latest batch."""
        return self._edition(_current_root(self._spark, self._path))

    def advance(self, batch_key: str, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the prior snapshot once per batch; store and return the result."""
        batch_id = int(batch_key.rpartition("-")[2])
        old_path, new_path = (
            editions.version_path(self._path, batch_id + n) for n in (0, 1)
        )
        folders.publish(
            self._spark,
            new_path,
            lambda path: _make_writer(transform(self._edition(old_path)))(path),
        )
        return self._edition(new_path)

    def _edition(self, version_path: str) -> DataFrame:
        return _load(self._spark, self._schema, version_path).drop("batch")


def _current_root(spark: SparkSession, path: str) -> str:
    return editions.version_path(path, max(1, editions.latest_version(spark, path)))


def _has_at_most_one_batch(spark: SparkSession, root: str) -> bool:
    return folders.count_matches(spark, f"{root}/batch=*") <= 1


def _load(
    spark: SparkSession, schema: str, root: str, *partition_paths: str
) -> DataFrame:
    """Read the given partitions (all by default), including the ``batch`` column."""
    reader = spark.read.schema(f"{schema}, batch string")
    if not folders.exists(spark, root):
        return reader.parquet()
    with settings.limit_listing_parallelism(spark):
        return reader.option("basePath", root).parquet(*(partition_paths or [root]))


def _make_writer(
    rows: DataFrame, *partition_by: str, **options: str
) -> Callable[[str], None]:
    def write(path: str) -> None:
        # Spark's default timestamp encoding has no statistics for data skipping.
        with settings.overridden(
            rows.sparkSession, _TIME_ENCODING_SETTING, "TIMESTAMP_MICROS"
        ):
            rows.write.options(**options).partitionBy(*partition_by).parquet(path)

    return write


def _split_replayable_batches(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split off each stream's last batch, which may be replayed and must keep its own partition."""
    batch = F.col("batch")
    stream_name, batch_id = (
        F.regexp_extract(batch, _STREAM_KEY_PATTERN, group) for group in (1, 2)
    )
    batch_keys = (
        stored.select(batch).filter(batch.rlike(_STREAM_KEY_PATTERN)).distinct()
    )
    latest_keys = batch_keys.groupBy(stream_name).agg(
        F.max_by(batch, batch_id.cast("bigint"))
    )
    is_replayable = batch.isin([key for _, key in latest_keys.collect()])
    return stored.filter(~is_replayable), stored.filter(is_replayable)
