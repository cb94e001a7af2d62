"""Message topics backed by Kafka, or by a Parquet directory that emulates it.

Messages are read with ``partition_no``, ``msg_offset``, ``sent_at``, ``msg_key``, ``msg_value``
and ``headers``, a map of strings. To publish, only ``msg_value`` is required.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.sources import folders
from moodwire.sources.file_streams import open_stream

DEFAULT_BROKERS = "127.0.0.1:9092"
COMPRESSION = "gzip"
BATCH_MESSAGES_PER_CORE = 1_000_000

# Maps each partition to an offset. Omitted partitions default to their earliest offset.
Offsets = Mapping[int, int]

_HEADERS_TYPE = "map<string,string>"
_STORED_MESSAGE_SCHEMA = f"{schemas.MESSAGE}, headers {_HEADERS_TYPE}"
_STORED_MESSAGE_BYTES = 64
_MIN_OFFSET = -(2**63)


@dataclass(frozen=True)
class Subscription:
    """Consumer settings: starting offsets, messages per batch and source ``options``.

    Options are passed unchanged to the Spark source. An existing checkpoint overrides ``start``.
    To resume, a Parquet topic needs ``record_in``, a directory for persisting ``latest`` offsets.
    """

    start: Literal["earliest", "latest"] | Offsets = "earliest"
    batch_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    record_in: str | None = None


class Topic(Protocol):
    """A message log with at-least-once publishing. A failed send fails the job."""

    spark: SparkSession

    def end_offsets(self) -> Offsets:
        """Return the next offset to be assigned in each partition."""

    def read(self, before: Offsets | None = None) -> DataFrame:
        """Read all current messages, or only those below the ``before`` offsets."""

    def read_stream(self, subscription: Subscription = Subscription()) -> DataFrame:
        """Read the topic as a stream, consuming any backlog in batches of bounded size."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages, partitioned by key. Keyless messages are spread across partitions."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` apply to reads and writes."""

    spark: SparkSession
    name: str
    brokers: str = DEFAULT_BROKERS
    options: Mapping[str, str] = field(default_factory=dict)

    def end_offsets(self) -> Offsets:
        """Fetch the end offsets with a one-off stream from ``latest``, which reads no messages."""
        writer = self.read_stream(Subscription("latest")).writeStream.trigger(
            availableNow=True
        )
        checkpoint = workspace.new_folder_path(self.spark, "offsets")
        query = writer.start(format="noop", checkpointLocation=checkpoint)
        query.awaitTermination()
        folders.remove(self.spark, checkpoint)
        (source,) = json.loads(query.lastProgress.json)["sources"]
        return _parse_offsets(source["endOffset"][self.name])

    def read(self, before: Offsets | None = None) -> DataFrame:
        options = self._consumer_options("earliest")
        options["endingOffsets"] = self._position(
            "latest" if before is None else before
        )
        return _from_kafka(self.spark.read.load(format="kafka", **options))

    def read_stream(self, subscription: Subscription = Subscription()) -> DataFrame:
        default_limit = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {
            **self._consumer_options(subscription.start),
            "maxOffsetsPerTrigger": str(subscription.batch_messages or default_limit),
            **subscription.options,
        }
        return _from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        headers = F.map_entries(_column_or_null(messages, "headers", _HEADERS_TYPE))
        records = messages.select(
            _column_or_null(messages, "msg_key", "string").alias("key"),
            F.col("msg_value").alias("value"),
            headers.cast("array<struct<key:string,value:binary>>").alias("headers"),
        )
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.compression.type": COMPRESSION,
            "kafka.acks": "all",
            "topic": self.name,
            **self.options,
        }
        records.write.save(format="kafka", mode="append", **options)

    def _consumer_options(self, start: str | Offsets) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self._position(start),
            "includeHeaders": "true",
            **self.options,
        }

    def _position(self, position: str | Offsets) -> str:
        return (
            position
            if isinstance(position, str)
            else json.dumps({self.name: dict(position)})
        )


@dataclass(frozen=True)
class TableTopic:
    """A Parquet-backed topic for running without a broker, created on first use.

    Each write atomically appends a numbered segment that records its end offsets. Concurrent
    publishers are not supported. Streams read whole files, so their batch size is approximate.
    """

    spark: SparkSession
    path: str
    partitions: int = 8

    def end_offsets(self) -> Offsets:
        return self._ends_of(self._segment_count())

    def read(self, before: Offsets | None = None) -> DataFrame:
        folders.create(self.spark, self.path)
        reader = self.spark.read.schema(_STORED_MESSAGE_SCHEMA)
        messages = reader.parquet(self.path, recursiveFileLookup=True)
        return (
            messages
            if before is None
            else messages.filter(F.col("msg_offset") < _partition_offset(before))
        )

    def read_stream(self, subscription: Subscription = Subscription()) -> DataFrame:
        folders.create(self.spark, self.path)
        options = {"recursiveFileLookup": "true", **subscription.options}
        max_bytes = (
            subscription.batch_messages
            and subscription.batch_messages * _STORED_MESSAGE_BYTES
        )
        messages = open_stream(
            self.spark,
            self.path,
            _STORED_MESSAGE_SCHEMA,
            "parquet",
            max_bytes,
            **options,
        )
        return messages.filter(
            F.col("msg_offset") >= _partition_offset(start_offsets(self, subscription))
        )

    def publish(self, messages: DataFrame) -> None:
        key = _column_or_null(messages, "msg_key", "string")
        round_robin = F.col("arrival") + F.spark_partition_id()
        partition_key = F.when(key.isNull(), round_robin).otherwise(F.xxhash64(key))
        records = messages.withColumn(
            "arrival", F.monotonically_increasing_id()
        ).select(
            F.pmod(partition_key, F.lit(self.partitions)).alias("partition_no"),
            "arrival",
            F.current_timestamp().alias("sent_at"),
            key.alias("msg_key"),
            "msg_value",
            _column_or_null(messages, "headers", _HEADERS_TYPE).alias("headers"),
        )
        # Each task sorts its messages into one contiguous run per topic partition. Offsets can
        # then be assigned from the run sizes, without shuffling the messages.
        run = F.spark_partition_id() * self.partitions + F.col("partition_no")
        records = records.sortWithinPartitions("partition_no", "arrival").drop(
            "arrival"
        )
        records = records.withColumns(
            {"run": run, "msg_offset": F.monotonically_increasing_id()}
        )
        segment_count = self._segment_count()
        end_offsets = dict(self._ends_of(segment_count))
        offset_deltas = []
        with workspace.cached(records):
            run_stats = records.groupBy("run", "partition_no").agg(
                F.min("msg_offset"), F.count("*")
            )
            for run_no, partition_no, first_id, run_size in sorted(run_stats.collect()):
                start_offset = end_offsets.get(partition_no, 0)
                offset_deltas += [0] * (run_no - len(offset_deltas)) + [
                    start_offset - first_id
                ]
                end_offsets[partition_no] = start_offset + run_size
            delta = F.from_json(F.lit(json.dumps(offset_deltas)), "array<bigint>")[
                F.col("run")
            ]
            with_offsets = records.withColumn(
                "msg_offset", F.col("msg_offset") + delta
            ).drop("run")
            self._add_segment(segment_count + 1, with_offsets, end_offsets)

    def restore(self, messages: DataFrame) -> None:
        """Append messages from a topic dump, preserving partitions, offsets and timestamps."""
        segment_count = self._segment_count()
        end_offsets = dict(self._ends_of(segment_count))
        for partition_no, max_offset in (
            messages.groupBy("partition_no").max("msg_offset").collect()
        ):
            end_offsets[partition_no] = max(
                end_offsets.get(partition_no, _MIN_OFFSET), max_offset + 1
            )
        self._add_segment(segment_count + 1, messages, end_offsets)

    def _add_segment(
        self, segment_no: int, messages: DataFrame, end_offsets: Offsets
    ) -> None:
        def write(path: str) -> None:
            messages.write.parquet(path, compression=COMPRESSION)
            _write_offsets(self.spark, f"{path}/_ends", end_offsets)

        if not folders.publish(self.spark, self._segment(segment_no), write):
            raise FileExistsError(f"Another job is publishing to {self.path}")

    def _segment_count(self) -> int:
        names = filter(str.isdigit, folders.children(self.spark, self.path))
        return max(map(int, names), default=0)

    def _ends_of(self, segment_no: int) -> Offsets:
        return (
            _read_offsets(self.spark, f"{self._segment(segment_no)}/_ends")
            if segment_no
            else {}
        )

    def _segment(self, segment_no: int) -> str:
        return f"{self.path}/{segment_no:010d}"


def open_topic(spark: SparkSession, address: str, **kafka_options: str) -> Topic:
    """Open a Kafka topic for ``kafka://<brokers>/<name>``, or a Parquet topic for other paths."""
    if not address.startswith("kafka://"):
        return TableTopic(spark, address)
    brokers, _, name = address.removeprefix("kafka://").partition("/")
    if not name:
        raise ValueError(f"Expected kafka://<brokers>/<topic>, got {address!r}")
    return KafkaTopic(spark, name, brokers or DEFAULT_BROKERS, kafka_options)


def start_offsets(topic: Topic, subscription: Subscription) -> Offsets:
    """Resolve a subscription's starting offsets, reusing any persisted for ``latest``."""
    if subscription.start != "latest":
        return {} if subscription.start == "earliest" else subscription.start
    if not subscription.record_in:
        return topic.end_offsets()
    spark = topic.spark
    path = f"{subscription.record_in}/start_offsets.json"
    folders.publish(
        spark,
        path,
        lambda staging_path: _write_offsets(spark, staging_path, topic.end_offsets()),
    )
    return _read_offsets(spark, path)


def _partition_offset(offsets: Offsets) -> Column:
    """Look up the offset for each message's partition."""
    by_partition = F.from_json(F.lit(json.dumps(dict(offsets))), "map<string,bigint>")
    return F.coalesce(
        by_partition[F.col("partition_no").cast("string")], F.lit(_MIN_OFFSET)
    )


def _write_offsets(spark: SparkSession, path: str, offsets: Offsets) -> None:
    folders.write_file(spark, path, json.dumps(dict(offsets)).encode())


def _read_offsets(spark: SparkSession, path: str) -> Offsets:
    return _parse_offsets(json.loads(folders.read_file(spark, path)))


def _parse_offsets(raw_offsets: Mapping[str, int]) -> Offsets:
    return {int(partition): offset for partition, offset in raw_offsets.items()}


def _from_kafka(records: DataFrame) -> DataFrame:
    # Kafka allows duplicate header keys but a map does not, so keep the first occurrence.
    keys = F.col("headers.key")
    headers = F.filter(
        "headers", lambda header, i: F.array_position(keys, header["key"]) == i + 1
    )
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.map_from_entries(headers).cast(_HEADERS_TYPE).alias("headers"),
    )


def _column_or_null(messages: DataFrame, name: str, sql_type: str) -> Column:
    return F.col(name) if name in messages.columns else F.lit(None).cast(sql_type)
