"""Start, monitor and stop the streaming queries that make up one job."""

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire import workspace
from moodwire.sources import folders

# Receives a micro-batch and its key. A batch that is replayed after a restart has the same key.
BatchHandler = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and timeout for a streaming job.

    Without an interval, the job processes all available input and stops. Otherwise it runs until
    the timeout, or until interrupted if there is none.
    """

    interval_seconds: float | None = 10
    timeout_seconds: float | None = 120


AVAILABLE_NOW = Schedule(interval_seconds=None, timeout_seconds=None)
RUN_FOREVER = Schedule(timeout_seconds=None)


class StreamRunner:
    """Collects a job's queries, upstream ones first, and runs them under one checkpoint folder."""

    def __init__(self, checkpoint: str) -> None:
        self._checkpoint = checkpoint
        self._writers: list[DataStreamWriter] = []

    def each_batch(self, name: str, stream: DataFrame, handler: BatchHandler) -> Self:
        """Add a query that passes every micro-batch to ``handler``."""
        return self._add(
            name, stream.writeStream.foreachBatch(_with_batch_keys(handler))
        )

    def each_update(
        self, name: str, aggregation: DataFrame, handler: BatchHandler
    ) -> Self:
        """Add a query that passes the updated rows of a streaming aggregation to ``handler``."""

        def commit_state_and_handle(updates_df: DataFrame, batch_key: str) -> None:
            # Force evaluation: Spark commits state only as rows are computed, and a handler may skip a replay.
            with workspace.cached(updates_df):
                updates_df.count()
                handler(updates_df, batch_key)

        writer = aggregation.writeStream.outputMode("update")
        return self._add(
            name, writer.foreachBatch(_with_batch_keys(commit_state_and_handle))
        )

    def append_to(self, name: str, stream: DataFrame, path: str) -> Self:
        """Add a query that appends every row to a Parquet table exactly once."""
        return self._add(
            name, stream.writeStream.format("parquet").option("path", path)
        )

    def transform(
        self,
        name: str,
        stream: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        is_inline: bool,
    ) -> DataFrame:
        """Apply the row-wise ``transform_fn`` and return the resulting stream.

        If ``is_inline`` is false, the function uses joins and aggregations that are unsupported on
        streaming DataFrames. A separate query applies it to each micro-batch and stages the result.
        """
        if is_inline:
            return transform_fn(stream)
        spark = stream.sparkSession
        staging_path = f"{self._checkpoint}/{name}-staged"

        def stage_batch(batch_df: DataFrame, batch_key: str) -> None:
            folders.publish(
                spark,
                f"{staging_path}/{batch_key}",
                transform_fn(batch_df).write.parquet,
            )

        self.each_batch(name, stream, stage_batch)
        folders.create(spark, staging_path)
        schema = transform_fn(spark.createDataFrame([], stream.schema)).schema
        return spark.readStream.schema(schema).parquet(
            staging_path, recursiveFileLookup=True
        )

    def run(self, schedule: Schedule) -> None:
        """Run until the schedule ends. If one query fails, stop them all and raise its error."""
        if schedule.interval_seconds is None:
            for writer in self._writers:
                with _managed_query(writer.trigger(availableNow=True)) as query:
                    query.awaitTermination()
            return
        interval = f"{int(schedule.interval_seconds * 1000)} milliseconds"
        with ExitStack() as stack:
            queries = [
                stack.enter_context(
                    _managed_query(writer.trigger(processingTime=interval))
                )
                for writer in self._writers
            ]
            _await_any_termination(queries, schedule.timeout_seconds)

    def _add(self, name: str, writer: DataStreamWriter) -> Self:
        self._writers.append(
            writer.option("checkpointLocation", f"{self._checkpoint}/{name}")
        )
        return self


def _with_batch_keys(handler: BatchHandler) -> Callable[[DataFrame, int], None]:
    """Pass ``handler`` a key prefixed with the query id, as batch ids start at 0 per checkpoint."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return on_batch


@contextmanager
def _managed_query(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def _await_any_termination(
    queries: list[StreamingQuery], timeout_seconds: float | None
) -> None:
    start_time = time.monotonic()
    while timeout_seconds is None or time.monotonic() - start_time < timeout_seconds:
        if any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            return
