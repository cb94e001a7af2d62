"""The main streaming job: filter the feed by keyword, then store, score and publish the posts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.functions.times import floor_time
from moodwire.operators import filters, ingest, joins, ordering, post_json, scoring
from moodwire.operators.scoring import Mode, Scorer
from moodwire.sources.search_index import SearchIndex
from moodwire.sources.tables import HistoryTable, StoredTable
from moodwire.sources.topics import Subscription, Topic
from moodwire.streaming import archiving, console
from moodwire.streaming.runner import RUN_FOREVER, BatchHandler, Schedule, StreamRunner

# In pooled mode, copies of a post in the same tumbling window of this length share a total.
POOL_PERIOD = timedelta(seconds=10)

_DELIVERED_POST_COLUMNS = ("delivery_id", "received_at", *schemas.POST_COLUMNS)
_DELIVERY_SCHEMA = "delivery_id bigint, received_at timestamp"
_POOL_KEYS = ["id", "batch_time"]


@dataclass(frozen=True)
class FeedJob:
    """Scores the original posts that mention a keyword. Each sink is optional.

    If ``input_topic`` is set, posts are buffered there, read back using ``subscription`` and
    deduplicated by delivery. ``index`` and ``archive`` receive unscored posts, and their writes
    are idempotent across restarts. ``scored_topic`` receives every scored message at least once,
    and ``show`` prints all scored messages.
    """

    scorer: Scorer
    checkpoint: str
    keywords: Sequence[str] = filters.DEFAULT_KEYWORDS
    mode: Mode = "per_post"
    input_topic: Topic | None = None
    scored_topic: Topic | None = None
    index: SearchIndex | None = None
    archive: str | None = None
    show: bool = True
    subscription: Subscription = Subscription()

    def run(self, deliveries: DataFrame, schedule: Schedule = Schedule()) -> None:
        """Process a stream of raw deliveries."""
        self.run_on_posts(
            ingest.parse_tracked_posts(deliveries, self.keywords), schedule
        )

    def run_on_posts(self, posts: DataFrame, schedule: Schedule = Schedule()) -> None:
        """Process a stream of already filtered posts, skipping the keyword filter.

        The input must have ``delivery_id`` and ``received_at`` in addition to the post columns.
        """
        spark = posts.sparkSession
        runner = StreamRunner(self.checkpoint)
        pools = (
            _pool_history(spark, self.checkpoint)
            if scoring.is_pooled(self.mode)
            else None
        )
        handler = partial(self._process, pools=pools)
        originals = filters.originals(posts).select(*_DELIVERED_POST_COLUMNS)
        if self.input_topic:
            originals = buffer_through_topic(
                runner, originals, self.input_topic, self.subscription
            )
            handler = _deduplicate_deliveries(
                handler, _delivery_history(spark, self.checkpoint)
            )
        runner.each_batch(
            "score", archiving.with_batch_timestamp(originals), handler
        ).run(schedule)

    def _process(
        self, batch: DataFrame, batch_key: str, pools: HistoryTable | None
    ) -> None:
        with workspace.cached(batch):
            if self.index:
                self.index.upsert(
                    batch,
                    [F.unix_micros("received_at"), F.col("delivery_id")],
                    batch_key,
                )
            if self.archive:
                archiving.archive_batch(batch, post_json.to_json(), self.archive)
            if pools:
                self._emit_pooled(batch, batch_key, pools)
            else:
                self._emit(self.scorer.per_post(batch))

    def _emit_pooled(
        self, batch: DataFrame, batch_key: str, pools: HistoryTable
    ) -> None:
        """Score and emit the batch's pools, re-emitting their posts from earlier batches.

        Re-emitted messages carry the updated total and a higher ``pool_size`` header.
        """
        if pools.has_batch(batch_key):
            return
        members = posts = batch.select(
            *_DELIVERED_POST_COLUMNS, pool_time(F.col("received_at"))
        )
        if (history := pools.around(posts, batch_key)) is not None:
            prior_members = joins.lookup_join(
                history, posts.select(*_POOL_KEYS).distinct(), _POOL_KEYS
            )
            members = posts.unionByName(prior_members)
        with workspace.cached(self.scorer.pools(members, _POOL_KEYS)) as totals:
            self._emit(
                scoring.join_pool_totals(members, totals, _POOL_KEYS), "pool_size"
            )
        pools.append(posts, batch_key)

    def _emit(self, scored: DataFrame, *extra_headers: str) -> None:
        messages = post_json.to_scored_messages(scored, _build_headers(*extra_headers))
        with workspace.cached(messages):
            if self.scored_topic:
                self.scored_topic.publish(messages)
            if self.show:
                console.print_lines(messages.select("msg_value"))


def compact_history(
    spark: SparkSession, checkpoint: str, retention: timedelta | None = None
) -> None:
    """Compact the history of a stopped :class:`FeedJob`, expiring rows beyond ``retention``."""
    _delivery_history(spark, checkpoint).compact(retention)
    _pool_history(spark, checkpoint).compact(retention)


def buffer_through_topic(
    runner: StreamRunner, posts: DataFrame, topic: Topic, subscription: Subscription
) -> DataFrame:
    """Publish a stream of delivered posts to ``topic`` and return the stream read back from it."""

    def publish_batch(batch: DataFrame, _batch_key: str) -> None:
        topic.publish(post_json.to_messages(batch, _build_headers()))

    runner.each_batch("buffer", posts, publish_batch)
    decoded = post_json.decode(topic.read_stream(subscription), "msg_value")
    return with_delivery_metadata(decoded).select(*_DELIVERED_POST_COLUMNS)


def with_delivery_metadata(messages: DataFrame) -> DataFrame:
    """Add ``delivery_id`` and ``received_at`` from the headers of this job's messages."""
    received_at = F.timestamp_micros(_read_header("received_micros"))
    return messages.withColumns(
        {
            "delivery_id": _read_header("delivery_id"),
            "received_at": F.coalesce(received_at, "sent_at"),
        }
    )


def final_pooled_messages(messages: DataFrame) -> DataFrame:
    """Return each delivery's final pooled message, the one with the largest ``pool_size``."""
    enriched = with_delivery_metadata(messages).withColumn(
        "pool_size", _read_header("pool_size")
    )
    projected = enriched.select(
        "delivery_id", "received_at", "pool_size", "msg_key", "msg_value"
    )
    return ordering.last_per_key(projected, ["delivery_id"], ["pool_size"])


def pool_time(received_at: Column) -> Column:
    """Return the start of a delivery's pooling window as ``batch_time``."""
    return floor_time(received_at, POOL_PERIOD).alias("batch_time")


def view_feed(
    deliveries: DataFrame,
    checkpoint: str,
    keywords: Sequence[str] = (),
    schedule: Schedule = RUN_FOREVER,
    num_rows: int = 10,
    record_in: StoredTable | None = None,
) -> None:
    """Print the first ``num_rows`` posts of every batch, and optionally store the full batch."""

    def show_batch(batch: DataFrame, batch_key: str) -> None:
        batch.show(num_rows, truncate=False)
        if record_in:
            record_in.append(batch, batch_key)

    posts = ingest.parse_tracked_posts(deliveries, keywords).drop("received_at")
    StreamRunner(checkpoint).each_batch("view", posts, show_batch).run(schedule)


def _deduplicate_deliveries(
    handler: BatchHandler, history: HistoryTable
) -> BatchHandler:
    """Drop duplicates caused by a publisher restart. Other producers' messages pass through."""
    dedup_keys = ["delivery_id", "received_at"]

    def process_new_deliveries(batch: DataFrame, batch_key: str) -> None:
        if history.has_batch(batch_key):
            return
        with workspace.cached(batch):
            new_deliveries = batch.dropna(subset=dedup_keys).dropDuplicates(dedup_keys)
            if (prior_deliveries := history.around(batch, batch_key)) is not None:
                new_deliveries = new_deliveries.join(
                    prior_deliveries, dedup_keys, "left_anti"
                )
            handler(
                new_deliveries.unionByName(batch.filter("delivery_id IS NULL")),
                batch_key,
            )
            history.append(batch, batch_key)

    return process_new_deliveries


def _delivery_history(spark: SparkSession, checkpoint: str) -> HistoryTable:
    return HistoryTable(
        spark, f"{checkpoint}/deliveries", _DELIVERY_SCHEMA, "received_at"
    )


def _pool_history(spark: SparkSession, checkpoint: str) -> HistoryTable:
    schema = f"{_DELIVERY_SCHEMA}, {schemas.POST}, batch_time timestamp"
    return HistoryTable(spark, f"{checkpoint}/pools", schema, "batch_time")


def _build_headers(*extra_columns: str) -> Column:
    """Build message headers for the delivery metadata, which the post JSON has no fields for."""
    values = {
        "delivery_id": F.col("delivery_id"),
        "received_micros": F.unix_micros("received_at"),
    }
    values |= {name: F.col(name) for name in extra_columns}
    map_args = (
        arg
        for name, value in values.items()
        for arg in (F.lit(name), value.cast("string"))
    )
    return F.create_map(*map_args).alias("headers")


def _read_header(name: str) -> Column:
    return F.col("headers")[name].try_cast("bigint")
