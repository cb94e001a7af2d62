"""Streaming join of replies to their parent statuses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moodwire import workspace
from moodwire.functions.times import HOUR
from moodwire.operators import conversations, ingest
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import HistoryTable, StoredTable
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

_SEEN_SCHEMA = "delivery_id bigint, received_at timestamp, status_id bigint, reply_to bigint, sentiment bigint"
_PAIRS_SCHEMA = (
    "reply_delivery_id bigint, parent_delivery_id bigint, parent_id string, "
    "reply_sentiment bigint, parent_sentiment bigint"
)


class ReplyPairs:
    """Emits each reply-parent pair once, in the micro-batch where its second delivery arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, join_window: timedelta = HOUR
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._within = join_window
        self._seen = HistoryTable(spark, f"{folder}/seen", _SEEN_SCHEMA, "received_at")
        self._pairs = StoredTable(spark, f"{folder}/pairs", _PAIRS_SCHEMA)

    def pairs(self) -> DataFrame:
        """Return the pairs matched so far, with the sentiment of both reply and parent."""
        return self._pairs.read()

    def run(
        self, deliveries: DataFrame, scorer: Scorer, schedule: Schedule = RUN_FOREVER
    ) -> None:
        """Join replies to their parents in a stream of raw deliveries."""

        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            if self._seen.has_batch(batch_key):
                return
            with workspace.temporary_table(
                scorer.per_post(batch_df).drop("text", "passion")
            ) as new_df:
                self._pairs.append(self._pairs_involving(new_df, batch_key), batch_key)
                self._seen.append(new_df, batch_key)

        statuses = ingest.parse_statuses(deliveries).select(
            "delivery_id", "received_at", "status_id", "reply_to", "text"
        )
        StreamRunner(self._checkpoint).each_batch("pair", statuses, process_batch).run(
            schedule
        )

    def compact(self, keep: timedelta | None = None) -> None:
        """Compact the stopped job's tables. ``keep`` is the retention period for status history."""
        self._pairs.compact()
        self._seen.compact(keep)

    def _pairs_involving(self, new_df: DataFrame, batch_key: str) -> DataFrame:
        history_df = self._seen.around(new_df, batch_key, self._within)
        if history_df is None:
            return conversations.join_replies_to_parents(new_df, new_df, self._within)
        new_reply_pairs = conversations.join_replies_to_parents(
            new_df, new_df.unionByName(history_df), self._within
        )
        return new_reply_pairs.union(
            conversations.join_replies_to_parents(history_df, new_df, self._within)
        )
