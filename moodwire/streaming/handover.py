"""Score an existing topic: stream from the starting offsets and backfill earlier messages."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators import post_json
from moodwire.operators.scoring import Scorer
from moodwire.sources import topics, word_lists
from moodwire.sources.tables import StoredTable
from moodwire.sources.topics import Subscription, Topic
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

_SCORES_SCHEMA = (
    "partition_no bigint, msg_offset bigint, route string, "
    "id string, state_code string, sentiment bigint"
)


class TopicScores:
    """Scores each message containing a valid post once, using the starter word list by default.

    The stream starts at the topic's latest offsets, so it need not wait for the backfill. These
    offsets are persisted in ``base_path`` on first use and mark exactly where the backfill ends.
    """

    def __init__(
        self,
        topic: Topic,
        base_path: str,
        scorer: Scorer | None = None,
        subscription: Subscription = Subscription("latest"),
    ) -> None:
        self._topic = topic
        self._checkpoint = f"{base_path}/checkpoint"
        self._scorer = scorer or Scorer(word_lists.load_starter_entries(topic.spark))
        self._subscription = replace(subscription, record_in=base_path)
        self._scores = StoredTable(
            topic.spark, f"{base_path}/scores", _SCORES_SCHEMA, _deduplicate_scores
        )

    def scores(self) -> DataFrame:
        """Return the messages scored so far, each with its ``route``: ``live`` or ``backfill``."""
        return self._scores.read()

    def follow(self, schedule: Schedule = RUN_FOREVER) -> None:
        """Score new messages, resuming from the checkpoint on restart."""
        offsets = topics.start_offsets(self._topic, self._subscription)
        messages = self._topic.read_stream(
            replace(self._subscription, start=offsets or "earliest")
        )

        def append_scores(batch: DataFrame, batch_key: str) -> None:
            self._scores.append(self._scored(batch, "live"), batch_key)

        StreamRunner(self._checkpoint).each_batch("score", messages, append_scores).run(
            schedule
        )

    def backfill(self) -> None:
        """Score the messages before the stream's starting offsets. This is idempotent."""
        if offsets := topics.start_offsets(self._topic, self._subscription):
            self._scores.append(
                self._scored(self._topic.read(offsets), "backfill"), "backfill"
            )

    def _scored(self, messages: DataFrame, route: str) -> DataFrame:
        posts = post_json.decode(messages, "msg_value", on_malformed="drop")
        scored = self._scorer.per_post(posts).withColumn("route", F.lit(route))
        return scored.select(
            "partition_no", "msg_offset", "route", "id", "state_code", "sentiment"
        )


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return scores.distinct()
