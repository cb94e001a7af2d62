"""Consumers of the post topic. Each writes to one sink, so they run and fail independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators import post_json
from moodwire.operators.parsing import OnMalformed
from moodwire.operators.scoring import Scorer
from moodwire.sources.search_index import SearchIndex
from moodwire.sources.topics import Topic
from moodwire.streaming import archiving
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner


def score_messages(
    messages: DataFrame,
    scorer: Scorer,
    scored_topic: Topic,
    checkpoint: str,
    schedule: Schedule = RUN_FOREVER,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Publish a scored message, keyed by post id, for every message that contains a valid post."""

    def publish_batch(posts: DataFrame, _batch_key: str) -> None:
        scored_topic.publish(post_json.to_scored_messages(scorer.per_post(posts)))

    posts = post_json.decode(messages.select("msg_value"), "msg_value", on_malformed)
    StreamRunner(checkpoint).each_batch(
        "score", posts.drop("msg_value"), publish_batch
    ).run(schedule)


def index_messages(
    messages: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    schedule: Schedule = RUN_FOREVER,
) -> None:
    """Upsert each post's last-sent valid message into the index, regardless of read order."""

    def upsert_batch(posts: DataFrame, batch_key: str) -> None:
        version = [F.unix_micros("sent_at"), F.col("partition_no"), F.col("msg_offset")]
        index.upsert(posts, version, batch_key)

    posts = post_json.decode(messages, "msg_value", on_malformed="drop")
    StreamRunner(checkpoint).each_batch(
        "index", posts.drop("msg_value"), upsert_batch
    ).run(schedule)


def archive_messages(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    schedule: Schedule = RUN_FOREVER,
) -> None:
    """Archive every non-null value as one line, without validation, in one directory per batch."""

    def write_batch(batch: DataFrame, _batch_key: str) -> None:
        archiving.archive_batch(batch, F.col("msg_value"), archive_path)

    values = archiving.with_batch_timestamp(messages.select("msg_value"))
    StreamRunner(checkpoint).each_batch("archive", values, write_batch).run(schedule)
