"""Plans that encode, publish, consume and audit messages. Topics are simulated with tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs import exports
from moodwire.operators import post_json, stores
from moodwire.plans import shared_sql as sql
from moodwire.schemas import MESSAGE, POST_COLUMNS
from moodwire.sources import archive
from moodwire.sources.capture import Capture
from moodwire.streaming import consumers
from moodwire.streaming.handover import TopicScores
from moodwire.streaming.runner import AVAILABLE_NOW, StreamRunner

PLANNED_HANDOVER = datetime(2024, 3, 11, tzinfo=UTC)


def _messages_sql(rows: str, extra_members: str = "") -> str:
    return f"""
        SELECT id AS msg_key, json_object(
            'id', id, 'text', coalesce(text, ''), 'hashtags', {sql.array_distinct('hashtags')},
            'retweet', retweet, 'countryCode', country_code, 'stateCode', state_code, 'city', city
            {extra_members})::VARCHAR AS msg_value
        FROM {rows}"""


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize posts as JSON messages keyed by id."""
    return post_json.to_messages(Capture(spark, data_dir).texts("posts"))


ENCODE_POSTS_SQL = _messages_sql("posts")


def encode_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize posts as JSON messages that include their sentiment."""
    return post_json.to_scored_messages(Capture(spark, data_dir).scored_posts())


ENCODE_SCORED_SQL = _messages_sql(sql.SCORED_POSTS, ", 'sentiment', sentiment::VARCHAR")


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into posts, dropping malformed records."""
    messages = Capture(spark, data_dir).texts("topic_messages")
    return post_json.decode(messages, "msg_value", on_malformed="drop").select(
        *POST_COLUMNS
    )


DECODE_POSTS_SQL = f"SELECT {sql.POST_COLUMNS} FROM {sql.TOPIC_POSTS}"


def topic_sink_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all posts to a topic, keyed by id, and return its messages."""
    topic = Capture(spark, data_dir).new_topic("posts")
    topic.publish(encode_posts(spark, data_dir))
    return topic.read().select("msg_key", "msg_value")


TOPIC_SINK_KEYED_SQL = ENCODE_POSTS_SQL


def scored_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all posts, publish them to a topic and return its messages."""
    topic = Capture(spark, data_dir).new_topic("scored")
    topic.publish(encode_scored(spark, data_dir))
    return topic.read().select("msg_key", "msg_value")


SCORED_TOPIC_SINK_SQL = ENCODE_SCORED_SQL


def topic_sink_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archive lines into a topic without keys and return its messages."""
    capture = Capture(spark, data_dir)
    topic = capture.new_topic("replay")
    topic.publish(
        capture.table("archive_lines").select(F.col("line").alias("msg_value"))
    )
    return topic.read().select(
        F.col("partition_no").cast("int"), "msg_key", "msg_value"
    )


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic messages into a Parquet table and return its rows."""
    capture = Capture(spark, data_dir)
    runner = StreamRunner(capture.output("checkpoint"))
    output_path = capture.output("messages")
    runner.append_to("dump", capture.restore_topic().read_stream(), output_path).run(
        AVAILABLE_NOW
    )
    return spark.read.schema(MESSAGE).parquet(output_path)


TOPIC_SOURCE_SQL = "FROM topic_messages"


def stream_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score the post topic as a stream, and return the decoded output topic."""
    capture = Capture(spark, data_dir)
    scored_topic = capture.new_topic("scored")
    consumers.score_messages(
        capture.stream("topic_messages"),
        capture.scorer(),
        scored_topic,
        capture.output("checkpoint"),
        AVAILABLE_NOW,
        on_malformed="drop",
    )
    return post_json.decode_scored(scored_topic.read())


STREAM_TOPIC_SCORING_SQL = f"""
    SELECT id AS msg_key, {sql.POST_COLUMNS}, sentiment::VARCHAR AS sentiment
    FROM {sql.with_scores(sql.TOPIC_POSTS)}"""


def topic_backfill_handover(
    spark: SparkSession, data_dir: str, attached_at: datetime = PLANNED_HANDOVER
) -> DataFrame:
    """Return scores from a consumer that subscribes to a live topic, restarts, then backfills."""
    capture = Capture(spark, data_dir)
    topic = capture.new_topic("posts")
    job = TopicScores(topic, capture.output("job"), capture.scorer())
    for messages in capture.messages_around(attached_at):
        topic.restore(messages)
        job.follow(AVAILABLE_NOW)
    job.backfill()
    return job.scores()


_ROUTED_MESSAGES = f"""(
    SELECT DISTINCT *, bool_or(sent_at >= TIMESTAMPTZ '{PLANNED_HANDOVER}')
        OVER (PARTITION BY partition_no ORDER BY msg_offset) AS is_live
    FROM topic_messages)"""
TOPIC_BACKFILL_HANDOVER_SQL = f"""
    SELECT partition_no, msg_offset, if(is_live, 'live', 'backfill') AS route,
        id, state_code, sentiment
    FROM {sql.with_scores(sql.valid_posts(_ROUTED_MESSAGES, 'msg_value'))}"""


def archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an archive and count the occurrences of each distinct line."""
    capture = Capture(spark, data_dir)
    path = capture.output("archive")
    messages = capture.stream("topic_messages")
    consumers.archive_messages(
        messages, path, capture.output("checkpoint"), AVAILABLE_NOW
    )
    lines = archive.read_lines(spark, archive.all_batches_glob(path))
    return lines.groupBy("line").agg(F.count("*").alias("copies"))


ARCHIVE_SINK_SQL = r"""
    SELECT regexp_replace(msg_value, '[\r\n]', ' ', 'g') AS line, count(*) AS copies
    FROM topic_messages WHERE msg_value IS NOT NULL GROUP BY ALL"""


def topic_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of current posts from the latest topic message for each key."""
    capture = Capture(spark, data_dir)
    return exports.snapshot_topic(
        capture.table("topic_messages"), capture.output("snapshot")
    )


_LAST_MESSAGES = """(
    SELECT *, count(*) OVER (PARTITION BY msg_key) AS messages
    FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_key IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY msg_key
        ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC) = 1)"""
TOPIC_LATEST_SNAPSHOT_SQL = f"""
    SELECT msg_key, {sql.POST_COLUMNS}, messages
    FROM {sql.valid_posts(_LAST_MESSAGES, 'msg_value')}"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges in each partition that the consumer never received."""
    return stores.find_offset_gaps(Capture(spark, data_dir).table("topic_messages"))


TOPIC_OFFSET_GAPS_SQL = """
    SELECT partition_no, lag(msg_offset) OVER log + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS missing,
        lag(sent_at) OVER log AS before_at, sent_at AS after_at
    FROM topic_messages WINDOW log AS (PARTITION BY partition_no ORDER BY msg_offset)
    QUALIFY missing > 0"""


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are missing, duplicated or inconsistent across topic, archive and index."""
    capture = Capture(spark, data_dir)
    messages = capture.table("topic_messages")
    lines = capture.texts("archive_lines")
    return stores.reconcile(messages, lines, capture.table("index_docs"))


_DISTINCT_TOPIC_POSTS = sql.valid_posts(
    "(SELECT DISTINCT * FROM topic_messages)", "msg_value"
)
SINK_RECONCILIATION_SQL = f"""
    SELECT id, count(*) FILTER (store = 'topic') AS topic_copies,
        count(*) FILTER (store = 'archive') AS archive_copies,
        count(*) FILTER (store = 'index') AS index_copies, count(DISTINCT text) AS texts
    FROM (
        SELECT id, text, 'topic' AS store FROM {_DISTINCT_TOPIC_POSTS}
        UNION ALL SELECT id, text, 'archive' FROM {sql.ARCHIVED_POSTS}
        UNION ALL SELECT id, text, 'index' FROM index_docs)
    GROUP BY id HAVING [topic_copies, archive_copies, index_copies, texts] <> [1, 1, 1, 1]"""
