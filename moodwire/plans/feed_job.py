"""Run the feed job in different configurations until a captured feed is fully processed."""

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs.reports import ReportJob
from moodwire.operators import post_json
from moodwire.plans import shared_sql as sql
from moodwire.schemas import POST, POST_COLUMNS
from moodwire.sources import archive, feed
from moodwire.sources.capture import Capture
from moodwire.sources.tables import StoredTable
from moodwire.sources.topics import TableTopic
from moodwire.streaming import feed_job
from moodwire.streaming.feed_job import FeedJob
from moodwire.streaming.runner import AVAILABLE_NOW

_PLANNED_STOP = "Planned stop of a recovery drill"


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed viewer, printing a few posts per batch, and return all posts unfiltered."""
    capture = Capture(spark, data_dir)
    posts_table = StoredTable(
        spark, capture.output("posts"), f"delivery_id bigint, {POST}"
    )
    deliveries = capture.stream("raw_statuses")
    feed_job.view_feed(
        deliveries,
        capture.output("checkpoint"),
        schedule=AVAILABLE_NOW,
        record_in=posts_table,
    )
    return posts_table.read()


FEED_STREAM_SQL = f"SELECT delivery_id, {sql.POST_COLUMNS} FROM {sql.FEED_POSTS}"


def stream_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job with its default settings and return the scored messages."""
    capture = Capture(spark, data_dir)
    job = replace(_build_publishing_job(capture), show=True)
    job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    return post_json.decode_scored(job.scored_topic.read())


STREAM_FEED_SCORING_SQL = f"""
    SELECT id AS msg_key, {sql.POST_COLUMNS}, sentiment::VARCHAR AS sentiment
    FROM {sql.with_scores(sql.TRACKED_ORIGINAL_POSTS)}"""


def stream_feed_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer posts through an input topic and return the scored messages."""
    capture = Capture(spark, data_dir)
    job = replace(
        _build_publishing_job(capture), input_topic=capture.new_topic("input")
    )
    job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    return post_json.decode_scored(job.scored_topic.read())


STREAM_FEED_BUFFERED_SQL = STREAM_FEED_SCORING_SQL


def stream_feed_pooled_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job in pooled mode: duplicates in a ten-second window share one total score."""
    capture = Capture(spark, data_dir)
    job = replace(_build_publishing_job(capture), mode="pooled")
    job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    messages = feed_job.final_pooled_messages(job.scored_topic.read())
    batch_time = feed_job.pool_time(F.col("received_at"))
    posts = post_json.decode_scored(messages, "delivery_id", batch_time)
    return posts.select(
        "delivery_id", "batch_time", "id", "text", F.col("sentiment").cast("long")
    )


_POOLED_POSTS = sql.pooled(
    f"(SELECT *, {sql.floor_time('received_at', 10)} AS batch_time FROM {sql.TRACKED_ORIGINAL_POSTS})",
    pool="id, batch_time",
)
STREAM_FEED_POOLED_SCORING_SQL = f"""
    SELECT delivery_id, batch_time, id, text, sentiment FROM {_POOLED_POSTS}"""


def stream_feed_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job with all four sinks enabled and return the contents of each."""
    capture = Capture(spark, data_dir)
    job = replace(
        _build_job_with_all_sinks(capture), input_topic=capture.new_topic("input")
    )
    job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    sink_dfs = {
        "scored_topic": post_json.decode_scored(job.scored_topic.read()),
        "input_topic": post_json.decode(job.input_topic.read(), "msg_value"),
        "archive": archive.read_posts(spark, archive.all_batches_glob(job.archive)),
        "index": job.index.documents(),
    }
    labelled_dfs = (df.withColumn("sink", F.lit(sink)) for sink, df in sink_dfs.items())
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select("sink", "msg_key", *POST_COLUMNS, "sentiment")


STREAM_FEED_ALL_SINKS_SQL = f"""
    WITH kept AS {sql.with_scores(sql.TRACKED_ORIGINAL_POSTS)}
    SELECT 'scored_topic' AS sink, id AS msg_key, {sql.POST_COLUMNS},
        sentiment::VARCHAR AS sentiment
    FROM kept
    UNION ALL SELECT 'input_topic', id, {sql.POST_COLUMNS}, NULL FROM kept
    UNION ALL SELECT 'archive', NULL, {sql.POST_COLUMNS}, NULL FROM kept
    UNION ALL (
        SELECT DISTINCT ON (id) 'index', NULL, {sql.POST_COLUMNS}, NULL
        FROM kept ORDER BY received_at DESC, delivery_id DESC)"""


def stream_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a feed job failure and restart, then return the sink contents per post.

    The failure is injected at the worst-case point: after a batch is written to every sink but
    before it is committed. The second half of the feed arrives while the job is down.
    """
    capture = Capture(spark, data_dir)
    job = _build_job_with_all_sinks(capture)
    landing_path = capture.output("landing")
    first_half, second_half = capture.halves("raw_statuses", "received_at")

    first_half.write.parquet(landing_path)
    failing_job = replace(
        job, scored_topic=_FailAfterPublishTopic(spark, job.scored_topic.path)
    )
    try:
        failing_job.run(feed.read_stream(spark, landing_path), AVAILABLE_NOW)
    except StreamingQueryException as error:
        if _PLANNED_STOP not in str(error):
            raise
    second_half.write.parquet(landing_path, mode="append")
    job.run(feed.read_stream(spark, landing_path), AVAILABLE_NOW)

    archive_counts = (
        archive.read_posts(spark, archive.all_batches_glob(job.archive))
        .groupBy("id")
        .count()
    )
    distinct_scores = F.sort_array(F.collect_set(F.col("sentiment").cast("bigint")))
    messages_by_id = post_json.decode_scored(job.scored_topic.read()).groupBy("id")
    return (
        archive_counts.join(job.index.documents().select("id", "text"), "id", "full")
        .join(messages_by_id.agg(distinct_scores, F.count("*")), "id", "full")
        .toDF("id", "archived", "indexed_text", "sentiments", "messages")
    )


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: archive posts with the feed job, then compute rankings with the batch job."""
    capture = Capture(spark, data_dir)
    archive_path = capture.output("archive")
    job = FeedJob(
        capture.scorer(), capture.output("checkpoint"), archive=archive_path, show=False
    )
    job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    return ReportJob(
        archive.all_batches_glob(archive_path), capture.restore_word_list()
    ).run(spark)


FEED_TO_REPORT_SQL = sql.rankings(sql.TRACKED_ORIGINAL_POSTS, is_pooled=True)


class _FailAfterPublishTopic(TableTopic):
    def publish(self, messages: DataFrame) -> None:
        super().publish(messages)
        raise InterruptedError(_PLANNED_STOP)


def _build_publishing_job(capture: Capture) -> FeedJob:
    scored_topic = capture.new_topic("scored")
    return FeedJob(
        capture.scorer(),
        capture.output("checkpoint"),
        scored_topic=scored_topic,
        show=False,
    )


def _build_job_with_all_sinks(capture: Capture) -> FeedJob:
    job = _build_publishing_job(capture)
    return replace(job, index=capture.new_index(), archive=capture.output("archive"))
