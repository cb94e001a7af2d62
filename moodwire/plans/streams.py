"""Plans that run the streaming analytics jobs over all available data in a captured table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import shared_sql as sql
from moodwire.sources.capture import Capture
from moodwire.streaming import post_scoring
from moodwire.streaming.bursts import HashtagBursts
from moodwire.streaming.live_report import LiveReport
from moodwire.streaming.mood_shifts import MoodShifts
from moodwire.streaming.redeliveries import RedeliveryFilter
from moodwire.streaming.reply_pairs import ReplyPairs
from moodwire.streaming.runner import AVAILABLE_NOW
from moodwire.streaming.state_hours import HourlyStateTotals
from moodwire.streaming.track_windows import TrackWindows

PLANNED_SWAP = datetime(2024, 3, 11, tzinfo=UTC)


def stream_score_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-post sentiment and passion for a stream of posts."""
    capture = Capture(spark, data_dir)
    posts = capture.stream("posts")
    return post_scoring.score_per_post(
        posts, capture.scorer(), capture.output("job"), AVAILABLE_NOW
    )


STREAM_SCORE_INLINE_SQL = (
    f"SELECT id, batch_time, sentiment, passion FROM {sql.SCORED_POSTS}"
)


def stream_score_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of posts, pooling sentiment by id within each batch."""
    capture = Capture(spark, data_dir)
    posts = capture.stream("posts")
    return post_scoring.score_pooled(
        posts, capture.scorer(), capture.output("job"), AVAILABLE_NOW
    )


STREAM_SCORE_JOIN_SQL = f"""
    SELECT id, batch_time, sentiment FROM {sql.pooled('posts', pool='id, batch_time')}"""


def stream_lexicon_swap(
    spark: SparkSession, data_dir: str, swap_at: datetime = PLANNED_SWAP
) -> DataFrame:
    """Score a stream of posts, switching to the proposed lexicon at ``swap_at``."""
    capture = Capture(spark, data_dir)
    return post_scoring.score_across_swap(
        capture.stream("posts"),
        capture.scorer(),
        capture.table("lexicon_lines"),
        swap_at,
        capture.output("job"),
        AVAILABLE_NOW,
        on_invalid="skip",
    )


STREAM_LEXICON_SWAP_SQL = f"""
    SELECT id, batch_time, 'current' AS edition, sentiment, passion
    FROM {sql.SCORED_POSTS} WHERE batch_time < TIMESTAMPTZ '2024-03-11 00:00:00+00'
    UNION ALL SELECT id, batch_time, 'next', sentiment, passion
    FROM {sql.with_scores('posts', sql.PROPOSED_ENTRIES)}
    WHERE batch_time >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""


def stream_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five rankings incrementally from a stream and return the final result."""
    capture = Capture(spark, data_dir)
    job = LiveReport(spark, capture.output("job"))
    job.run(capture.stream("posts"), capture.scorer(), AVAILABLE_NOW)
    return job.rankings()


STREAM_LIVE_REPORT_SQL = sql.rankings("posts", is_pooled=False)


def stream_state_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by state and event-time hour, dropping posts more than an hour late."""
    capture = Capture(spark, data_dir)
    job = HourlyStateTotals(spark, capture.output("job"))
    job.run(capture.stream("raw_statuses"), capture.scorer(), AVAILABLE_NOW)
    return job.totals()


STREAM_STATE_HOURLY_SQL = f"""
    SELECT to_timestamp(written // 3600000 * 3600) AS hour_start, state_code, {sql.TOTALS}
    FROM (
        SELECT *, TRY_CAST(written_ms AS BIGINT) AS written FROM {sql.with_scores(sql.FEED_POSTS)}
        WHERE regexp_full_match(written_ms, '[0-9]{{1,13}}'))
    WHERE epoch_us(received_at) <= (written::HUGEINT + 3600000) * 1000 GROUP BY ALL"""


def stream_track_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per tracked keyword list in one-hour windows sliding by 15 minutes."""
    capture = Capture(spark, data_dir)
    job = TrackWindows(spark, capture.output("job"))
    job.run(
        capture.stream("posts"),
        capture.scorer(),
        capture.track_matcher(),
        AVAILABLE_NOW,
    )
    return job.windows()


STREAM_TRACK_SLIDING_SQL = f"""
    SELECT track_name, {sql.floor_time('batch_time', 900)} - to_minutes(lead) AS window_start,
        count(*) AS posts, sum(sentiment)::BIGINT AS sentiment, avg(sentiment) AS sentiment_score
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead FROM {sql.match_tracks(sql.SCORED_POSTS)})
    WHERE NOT retweet GROUP BY ALL"""


def stream_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's hourly mean sentiment and its z-score against the preceding week."""
    capture = Capture(spark, data_dir)
    job = MoodShifts(spark, capture.output("job"))
    job.run(capture.stream("posts"), capture.scorer(), AVAILABLE_NOW)
    return job.shifts()


STREAM_MOOD_SHIFTS_SQL = f"""
    WITH timed AS (
        SELECT state_code, sentiment, floor(epoch(batch_time) / 3600)::BIGINT AS hour_no
        FROM {sql.SCORED_POSTS})
    SELECT state_code, to_timestamp(hour_no * 3600) AS hour_start, count(*) AS posts,
        avg(sentiment) AS sentiment_score, max(past_posts) AS baseline_posts,
        CASE WHEN max(past_posts) >= 10 AND max(past_spread) > 0
            THEN (avg(sentiment) - max(past_mean)) * sqrt(count(*)) / max(past_spread) END AS shift
    FROM (
        SELECT *, count(*) OVER past AS past_posts, avg(sentiment) OVER past AS past_mean,
            stddev_pop(sentiment) OVER past AS past_spread
        FROM timed WINDOW past AS (
            PARTITION BY state_code ORDER BY hour_no RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING))
    GROUP BY state_code, hour_no"""


def stream_hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posts by hashtag and return each burst's time range and score totals."""
    capture = Capture(spark, data_dir)
    job = HashtagBursts(spark, capture.output("job"))
    job.run(capture.stream("posts"), capture.scorer(), AVAILABLE_NOW)
    return job.bursts()


STREAM_HASHTAG_BURSTS_SQL = f"""
    WITH paused AS (
        SELECT *, epoch_us(batch_time) - lag(epoch_us(batch_time))
            OVER (PARTITION BY tag ORDER BY batch_time) > 1800000000 AS after_pause
        FROM {sql.explode_hashtags(sql.SCORED_POSTS)})
    SELECT tag, min(batch_time) AS first_time, max(batch_time) AS last_time, {sql.TOTALS}
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY tag ORDER BY batch_time) AS burst
        FROM paused)
    GROUP BY tag, burst HAVING count(*) >= 3"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed posts, dropping deliveries whose id was seen in the previous six hours."""
    capture = Capture(spark, data_dir)
    job = RedeliveryFilter(spark, capture.output("job"))
    job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    return job.passed().select("delivery_id", "received_at", "id", "text", "state_code")


STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT delivery_id, received_at, id, text, state_code FROM {sql.FEED_POSTS}
    QUALIFY (epoch_us(received_at) - lag(epoch_us(received_at))
        OVER (PARTITION BY id ORDER BY received_at, delivery_id) <= 21600000000) IS NOT TRUE"""


def stream_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join replies to their parent statuses and return the sentiment of both."""
    capture = Capture(spark, data_dir)
    job = ReplyPairs(spark, capture.output("job"))
    job.run(capture.stream("raw_statuses"), capture.scorer(), AVAILABLE_NOW)
    return job.pairs()


STREAM_REPLY_PAIRS_SQL = f"""
    WITH delivered AS {sql.with_scores(sql.STATUSES)}
    SELECT reply.delivery_id AS reply_delivery_id, parent.delivery_id AS parent_delivery_id,
        parent.status_id::VARCHAR AS parent_id, reply.sentiment AS reply_sentiment,
        parent.sentiment AS parent_sentiment
    FROM delivered reply JOIN delivered parent ON reply.reply_to = parent.status_id
    WHERE reply.status_id <> parent.status_id
        AND abs(epoch_us(reply.received_at) - epoch_us(parent.received_at)) <= 3600000000"""
