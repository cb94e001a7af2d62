"""Run and compact the streaming analytics jobs by name, using the raw feed as input."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.operators import ingest
from moodwire.operators.scoring import Scorer
from moodwire.operators.tracks import TrackMatcher
from moodwire.streaming.bursts import HashtagBursts
from moodwire.streaming.feed_job import pool_time
from moodwire.streaming.live_report import LiveReport
from moodwire.streaming.mood_shifts import MoodShifts
from moodwire.streaming.redeliveries import RedeliveryFilter
from moodwire.streaming.reply_pairs import ReplyPairs
from moodwire.streaming.runner import Schedule
from moodwire.streaming.state_hours import HourlyStateTotals
from moodwire.streaming.track_windows import TrackWindows

MONITORS = (
    "live-report",
    "mood-shifts",
    "hashtag-bursts",
    "keyword-windows",
    "state-hours",
    "reply-pairs",
    "first-deliveries",
)


def run_monitor(
    name: str,
    deliveries: DataFrame,
    scorer: Scorer,
    keywords: Sequence[str],
    folder: str,
    schedule: Schedule,
) -> DataFrame:
    """Run one of :data:`MONITORS` with its state in ``folder``, and return its main result.

    ``keywords`` is used only by ``keyword-windows``, which creates one track per keyword.
    """
    spark = deliveries.sparkSession
    posts = ingest.parse_posts_lenient(deliveries).select(
        "*", pool_time(F.col("received_at"))
    )
    match name:
        case "live-report":
            report = LiveReport(spark, folder)
            report.run(posts, scorer, schedule)
            return report.rankings()
        case "mood-shifts":
            shifts = MoodShifts(spark, folder)
            shifts.run(posts, scorer, schedule)
            return shifts.alerts()
        case "hashtag-bursts":
            bursts = HashtagBursts(spark, folder)
            bursts.run(posts, scorer, schedule)
            return bursts.bursts()
        case "keyword-windows":
            terms = spark.createDataFrame(
                list(zip(keywords, keywords)), schemas.TRACK_TERM
            )
            windows = TrackWindows(spark, folder)
            windows.run(posts, scorer, TrackMatcher(terms), schedule)
            return windows.windows()
        case "state-hours":
            hourly_totals = HourlyStateTotals(spark, folder)
            hourly_totals.run(deliveries, scorer, schedule)
            return hourly_totals.totals()
        case "reply-pairs":
            reply_pairs = ReplyPairs(spark, folder)
            reply_pairs.run(deliveries, scorer, schedule)
            return reply_pairs.pairs()
        case "first-deliveries":
            redelivery_filter = RedeliveryFilter(spark, folder)
            redelivery_filter.run(deliveries, schedule)
            return redelivery_filter.passed()
    raise ValueError(f"name must be one of {MONITORS}, not {name!r}")


def compact_monitor(
    name: str, spark: SparkSession, folder: str, retention: timedelta | None = None
) -> None:
    """Compact a stopped monitor's tables. ``retention`` limits how long per-post state is kept.

    The live report and mood shifts store only summaries and need no compaction.
    """
    match name:
        case "hashtag-bursts":
            HashtagBursts(spark, folder).compact()
        case "keyword-windows":
            TrackWindows(spark, folder).compact()
        case "state-hours":
            HourlyStateTotals(spark, folder).compact()
        case "reply-pairs":
            ReplyPairs(spark, folder).compact(retention)
        case "first-deliveries":
            RedeliveryFilter(spark, folder).compact(retention)
