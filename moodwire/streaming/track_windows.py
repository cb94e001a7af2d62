"""Sliding-window sentiment aggregation for each tracked keyword list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import emotion
from moodwire.operators import filters
from moodwire.operators.scoring import Scorer
from moodwire.operators.tracks import TrackMatcher, score_and_match
from moodwire.sources.tables import KeyedTable
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"

_KEY_COLUMNS = ["track_name", "window_start"]
_WINDOWS_SCHEMA = (
    "track_name string, window_start timestamp, posts bigint, sentiment bigint"
)


class TrackWindows:
    """A windowed aggregation with one state row per track and window, regardless of input volume.

    By default, all late posts are included. A ``watermark`` such as ``"3 days"`` lets Spark evict
    state for older windows, at the cost of dropping posts that arrive for them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watermark: str | None = None
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._watermark = watermark
        self._table = KeyedTable(
            spark, f"{folder}/windows", _WINDOWS_SCHEMA, _KEY_COLUMNS
        )

    def windows(self) -> DataFrame:
        """Return original-post count and sentiment per track and window, including open windows."""
        return self._table.read().select("*", emotion.mean_score("sentiment"))

    def run(
        self,
        posts: DataFrame,
        scorer: Scorer,
        matcher: TrackMatcher,
        schedule: Schedule = RUN_FOREVER,
    ) -> None:
        """Update the window aggregates from a stream of posts."""

        def score_by_track(df: DataFrame) -> DataFrame:
            matched = score_and_match(filters.originals(df), scorer, matcher)
            track = F.explode_outer("tracks").alias("track_name")
            return matched.select("batch_time", "sentiment", track).dropna(
                subset="track_name"
            )

        runner = StreamRunner(self._checkpoint)
        is_inline = scorer.is_inline and matcher.is_inline
        scored = runner.transform("score", posts, score_by_track, is_inline)
        if self._watermark:
            scored = scored.withWatermark("batch_time", self._watermark)
        window_totals = (
            scored.groupBy(
                "track_name", F.window("batch_time", WINDOW_LENGTH, WINDOW_SLIDE)
            )
            .agg(F.count("*").alias("posts"), *emotion.sum_columns("sentiment"))
            .withColumn("window_start", F.col("window.start"))
        )
        runner.each_update("windows", window_totals, self._table.upsert).run(schedule)

    def compact(self) -> None:
        """Compact the stopped job's table."""
        self._table.compact()
