"""Alerts for hours in which a state's sentiment deviates sharply from its 7-day baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions import emotion
from moodwire.functions.times import to_micros
from moodwire.operators.history import TimeRange
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import SnapshotTable
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

BASELINE_WINDOW = timedelta(hours=168)
MIN_BASELINE_POSTS = 10

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_KEY_COLUMNS = ["state_code", "hour_start"]
_HOURLY_MOMENTS_SCHEMA = f"state_code string, hour_start timestamp, posts bigint, sentiment bigint, squares {_EXACT_DECIMAL_TYPE}"
_SHIFTS_SCHEMA = (
    "state_code string, hour_start timestamp, posts bigint, sentiment_score double, "
    "baseline_posts bigint, shift double"
)


class MoodShifts:
    """Computes hourly sentiment moments per state in a windowed aggregation and derives alerts.

    A late post changes its own hour and the baseline of the following week, so it can raise or
    retract alerts in that range. A ``watermark`` such as ``"3 days"`` drops posts later than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = 3,
        watermark: str | None = None,
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._threshold = threshold
        self._watermark = watermark
        self._hours = SnapshotTable(spark, f"{folder}/hours", _HOURLY_MOMENTS_SCHEMA)
        self._alerts = SnapshotTable(spark, f"{folder}/alerts", _SHIFTS_SCHEMA)

    def shifts(self) -> DataFrame:
        """Return the ``shift`` for each state and hour, in standard errors of the baseline."""
        return _compute_shifts(self._hours.read())

    def alerts(self) -> DataFrame:
        """Return the rows of :meth:`shifts` whose absolute shift is at or above the threshold."""
        return self._alerts.read()

    def run(
        self, posts: DataFrame, scorer: Scorer, schedule: Schedule = RUN_FOREVER
    ) -> None:
        """Update the hourly aggregates and alerts from a stream of posts."""
        runner = StreamRunner(self._checkpoint)
        scored = runner.transform("score", posts, scorer.per_post, scorer.is_inline)
        if self._watermark:
            scored = scored.withWatermark("batch_time", self._watermark)
        hourly_moments = (
            scored.withColumn(
                "squares",
                F.col("sentiment").cast(_EXACT_DECIMAL_TYPE) * F.col("sentiment"),
            )
            .groupBy("state_code", F.window("batch_time", "1 hour"))
            .agg(
                F.count("*").alias("posts"),
                *emotion.sum_columns("sentiment", "squares"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )
        runner.each_update("hours", hourly_moments, self._update).run(schedule)

    def _update(self, updates_df: DataFrame, batch_key: str) -> None:
        def upsert_moments(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(updates_df, _KEY_COLUMNS, "left_anti")
            return unchanged_df.union(updates_df.select(unchanged_df.columns))

        hourly_moments = self._hours.advance(batch_key, upsert_moments)
        updated_range = TimeRange(updates_df, "hour_start")
        is_affected = updated_range.covers(after=BASELINE_WINDOW)
        shifts = _compute_shifts(
            hourly_moments.filter(
                updated_range.covers(BASELINE_WINDOW, BASELINE_WINDOW)
            )
        )
        new_alerts = shifts.filter(is_affected & (F.abs("shift") >= self._threshold))
        self._alerts.advance(
            batch_key, lambda alerts: alerts.filter(~is_affected).union(new_alerts)
        )


def _compute_shifts(hourly_moments: DataFrame) -> DataFrame:
    state_window = Window.partitionBy("state_code").orderBy(F.unix_micros("hour_start"))
    baseline_frame = state_window.rangeBetween(-to_micros(BASELINE_WINDOW), -1)
    moments = hourly_moments.withColumns(
        {
            "baseline_posts": F.zeroifnull(F.sum("posts").over(baseline_frame)),
            "baseline_total": F.sum("sentiment").over(baseline_frame),
            "baseline_squares": F.sum("squares").over(baseline_frame),
        }
    )
    count = F.col("baseline_posts")
    total = F.col("baseline_total")
    # Variance times count squared. With exact integer arithmetic it is 0 only if all values are equal.
    scaled_variance = (
        count * F.col("baseline_squares") - total.cast(_EXACT_DECIMAL_TYPE) * total
    )
    mean_diff = F.col("sentiment") / F.col("posts") - total / count
    z_score = mean_diff * F.sqrt("posts") * count / F.sqrt(scaled_variance)
    return moments.select(
        *_KEY_COLUMNS,
        "posts",
        emotion.mean_score("sentiment"),
        "baseline_posts",
        F.when((count >= MIN_BASELINE_POSTS) & (scaled_variance > 0), z_score).alias(
            "shift"
        ),
    )
