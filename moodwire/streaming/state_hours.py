"""Streaming aggregation of emotion totals by state and event-time hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.functions import emotion
from moodwire.functions.times import HOUR, floor_time, is_later_by_more_than
from moodwire.operators import ingest
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import StoredTable, open_totals_table
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

_KEY_COLUMNS = ["hour_start", "state_code"]
_TOTALS_SCHEMA = f"hour_start timestamp, {schemas.STATE_TOTALS}"
_REJECTED_SCHEMA = (
    f"delivery_id bigint, received_at timestamp, written_at timestamp, {schemas.POST}, "
    "reason string"
)


class HourlyStateTotals:
    """Aggregates posts by state and hour, rejecting late and undated ones.

    Lateness is based on each post's own delivery delay, so processing order does not affect results.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = HOUR
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._max_delay = max_delay
        self._totals = open_totals_table(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, _KEY_COLUMNS
        )
        self._set_aside = StoredTable(spark, f"{folder}/set_aside", _REJECTED_SCHEMA)

    def totals(self) -> DataFrame:
        """Return post count, sentiment and passion per UTC hour and state, including partial hours."""
        return self._totals.read()

    def set_aside(self) -> DataFrame:
        """Return the rejected posts with their ``reason``: ``late`` or ``undated``."""
        return self._set_aside.read()

    def run(
        self, deliveries: DataFrame, scorer: Scorer, schedule: Schedule = RUN_FOREVER
    ) -> None:
        """Aggregate or reject every post in a stream of raw deliveries."""
        is_late = is_later_by_more_than("received_at", "written_at", self._max_delay)
        rejection_reason = F.when(F.col("written_at").isNull(), "undated").when(
            is_late, "late"
        )
        hour_start = floor_time("written_at", HOUR).alias("hour_start")

        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            with workspace.cached(batch_df):
                self._set_aside.append(
                    batch_df.filter(F.col("reason").isNotNull()), batch_key
                )
                on_time_df = scorer.per_post(batch_df.filter(F.col("reason").isNull()))
                self._totals.append(
                    on_time_df.groupBy(hour_start, "state_code").agg(*emotion.totals()),
                    batch_key,
                )

        posts = ingest.parse_posts_lenient(deliveries, "written_at").withColumn(
            "reason", rejection_reason
        )
        StreamRunner(self._checkpoint).each_batch("count", posts, process_batch).run(
            schedule
        )

    def compact(self) -> None:
        """Compact the stopped job's tables."""
        self._totals.compact()
        self._set_aside.compact()
