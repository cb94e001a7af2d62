"""Streaming deduplication of posts that the feed delivers more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.functions.times import floor_time, is_later_by_more_than
from moodwire.operators import ingest, ordering
from moodwire.sources.tables import HistoryTable, KeyedTable
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

_PASSED_SCHEMA = f"delivery_id bigint, received_at timestamp, {schemas.POST}"
_DEDUP_STATE_SCHEMA = "id string, period timestamp, delivery_id bigint, received_at timestamp, last_seen timestamp"


class RedeliveryFilter:
    """Drops a delivery if its post id was also delivered within the preceding ``dedup_window``.

    Time is bucketed into periods of that length. Only an id's first delivery in a period can be
    emitted, so the job stores one state row per id and period, regardless of the duplicate count.
    If an out-of-order delivery makes an already emitted one a duplicate, the latter is retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dedup_window: timedelta = timedelta(hours=6),
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._silence = dedup_window
        self._passed = KeyedTable(
            spark, f"{folder}/passed", _PASSED_SCHEMA, ["delivery_id"]
        )
        self._sightings = HistoryTable(
            spark, f"{folder}/sightings", _DEDUP_STATE_SCHEMA, "period"
        )

    def passed(self) -> DataFrame:
        """Return the deduplicated deliveries, parsed as posts."""
        return self._passed.read()

    def run(self, deliveries: DataFrame, schedule: Schedule = RUN_FOREVER) -> None:
        """Deduplicate a stream of raw deliveries."""
        posts = ingest.parse_posts_lenient(deliveries).withColumns(
            {
                "period": floor_time("received_at", self._silence),
                "last_seen": F.col("received_at"),
            }
        )
        StreamRunner(self._checkpoint).each_batch("filter", posts, self._filter).run(
            schedule
        )

    def compact(self, keep: timedelta | None = None) -> None:
        """Compact the stopped job's tables. ``keep`` is the retention period for dedup state."""
        self._passed.compact()
        self._sightings.compact(keep)

    def _filter(self, batch_df: DataFrame, batch_key: str) -> None:
        if self._sightings.has_batch(batch_key):
            return
        with workspace.cached(_merge_dedup_state(batch_df)) as batch_state:
            if (
                history_df := self._sightings.around(
                    batch_state, batch_key, self._silence
                )
            ) is not None:
                self._revise(batch_state, history_df, batch_key)
            else:
                self._passed.upsert(self._after_silence(batch_state), batch_key)
            self._sightings.append(batch_state, batch_key)

    def _revise(
        self, batch_state: DataFrame, history_df: DataFrame, batch_key: str
    ) -> None:
        matching_state = _merge_dedup_state(
            history_df.join(batch_state, "id", "left_semi")
        )
        with workspace.temporary_table(matching_state) as previous_state:
            flagged_df = batch_state.withColumn("is_new", F.lit(True))
            combined_state = flagged_df.unionByName(
                previous_state, allowMissingColumns=True
            )
            deduplicated_df = self._after_silence(_merge_dedup_state(combined_state))
            retracted_df = self._after_silence(previous_state).join(
                deduplicated_df, "delivery_id", "left_anti"
            )
            self._passed.revise(
                deduplicated_df.filter("is_new"), retracted_df, batch_key
            )

    def _after_silence(self, dedup_state: DataFrame) -> DataFrame:
        previous_last_seen = F.lag("last_seen").over(
            Window.partitionBy("id").orderBy("period")
        )
        is_outside_window = is_later_by_more_than(
            "received_at", previous_last_seen, self._silence
        )
        flagged_df = dedup_state.withColumn(
            "passes", F.coalesce(is_outside_window, F.lit(True))
        )
        return flagged_df.filter("passes").drop("passes")


def _merge_dedup_state(dedup_state: DataFrame) -> DataFrame:
    """Return the first delivery and the latest ``last_seen`` for each id and period."""
    last_seen = F.max("last_seen").alias("latest")
    merged = ordering.first_per_key(
        dedup_state, ["id", "period"], ["received_at", "delivery_id"], last_seen
    )
    return merged.drop("last_seen").withColumnRenamed("latest", "last_seen")
