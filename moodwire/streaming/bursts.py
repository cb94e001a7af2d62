"""Detect bursts of hashtag activity by sessionizing a stream of posts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions import emotion
from moodwire.functions.times import floor_time, is_later_by_more_than
from moodwire.operators import hashtags
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import StoredTable
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner

_SPANS_SCHEMA = (
    "tag string, first_time timestamp, last_time timestamp, "
    "posts bigint, sentiment bigint, passion bigint"
)


class HashtagBursts:
    """Stores each batch's activity spans and merges those at most ``max_gap`` apart.

    A late-arriving post can therefore still extend a burst or merge two bursts into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        max_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        self._checkpoint = f"{base_path}/checkpoint"
        merge = partial(merge_spans, max_gap=max_gap)
        self._spans = StoredTable(spark, f"{base_path}/spans", _SPANS_SCHEMA, merge)

    def bursts(self, min_posts: int = 3) -> DataFrame:
        """Return completed and ongoing bursts with their time ranges and emotion totals."""
        return self._spans.read().filter(F.col("posts") >= min_posts)

    def run(
        self, posts: DataFrame, scorer: Scorer, schedule: Schedule = RUN_FOREVER
    ) -> None:
        """Update the bursts from a stream of posts."""

        def append_spans(batch: DataFrame, batch_key: str) -> None:
            post_spans = hashtags.explode_hashtags(scorer.per_post(batch)).select(
                "tag",
                F.col("batch_time").alias("first_time"),
                F.col("batch_time").alias("last_time"),
                F.lit(1).cast("bigint").alias("posts"),
                "sentiment",
                "passion",
            )
            self._spans.append(post_spans, batch_key)

        projected = posts.select("text", "hashtags", "batch_time")
        StreamRunner(self._checkpoint).each_batch("spans", projected, append_spans).run(
            schedule
        )

    def compact(self) -> None:
        """Compact the stored spans. The job must be stopped."""
        self._spans.compact()


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each tag's spans that overlap or are at most ``max_gap`` apart.

    Spans that start in the same time bucket of length ``max_gap`` always merge. Pre-aggregating
    them limits the window to one row per bucket, even for a skewed tag on a third of all posts.
    """
    aggregations = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *emotion.sum_columns(*emotion.TOTAL_COLUMNS),
    ]
    tag_window = Window.partitionBy("tag").orderBy("first_time")
    previous_end = F.max("last_time").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("tag", floor_time("first_time", max_gap).alias("period"))
        .agg(*aggregations)
        .withColumn(
            "after_pause", is_later_by_more_than("first_time", previous_end, max_gap)
        )
        .withColumn("burst_no", F.count_if("after_pause").over(tag_window))
        .groupBy("tag", "burst_no")
        .agg(*aggregations)
        .drop("burst_no")
    )
