"""Jobs that export derived datasets from a data store. Each run overwrites the previous output.

Every job returns its output as read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import json_values
from moodwire.operators import lexicon, post_json, stores
from moodwire.operators.scoring import Scorer
from moodwire.schemas import POST_COLUMNS
from moodwire.sources import editions, word_lists


def export_scored(posts: DataFrame, scorer: Scorer, path: str) -> DataFrame:
    """Export posts that have a pooled sentiment as JSON lines with a ``sentiment`` field."""
    with workspace.cached(posts.select(*POST_COLUMNS)) as cached_posts:
        lines = scorer.pooled(cached_posts).select(
            post_json.to_json(F.col("sentiment"))
        )
        editions.replace(posts.sparkSession, path, lines.write.text)
    return read_scored_export(posts.sparkSession, path)


def read_scored_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the scored posts from the current version of the export."""
    lines = spark.read.text(editions.current_version_path(spark, path))
    decoded = post_json.decode(
        lines, "value", extra_members={"sentiment": json_values.integer}
    )
    return decoded.drop("value")


def compact_archive(archived_posts: DataFrame, path: str) -> DataFrame:
    """Deduplicate archived posts into a typed table partitioned by first-seen day."""
    posts = stores.deduplicate_archived_posts(archived_posts).drop("batch_time")
    # Rebalance to write one file per low-volume day and split skewed days across tasks.
    return _overwrite_table(posts.hint("rebalance", "post_day"), path, "post_day")


def quarantine_rejects(archive_lines: DataFrame, path: str) -> DataFrame:
    """Write archive lines that are not valid posts, with their source and rejection reason."""
    return _overwrite_table(post_json.get_rejected_rows(archive_lines, "line"), path)


def snapshot_topic(messages: DataFrame, path: str) -> DataFrame:
    """Write a snapshot of a topic's current posts, one per key."""
    return _overwrite_table(stores.topic_snapshot(messages), path)


def resolve_word_list(proposed: DataFrame, current: DataFrame, path: str) -> DataFrame:
    """Write ``proposed`` with one entry per word, and return its diff against ``current``."""
    resolved = workspace.checkpoint(lexicon.resolve_entries(proposed))
    word_lists.write(resolved, path)
    return lexicon.compare_lexicons(resolved, lexicon.resolve_entries(current))


def _overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    version_path = editions.replace(
        spark, path, df.write.partitionBy(*partition_by).parquet
    )
    return spark.read.schema(df.schema).parquet(version_path).select(*df.columns)
