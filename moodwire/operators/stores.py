"""Topic and archive snapshots, and reconciliation checks for data loss between stores."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.times import utc_date
from moodwire.operators import post_json
from moodwire.schemas import POST_COLUMNS

MESSAGE_ORDER = ("sent_at", "partition_no", "msg_offset")

# Block sizes, in bits, for the offset gap detection passes. A final pass covers each partition.
_OFFSET_BLOCK_BITS = (14, 36)


def deduplicate_archived_posts(archived: DataFrame) -> DataFrame:
    """Return the latest record for each archived post, with its first-seen date and copy count.

    Ties within a batch are broken by the greatest ``line``, so the result is deterministic.
    """
    record = F.struct(*(name for name in POST_COLUMNS if name != "id"), "batch_time")
    latest_by_id = archived.groupBy("id").agg(
        F.max_by(record, F.struct("batch_time", "line")).alias("newest"),
        utc_date(F.min("batch_time")).alias("post_day"),
        F.count("*").alias("copies"),
    )
    return latest_by_id.select("id", "newest.*", "post_day", "copies")


def topic_snapshot(messages: DataFrame) -> DataFrame:
    """Return the post in each key's latest message, with the key's message count as ``messages``.

    A key whose latest value is null or invalid is treated as deleted. Only latest values are parsed.
    """
    sort_key = F.struct(*MESSAGE_ORDER)
    latest_values = (
        messages.dropna(subset="msg_key")
        .dropDuplicates(["msg_key", *MESSAGE_ORDER])
        .groupBy("msg_key")
        .agg(
            F.max_by("msg_value", sort_key).alias("msg_value"),
            F.count("*").alias("messages"),
        )
    )
    posts = post_json.decode(latest_values, "msg_value", on_malformed="drop")
    return posts.select("msg_key", *POST_COLUMNS, "messages")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the adjacent messages.

    A topic has few partitions, so sorting each in one task would not scale. Gaps are first found
    within small blocks of offsets. Each block is then reduced to its min and max offsets, and the
    search is repeated within larger blocks.
    """
    message = F.struct(F.col("msg_offset").alias("offset"), "sent_at")
    offset_ranges = messages.select("partition_no", message.alias("low")).distinct()
    offset_ranges = offset_ranges.withColumn("high", F.col("low"))
    gaps = []
    for bits in _OFFSET_BLOCK_BITS:
        blocks = offset_ranges.withColumn("block", F.shiftright("low.offset", bits))
        gaps.append(_find_gaps_between_ranges(blocks, ["partition_no", "block"]))
        offset_ranges = blocks.groupBy("partition_no", "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(
        DataFrame.union,
        gaps,
        _find_gaps_between_ranges(offset_ranges, ["partition_no"]),
    )


def reconcile(
    messages: DataFrame, archive_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find posts that are missing, duplicated or differ in text across topic, archive and index."""
    distinct_messages = messages.dropDuplicates(list(MESSAGE_ORDER))
    stores = {
        "topic_copies": post_json.decode(
            distinct_messages, "msg_value", on_malformed="drop"
        ),
        "archive_copies": post_json.decode(archive_lines, "line", on_malformed="drop"),
        "index_copies": documents,
    }
    tagged_dfs = [
        posts.select("id", "text", F.lit(store).alias("store"))
        for store, posts in stores.items()
    ]
    count_cols = [*stores, "texts"]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("id")
        .agg(
            *(F.count_if(F.col("store") == store).alias(store) for store in stores),
            F.count_distinct("text").alias("texts"),
        )
        .filter((F.least(*count_cols) != 1) | (F.greatest(*count_cols) != 1))
    )


def _find_gaps_between_ranges(
    offset_ranges: DataFrame, partition_keys: list[str]
) -> DataFrame:
    prev_high = F.lag("high").over(
        Window.partitionBy(*partition_keys).orderBy("low.offset")
    )
    prev_offset = F.col("before.offset")
    next_offset = F.col("low.offset")
    return (
        offset_ranges.withColumn("before", prev_high)
        .filter(next_offset - prev_offset > 1)
        .select(
            "partition_no",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing"),
            F.col("before.sent_at").alias("before_at"),
            F.col("low.sent_at").alias("after_at"),
        )
    )
