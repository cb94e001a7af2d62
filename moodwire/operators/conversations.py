"""Reply and retweet analysis. The input is the scored output of ``ingest.parse_statuses``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.times import floor_time, to_micros
from moodwire.operators import graphs, joins, ordering


def get_first_deliveries(statuses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate statuses, returning ``status_id`` and ``columns`` from the earliest delivery."""
    order_columns = ["received_at", "delivery_id"]
    projected = statuses.select("status_id", *order_columns, *columns)
    return ordering.first_per_key(projected, ["status_id"], order_columns).drop(
        *order_columns
    )


def retweet_reach(scored: DataFrame) -> DataFrame:
    """Aggregate retweet counts by the mood of the original post.

    Originals are matched to retweets with an aggregation rather than a join, so map-side partial
    aggregation avoids skew from viral posts.
    """
    is_retweet = F.col("has_original")
    original_id = F.when(is_retweet, F.col("original_id")).otherwise(F.col("status_id"))
    return (
        get_first_deliveries(scored, "has_original", "original_id", "sentiment")
        .groupBy(original_id)
        .agg(
            F.max(F.when(~is_retweet, F.col("sentiment"))).alias("sentiment"),
            F.count_if(is_retweet).alias("retweets"),
        )
        .dropna(subset="sentiment")
        .groupBy(emotion.mood("sentiment").alias("mood"))
        .agg(
            F.count("*").alias("originals"),
            F.count_if(F.col("retweets") > 0).alias("retweeted"),
            F.sum("retweets").alias("retweets"),
            F.max("retweets").alias("max_retweets"),
        )
    )


def thread_emotion(scored: DataFrame) -> DataFrame:
    """Compute the size, depth and emotion totals of each thread with at least one reply.

    A status whose parent was never delivered is treated as the root of its own thread.
    """
    statuses = workspace.materialize(
        get_first_deliveries(scored, "reply_to", "sentiment", "passion")
    )
    replies = statuses.select("status_id", "reply_to").dropna()
    delivered_ids = statuses.select(F.col("status_id").alias("reply_to"))
    parents = joins.salted_join(replies, delivered_ids, ["reply_to"]).select(
        "status_id", "reply_to"
    )
    thread_roots = graphs.roots(parents).withColumnRenamed("node", "status_id")
    # Statuses in or below a cycle have no root, so they form singleton groups and are filtered out.
    return (
        statuses.join(thread_roots, "status_id", "left")
        .groupBy(F.coalesce("root", "status_id").cast("string").alias("root_id"))
        .agg(
            F.count("*").alias("statuses"),
            F.max("depth").alias("depth"),
            *emotion.sum_columns("sentiment", "passion"),
        )
        .filter(F.col("statuses") > 1)
    )


def join_replies_to_parents(
    replies: DataFrame, parents: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Join reply deliveries to parent deliveries received at most ``max_gap`` apart.

    The join key includes a time bucket, so only deliveries that are close in time are compared.
    """
    gap_micros = to_micros(max_gap)
    bucket = F.unix_micros(floor_time("received_at", max_gap))
    bucketed_replies = replies.filter(F.col("reply_to") != F.col("status_id")).select(
        F.col("reply_to").alias("parent_id"),
        F.explode(F.array(bucket - gap_micros, bucket, bucket + gap_micros)).alias(
            "slot"
        ),
        F.col("delivery_id").alias("reply_delivery_id"),
        F.unix_micros("received_at").alias("reply_time"),
        F.col("sentiment").alias("reply_sentiment"),
    )
    bucketed_parents = parents.select(
        F.col("status_id").alias("parent_id"),
        bucket.alias("slot"),
        F.col("delivery_id").alias("parent_delivery_id"),
        F.unix_micros("received_at").alias("parent_time"),
        F.col("sentiment").alias("parent_sentiment"),
    )
    return (
        joins.two_sided_salted_join(
            bucketed_replies, bucketed_parents, ["parent_id", "slot"]
        )
        .filter(F.abs(F.col("reply_time") - F.col("parent_time")) <= gap_micros)
        .select(
            "reply_delivery_id",
            "parent_delivery_id",
            F.col("parent_id").cast("string"),
            "reply_sentiment",
            "parent_sentiment",
        )
    )
