"""Hashtag emotion aggregates and trends. A post is counted once for each of its tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions import emotion
from moodwire.functions.text import normalize_hashtags
from moodwire.functions.times import utc_date
from moodwire.operators import ordering


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and normalized ``tag``."""
    return posts.filter(F.size("hashtags") > 0).withColumn(
        "tag", F.explode(normalize_hashtags())
    )


def emotion_by_hashtag(scored: DataFrame) -> DataFrame:
    """Compute total and mean emotion per tag, and the number of known states that use it."""
    state_count = F.count_if(F.col("state_code") != "").alias("states")
    return (
        explode_hashtags(scored)
        .groupBy("tag", "state_code")
        .agg(*emotion.totals())
        .groupBy("tag")
        .agg(state_count, *emotion.sum_columns(*emotion.TOTAL_COLUMNS))
        .select("*", *emotion.mean_scores())
    )


def rank_trending_hashtags(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` tags per UTC day by day-over-day ``gain`` in post count."""
    previous_day_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("post_day")).rangeBetween(-1, -1)
    )
    trending = (
        explode_hashtags(scored)
        .groupBy(utc_date("batch_time").alias("post_day"), "tag")
        .agg(*emotion.totals())
        .withColumn(
            "gain",
            F.col("posts") - F.zeroifnull(F.sum("posts").over(previous_day_window)),
        )
        .filter(F.col("gain") > 0)
    )
    ranked = ordering.top_per_group(
        trending, ["post_day"], [F.desc("gain"), "tag"], top_n
    )
    return ranked.select(
        "post_day", "rank_no", "tag", "posts", "gain", emotion.mean_score("sentiment")
    )
