"""Aggregate emotion scores by state, city and country.

Places are matched exactly, and the empty string (unknown) is grouped like any other value.
Posts are always aggregated first, so window functions never process a large state's raw posts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.places import parse_city_and_state
from moodwire.functions.times import utc_date
from moodwire.operators import ingest, joins, ordering

PLACE_COLUMNS = ("country_code", "state_code", "city")


def emotion_by_state(scored: DataFrame) -> DataFrame:
    """Compute total and mean emotion scores per state code, regardless of country."""
    return (
        scored.groupBy("state_code")
        .agg(*emotion.totals())
        .select("*", *emotion.mean_scores())
    )


def emotion_by_place(scored: DataFrame) -> DataFrame:
    """Compute total and mean emotion scores at five grouping levels, from city to grand total."""
    country, state, city = PLACE_COLUMNS
    by_country, by_state, by_city = (F.grouping(name) == 0 for name in PLACE_COLUMNS)
    level = (
        F.when(by_city, "city")
        .when(by_country & by_state, "country_state")
        .when(by_state, "state")
        .when(by_country, "country")
        .otherwise("all")
    )
    grouping_sets = [[country, state, city], [country, state], [state], [country], []]
    return (
        scored.groupBy(*PLACE_COLUMNS)
        .agg(*emotion.totals())
        .groupingSets(grouping_sets, *PLACE_COLUMNS)
        .agg(level.alias("level"), *emotion.sum_columns(*emotion.TOTAL_COLUMNS))
        .select("level", *PLACE_COLUMNS, *emotion.TOTAL_COLUMNS, *emotion.mean_scores())
    )


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Compute mood counts, exact percentiles and the standard deviation of sentiment per state.

    Sentiment values are small integers, so all statistics are derived from a histogram.
    """
    post_count = F.col("count")
    sentiment = F.col("sentiment")
    window = Window.partitionBy("state_code")
    histogram = scored.groupBy("state_code", "sentiment").count()
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(post_count).over(window.orderBy("sentiment")),
            "size": F.sum(post_count).over(window),
            "mean": F.sum(post_count * sentiment).over(window)
            / F.sum(post_count).over(window),
        }
    )

    def count_posts_with_mood(mood: str) -> Column:
        return F.sum(
            F.when(emotion.mood(sentiment) == mood, post_count).otherwise(0)
        ).alias(mood)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("size") * percent, sentiment)
        )

    variance = F.sum(post_count * (sentiment - F.col("mean")) ** 2) / F.sum(post_count)
    return cumulative.groupBy("state_code").agg(
        *map(count_posts_with_mood, emotion.MOODS),
        percentile(5).alias("p05"),
        percentile(50).alias("median"),
        percentile(95).alias("p95"),
        F.sqrt(variance).alias("spread"),
    )


def word_contributions(word_scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the words that most raise or lower each state's sentiment, from ``Scorer.word_by_word``."""
    contribution = F.col("contribution")
    by_word = (
        word_scores.select("state_code", F.inline_outer("scored_words"))
        .filter(F.col("score") != 0)
        .groupBy("state_code", "word")
        .agg(F.count("*").alias("occurrences"), F.sum("score").alias("contribution"))
        .withColumn("direction", F.when(contribution > 0, "up").otherwise("down"))
    )
    top_words = ordering.top_per_group(
        by_word,
        ["state_code", "direction"],
        [F.abs(contribution).desc(), "word"],
        top_n,
    )
    return top_words.select(
        "state_code", "direction", "rank_no", "word", "occurrences", "contribution"
    )


def daily_trend(scored: DataFrame) -> DataFrame:
    """Compute mean sentiment, 7-day rolling mean, rank and rank change per state and UTC day."""
    daily_scores = (
        scored.groupBy("state_code", utc_date("batch_time").alias("post_day"))
        .agg(F.count("*").alias("posts"), *emotion.sum_columns("sentiment"))
        .select("*", emotion.mean_score("sentiment"))
    )
    ranked = ordering.add_row_numbers(
        daily_scores,
        [F.desc("sentiment_score"), "state_code"],
        "rank_no",
        groups=["post_day"],
    )
    window = Window.partitionBy("state_code").orderBy(F.unix_date("post_day"))
    week_window = window.rangeBetween(-6, 0)
    prev_day_window = window.rangeBetween(-1, -1)
    rank = F.col("rank_no").cast("int")
    return ranked.select(
        "state_code",
        "post_day",
        "posts",
        "sentiment_score",
        (F.sum("sentiment").over(week_window) / F.sum("posts").over(week_window)).alias(
            "week_score"
        ),
        rank.alias("rank_no"),
        (F.max(rank).over(prev_day_window) - rank).alias("rank_gain"),
    )


def place_counts(deliveries: DataFrame) -> DataFrame:
    """Return each distinct place in the feed with its city, state and delivery count."""
    place_cols = list(ingest.PLACE_PATHS)
    counts = (
        ingest.parse_payloads(deliveries)
        .filter("has_place")
        .fillna("", place_cols)
        .groupBy(*place_cols)
        .agg(F.count("*").alias("deliveries"))
    )
    with_location = counts.withColumns(parse_city_and_state(*map(F.col, place_cols)))
    return with_location.select(*place_cols, "city", "state_code", "deliveries")


def country_codes(deliveries: DataFrame) -> DataFrame:
    """Return the most frequent ``code`` for each ``country`` name in the feed."""
    code_counts = (
        ingest.parse_payloads(deliveries)
        .groupBy(
            F.col("place_country").alias("country"),
            F.col("place_country_code").alias("code"),
        )
        .count()
        .filter("country != '' AND code != ''")
    )
    most_frequent_code = F.min_by("code", F.struct(-F.col("count"), "code"))
    return code_counts.groupBy("country").agg(most_frequent_code.alias("code"))


def repair_country_codes(posts: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace country names in ``country_code`` with codes, keeping originals in ``old_country``."""
    lookup = workspace.checkpoint(codes.withColumnRenamed("country", "old_country"))
    renamed = posts.withColumnRenamed("country_code", "old_country")
    return (
        joins.lookup_join(renamed, lookup, ["old_country"], "left")
        .withColumn("country_code", F.coalesce("code", "old_country"))
        .withColumn("repaired", F.col("country_code") != F.col("old_country"))
        .drop("code")
    )
