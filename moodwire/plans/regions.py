"""Plans that aggregate sentiment and passion by state, city and country."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.learning.city_types import cluster_cities
from moodwire.operators import regions
from moodwire.plans import shared_sql as sql
from moodwire.sources.capture import Capture


def emotion_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count, total sentiment and total passion per state."""
    states = regions.emotion_by_state(Capture(spark, data_dir).scored_posts())
    return states.select("state_code", "posts", "sentiment", "passion")


EMOTION_BY_STATE_SQL = (
    f"SELECT state_code, {sql.TOTALS} FROM {sql.SCORED_POSTS} GROUP BY ALL"
)


def mean_emotion_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment and mean passion per post in each state."""
    states = regions.emotion_by_state(Capture(spark, data_dir).scored_posts())
    return states.select("state_code", "sentiment_score", "passion_score")


MEAN_EMOTION_BY_STATE_SQL = (
    f"SELECT state_code, {sql.MEANS} FROM {sql.SCORED_POSTS} GROUP BY ALL"
)


def emotion_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and mean scores at the city, state, country and overall levels."""
    return regions.emotion_by_place(Capture(spark, data_dir).scored_posts())


EMOTION_BY_PLACE_SQL = f"""
    SELECT CASE grouping(country_code, state_code, city) WHEN 0 THEN 'city'
            WHEN 1 THEN 'country_state' WHEN 5 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
            END AS level,
        country_code, state_code, city, {sql.TOTALS}, {sql.MEANS}
    FROM {sql.SCORED_POSTS}
    GROUP BY GROUPING SETS (ROLLUP (country_code, state_code, city), (state_code))
    HAVING count(*) > 0"""


def state_sentiment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mood counts, percentiles and standard deviation per state to show polarization."""
    return regions.sentiment_distribution(Capture(spark, data_dir).scored_posts())


STATE_SENTIMENT_SPREAD_SQL = f"""
    SELECT state_code, count(*) FILTER (sentiment < 0) AS negative,
        count(*) FILTER (sentiment = 0) AS neutral, count(*) FILTER (sentiment > 0) AS positive,
        list_sort(list(sentiment))[(5 * count(*) + 99) // 100] AS p05,
        list_sort(list(sentiment))[(50 * count(*) + 99) // 100] AS median,
        list_sort(list(sentiment))[(95 * count(*) + 99) // 100] AS p95,
        stddev_pop(sentiment) AS spread
    FROM {sql.SCORED_POSTS} GROUP BY state_code"""


def state_word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten positive and top ten negative words by sentiment contribution."""
    capture = Capture(spark, data_dir)
    return regions.word_contributions(
        capture.scorer().word_by_word(capture.texts("posts"))
    )


STATE_WORD_CONTRIBUTIONS_SQL = f"""
    SELECT state_code, if(contribution > 0, 'up', 'down') AS direction,
        row_number() OVER (PARTITION BY state_code, contribution > 0
            ORDER BY abs(contribution) DESC, word)::INT AS rank_no,
        word, occurrences, contribution
    FROM (
        SELECT state_code, word, count(*) AS occurrences, sum(score)::BIGINT AS contribution
        FROM (SELECT state_code, unnest({sql.words()}) AS word FROM posts)
        JOIN {sql.resolve_entries()} USING (word) GROUP BY ALL)
    WHERE contribution <> 0 QUALIFY rank_no <= 10"""


def state_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per state, with a seven-day rolling mean and daily rank change."""
    return regions.daily_trend(Capture(spark, data_dir).scored_posts())


STATE_DAILY_TREND_SQL = f"""
    WITH days AS (
        SELECT *, row_number() OVER (PARTITION BY post_day
            ORDER BY sentiment / posts DESC, state_code)::INT AS rank_no
        FROM (
            SELECT state_code, {sql.utc_date('batch_time')} AS post_day, {sql.TOTALS}
            FROM {sql.SCORED_POSTS} GROUP BY ALL))
    SELECT today.state_code, today.post_day, today.posts,
        today.sentiment / today.posts AS sentiment_score,
        sum(past.sentiment) / sum(past.posts) AS week_score, today.rank_no,
        max(past.rank_no - today.rank_no) FILTER (past.post_day = today.post_day - 1) AS rank_gain
    FROM days today JOIN days past ON past.state_code = today.state_code
        AND past.post_day BETWEEN today.post_day - 6 AND today.post_day
    GROUP BY ALL"""


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct place in the feed to a city and state, and count its occurrences."""
    return regions.place_counts(Capture(spark, data_dir).texts("raw_statuses"))


RESOLVE_PLACES_SQL = f"""
    SELECT coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
        coalesce(full_name, '') AS full_name, city, state_code, count(*) AS deliveries
    FROM {sql.PAYLOADS} WHERE has_place GROUP BY ALL"""


def country_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace country names in posts with codes, using a lookup table built from the feed."""
    capture = Capture(spark, data_dir)
    code_lookup = regions.country_codes(capture.texts("raw_statuses"))
    repaired = regions.repair_country_codes(capture.table("posts"), code_lookup)
    return repaired.select(
        "id", "state_code", "old_country", "country_code", "repaired"
    )


COUNTRY_CODE_REPAIR_SQL = f"""
    WITH votes AS (
        SELECT {sql.string_at('place.country')} AS country,
            {sql.string_at('place.country_code')} AS code, count(*) AS votes
        FROM {sql.PAYLOADS} WHERE country <> '' AND code <> '' GROUP BY ALL),
    codes AS (SELECT DISTINCT ON (country) * FROM votes ORDER BY votes DESC, code)
    SELECT id, state_code, posts.country_code AS old_country,
        coalesce(code, posts.country_code) AS country_code,
        coalesce(code <> posts.country_code, false) AS repaired
    FROM posts LEFT JOIN codes ON country = posts.country_code"""


def city_mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters by their proportions of negative and positive posts."""
    return cluster_cities(Capture(spark, data_dir).scored_posts())
