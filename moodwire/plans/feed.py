"""Queries for parsing and auditing the raw feed and analyzing its conversations."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.text import distinct_strings
from moodwire.operators import conversations, feed_audit, ingest
from moodwire.plans import shared_sql as sql
from moodwire.schemas import POST_COLUMNS
from moodwire.sources.capture import Capture

_FIRST_DELIVERIES = sql.with_scores(f"""(
    SELECT DISTINCT ON (status_id) status_id, text, reply_to, has_original,
        {sql.integer_at('retweeted_status.id')} AS original_id
    FROM {sql.STATUSES} ORDER BY received_at, delivery_id)""")


def ingest_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten statuses into posts with the live feed's parser, allowing incomplete places."""
    return ingest.parse_posts_lenient(
        Capture(spark, data_dir).texts("raw_statuses")
    ).drop("received_at")


INGEST_LENIENT_SQL = f"SELECT delivery_id, {sql.POST_COLUMNS} FROM {sql.FEED_POSTS}"


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten statuses into posts, keeping only those with all required fields."""
    deliveries = Capture(spark, data_dir).texts("raw_statuses")
    return ingest.parse_posts_strict(deliveries, on_malformed="drop").drop(
        "received_at"
    )


INGEST_STRICT_SQL = f"""
    SELECT delivery_id, {sql.string_at('id_str')} AS id, text,
        list_filter({sql.array_distinct('hashtag_texts')}, lambda h: h <> '') AS hashtags,
        {sql.boolean_at('retweeted')} AS retweet,
        {sql.string_at('place.country_code')} AS country_code, state_code, city
    FROM {sql.PAYLOADS}
    WHERE retweet IS NOT NULL
        AND (id || text || country_code || place_type || place_name || full_name) IS NOT NULL"""


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct hashtags from each delivered status."""
    statuses = ingest.parse_statuses(Capture(spark, data_dir).texts("raw_statuses"))
    return statuses.select(
        "delivery_id", distinct_strings("hashtag_texts").alias("hashtags")
    )


EXTRACT_HASHTAGS_SQL = f"""
    SELECT delivery_id, {sql.array_distinct('hashtag_texts')} AS hashtags FROM {sql.STATUSES}"""


def ingest_path_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between strict and lenient parsing of the feed."""
    return feed_audit.compare_parsing_modes(
        Capture(spark, data_dir).texts("raw_statuses")
    )


_UNEQUAL_COLUMNS = ", ".join(
    f"if(s.{column} <> l.{column}, '{column}', NULL)" for column in POST_COLUMNS
)
INGEST_PATH_DIFF_SQL = f"""
    SELECT CASE WHEN s.id IS NULL AND l.id IS NULL THEN 'neither'
            WHEN s.id IS NULL THEN 'lenient_only' WHEN l.id IS NULL THEN 'strict_only'
            ELSE 'both' END AS outcome,
        concat_ws(',', {_UNEQUAL_COLUMNS}) AS differing,
        count(*) AS deliveries, min(delivery_id) AS first_delivery_id
    FROM raw_statuses LEFT JOIN ({INGEST_STRICT_SQL}) s USING (delivery_id)
    LEFT JOIN ({INGEST_LENIENT_SQL}) l USING (delivery_id) GROUP BY ALL"""


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all feed deliveries by hour and by the reason they are scored or skipped."""
    return feed_audit.hourly_health(Capture(spark, data_dir).texts("raw_statuses"))


FEED_HEALTH_HOURLY_SQL = rf"""
    SELECT {sql.floor_time('received_at', 3600)} AS hour_start,
        CASE WHEN regexp_full_match(coalesce(payload, ''), '[\s\v]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN status_id IS NULL OR text IS NULL THEN
                CASE 'OBJECT' WHEN json_type(doc, '$.delete') THEN 'delete'
                    WHEN json_type(doc, '$.limit') THEN 'limit' ELSE 'other' END
            WHEN NOT has_place THEN 'no_place'
            WHEN NOT {sql.IS_TRACKED} THEN 'untracked'
            WHEN has_original THEN 'retweet' ELSE 'kept' END AS kind,
        count(*) AS deliveries, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
    FROM {sql.PAYLOADS} GROUP BY ALL"""


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retweet counts across negative, neutral and positive original posts."""
    return conversations.retweet_reach(_scored_statuses(Capture(spark, data_dir)))


RETWEET_REACH_SQL = f"""
    WITH firsts AS {_FIRST_DELIVERIES}
    SELECT {sql.mood('sentiment')} AS mood, count(*) AS originals,
        count(*) FILTER (reach > 0) AS retweeted, sum(reach)::BIGINT AS retweets,
        max(reach) AS max_retweets
    FROM (
        SELECT sentiment, (SELECT count(*) FROM firsts WHERE original_id = own.status_id) AS reach
        FROM firsts own WHERE NOT has_original)
    GROUP BY ALL"""


def reply_thread_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group replies into threads and return each thread's size, depth and emotion."""
    return conversations.thread_emotion(_scored_statuses(Capture(spark, data_dir)))


REPLY_THREAD_EMOTION_SQL = f"""
    WITH RECURSIVE firsts AS MATERIALIZED {_FIRST_DELIVERIES},
    placed(status_id, root, depth) AS (
        SELECT own.status_id, own.status_id, 0
        FROM firsts own ANTI JOIN firsts parent ON parent.status_id = own.reply_to
        UNION ALL SELECT firsts.status_id, root, depth + 1
        FROM placed JOIN firsts ON firsts.reply_to = placed.status_id)
    SELECT root::VARCHAR AS root_id, count(*) AS statuses, max(depth) AS depth,
        sum(sentiment)::BIGINT AS sentiment, sum(passion)::BIGINT AS passion
    FROM placed JOIN firsts USING (status_id) GROUP BY root HAVING count(*) > 1"""


def _scored_statuses(capture: Capture) -> DataFrame:
    return capture.scorer().per_post(
        ingest.parse_statuses(capture.texts("raw_statuses"))
    )
