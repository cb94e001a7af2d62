"""Queries over hashtags and tracked keyword lists."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import filters, hashtags, tag_network, tracks
from moodwire.plans import shared_sql as sql
from moodwire.sources.capture import Capture

_TAGGED = sql.explode_hashtags(
    f"(SELECT *, row_number() OVER () AS row_no FROM {sql.SCORED_POSTS})"
)
_CO_USE = f"""(
    WITH tagged AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM {_TAGGED})
    SELECT a.tag AS tag_a, b.tag AS tag_b, a.tag_posts AS posts_a, b.tag_posts AS posts_b,
        count(*) AS shared, avg(a.sentiment) AS sentiment_score
    FROM tagged a JOIN tagged b ON a.row_no = b.row_no AND a.tag <> b.tag
    GROUP BY ALL HAVING count(*) >= 2)"""


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each post to every track that it matches."""
    capture = Capture(spark, data_dir)
    routed_posts = capture.track_matcher().route(capture.texts("posts"))
    return routed_posts.select("track_name", "id", "text", "retweet", "keywords")


TRACK_FILTER_SQL = (
    f"SELECT track_name, id, text, retweet, keywords FROM {sql.match_tracks('posts')}"
)


def emotion_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate emotion by track and state, excluding retweets."""
    capture = Capture(spark, data_dir)
    original_posts = filters.originals(capture.texts("posts"))
    return tracks.emotion_by_track(
        original_posts, capture.scorer(), capture.track_matcher()
    )


EMOTION_BY_TRACK_SQL = f"""
    WITH originals AS (
        SELECT *, count(*) OVER (PARTITION BY state_code) AS state_posts
        FROM {sql.SCORED_POSTS} WHERE NOT retweet)
    SELECT track_name, state_code, {sql.TOTALS}, {sql.MEANS}, count(*) / max(state_posts) AS share
    FROM {sql.match_tracks('originals')} GROUP BY ALL"""


def emotion_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean emotion scores per hashtag."""
    return hashtags.emotion_by_hashtag(Capture(spark, data_dir).scored_posts())


EMOTION_BY_HASHTAG_SQL = f"""
    SELECT tag, count(DISTINCT nullif(state_code, '')) AS states, {sql.TOTALS}, {sql.MEANS}
    FROM {_TAGGED} GROUP BY tag"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by day-over-day gain in posts, with mean sentiment."""
    return hashtags.rank_trending_hashtags(Capture(spark, data_dir).scored_posts())


TRENDING_HASHTAGS_SQL = f"""
    WITH days AS (
        SELECT {sql.utc_date('batch_time')} AS post_day, tag, count(*) AS posts,
            avg(sentiment) AS sentiment_score
        FROM {_TAGGED} GROUP BY ALL),
    gains AS (
        SELECT today.*, today.posts - coalesce(past.posts, 0) AS gain
        FROM days today
        LEFT JOIN days past ON past.tag = today.tag AND past.post_day = today.post_day - 1)
    SELECT post_day,
        row_number() OVER (PARTITION BY post_day ORDER BY gain DESC, tag)::INT AS rank_no,
        tag, posts, gain, sentiment_score
    FROM gains WHERE gain > 0 QUALIFY rank_no <= 10"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their post count, lift and mean sentiment."""
    return tag_network.pairs(Capture(spark, data_dir).scored_posts())


HASHTAG_PAIRS_SQL = f"""
    SELECT tag_a, tag_b, shared AS posts,
        shared * (SELECT count(*) FROM posts) / (posts_a * posts_b) AS lift, sentiment_score
    FROM {_CO_USE} WHERE tag_a < tag_b"""


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring hashtags into campaigns."""
    return tag_network.cluster_tags(Capture(spark, data_dir).table("posts"))


HASHTAG_CLUSTERS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        FROM {_CO_USE} WHERE 20 * shared >= posts_a + posts_b - shared),
    reach(tag, posts, other) AS (
        SELECT DISTINCT tag_a, posts_a, tag_a FROM links
        UNION SELECT tag, posts, tag_b FROM reach JOIN links ON tag_a = other)
    SELECT tag, min(other) AS cluster_tag, count(*) AS cluster_size, posts
    FROM reach GROUP BY ALL"""


def hashtag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of hashtags to help select new keywords."""
    return tag_network.compute_centrality(Capture(spark, data_dir).table("posts"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph and aggregate their emotion."""
    return tag_network.community_emotion(Capture(spark, data_dir).scored_posts())
