"""Plans that tokenize, filter and score posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import extract_words
from moodwire.operators import filters, phrases, scoring
from moodwire.plans import shared_sql as sql
from moodwire.schemas import POST_COLUMNS
from moodwire.sources.capture import Capture


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose country, state and city are all known."""
    return filters.filter_known_locations(
        Capture(spark, data_dir).table("posts")
    ).select(*POST_COLUMNS)


LOCATED_POSTS_SQL = f"""
    SELECT {sql.POST_COLUMNS} FROM posts WHERE '' NOT IN (country_code, state_code, city)"""


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that are not retweets."""
    return filters.originals(Capture(spark, data_dir).table("posts")).select(
        *POST_COLUMNS
    )


DROP_RETWEETS_SQL = f"SELECT {sql.POST_COLUMNS} FROM posts WHERE NOT retweet"


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post into an array of words, preserving their order."""
    return (
        Capture(spark, data_dir)
        .texts("posts")
        .select("id", extract_words().alias("words"))
    )


TOKENIZE_POSTS_SQL = f"SELECT id, {sql.words()} AS words FROM posts"


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per word occurrence."""
    return scoring.word_occurrences(Capture(spark, data_dir).texts("posts"))


EXPLODE_WORDS_SQL = f"""
    SELECT id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM ({TOKENIZE_POSTS_SQL})"""


def word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join word occurrences to their matching lexicon entries to explain scores."""
    capture = Capture(spark, data_dir)
    return scoring.word_matches(capture.texts("posts"), capture.table("lexicon"))


WORD_MATCHES_SQL = f"""
    SELECT id, word_no, word, line_no, score FROM ({EXPLODE_WORDS_SQL}) JOIN lexicon USING (word)"""


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its words, sentiment and passion."""
    capture = Capture(spark, data_dir)
    tokenized = capture.texts("posts").select(
        "id", "state_code", extract_words().alias("words")
    )
    return capture.scorer().per_post(tokenized, "words")


SCORE_POSTS_SQL = f"""
    SELECT id, state_code, {sql.words()} AS words, sentiment, passion FROM {sql.SCORED_POSTS}"""


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's sentiment as the sum of its word scores."""
    return Capture(spark, data_dir).scored_posts().select("id", "text", "sentiment")


SCORE_SENTIMENT_SQL = f"SELECT id, text, sentiment FROM {sql.SCORED_POSTS}"


def score_passion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's passion as the sum of its absolute word scores."""
    return Capture(spark, data_dir).scored_posts().select("id", "text", "passion")


SCORE_PASSION_SQL = f"SELECT id, text, passion FROM {sql.SCORED_POSTS}"


def post_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's contribution to its state's totals."""
    post_count = F.lit(1).cast("bigint").alias("posts")
    return (
        Capture(spark, data_dir)
        .scored_posts()
        .select("state_code", post_count, "sentiment", "passion")
    )


POST_EMOTION_SQL = f"""
    SELECT state_code, 1::BIGINT AS posts, sentiment, passion FROM {sql.SCORED_POSTS}"""


def sentiment_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled sentiment of each post id with at least one lexicon match."""
    capture = Capture(spark, data_dir)
    return capture.scorer().pools(capture.texts("posts")).select("id", "sentiment")


SENTIMENT_BY_ID_SQL = f"""
    SELECT id, sum(score)::BIGINT AS sentiment FROM ({WORD_MATCHES_SQL}) GROUP BY id"""


def score_sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join posts to the sentiment pooled by id, dropping ids with no lexicon match."""
    capture = Capture(spark, data_dir)
    pooled = capture.scorer().pooled(capture.texts("posts"))
    return pooled.select("id", "text", "state_code", "sentiment")


SCORE_SENTIMENT_JOIN_SQL = (
    f"SELECT id, text, state_code, sentiment FROM {sql.pooled('posts')}"
)


def scoring_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose per-post and pooled scores differ, with diagnostic columns."""
    capture = Capture(spark, data_dir)
    return scoring.compare_scoring_modes(capture.texts("posts"), capture.scorer())


SCORING_MODE_DIFF_SQL = f"""
    WITH repeated AS (SELECT word FROM lexicon GROUP BY word HAVING count(*) > 1)
    SELECT id, own.sentiment, pools.sentiment AS pooled_sentiment,
        count(*) OVER (PARTITION BY id) AS id_rows,
        list_has_any({sql.words()}, (SELECT coalesce(list(word), []) FROM repeated))
            AS repeated_entry
    FROM {sql.SCORED_POSTS} own LEFT JOIN ({SENTIMENT_BY_ID_SQL}) pools USING (id)
    QUALIFY own.sentiment IS DISTINCT FROM pools.sentiment"""


def phrase_aware_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post, also matching multi-word and hyphenated lexicon entries."""
    capture = Capture(spark, data_dir)
    scored = phrases.score_with_phrases(
        capture.texts("posts"), capture.table("lexicon")
    )
    return scored.select("id", "sentiment", "passion", "phrases")
