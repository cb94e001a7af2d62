"""Plans for the five rankings, individually and combined in the batch report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs.reports import ReportJob
from moodwire.operators import regions, report
from moodwire.plans import shared_sql as sql
from moodwire.sources.capture import Capture


def _top_states_sql(metric: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {metric} DESC, state_code)::INT AS rank_no,
            state_code, posts, {metric}
        FROM (
            SELECT state_code, count(*) AS posts, {sql.MEANS} FROM {sql.SCORED_POSTS} GROUP BY ALL)
        QUALIFY rank_no <= 55"""


def _top_posts_sql(rows: str, metric: str, direction: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {metric} {direction}, id, text)::INT AS rank_no,
            id, text, {metric}
        FROM {rows} QUALIFY rank_no <= 5"""


def states_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 55 states by mean sentiment per post."""
    states = regions.emotion_by_state(Capture(spark, data_dir).scored_posts())
    return report.top_states(states, report.STATES_BY_SENTIMENT)


STATES_BY_SENTIMENT_SQL = _top_states_sql("sentiment_score")


def states_by_passion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 55 states by mean passion per post."""
    states = regions.emotion_by_state(Capture(spark, data_dir).scored_posts())
    return report.top_states(states, report.STATES_BY_PASSION)


STATES_BY_PASSION_SQL = _top_states_sql("passion_score")


def top_passionate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five posts with the highest passion."""
    return report.top_posts(
        Capture(spark, data_dir).scored_posts(), report.TOP_PASSIONATE
    )


TOP_PASSIONATE_SQL = _top_posts_sql(sql.SCORED_POSTS, "passion", "DESC")


def top_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five posts with the highest per-post sentiment."""
    return report.top_posts(
        Capture(spark, data_dir).scored_posts(), report.TOP_POSITIVE
    )


TOP_POSITIVE_SQL = _top_posts_sql(sql.SCORED_POSTS, "sentiment", "DESC")


def top_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five posts with the lowest per-post sentiment."""
    return report.top_posts(
        Capture(spark, data_dir).scored_posts(), report.TOP_NEGATIVE
    )


TOP_NEGATIVE_SQL = _top_posts_sql(sql.SCORED_POSTS, "sentiment", "ASC")


def top_posts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's five most positive, most negative and most passionate posts."""
    return report.top_posts_by_state(Capture(spark, data_dir).scored_posts())


TOP_POSTS_BY_STATE_SQL = f"""
    SELECT state_code, section, row_number() OVER (PARTITION BY state_code, section
            ORDER BY if(section = 'top_negative', score, -score), id, text)::INT AS rank_no,
        id, text, score
    FROM (
        SELECT *, unnest(['top_positive', 'top_negative', 'top_passionate']) AS section,
            unnest([sentiment, sentiment, passion]) AS score
        FROM {sql.SCORED_POSTS})
    QUALIFY rank_no <= 5"""


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report on the archive files in the default pooled scoring mode."""
    capture = Capture(spark, data_dir)
    job = ReportJob(
        capture.restore_archive(), capture.restore_word_list(), on_malformed="drop"
    )
    return job.run(spark)


BATCH_REPORT_SQL = sql.rankings(sql.ARCHIVED_POSTS, is_pooled=True)


def batch_report_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report with indexing and per-post scoring, and append a document count row."""
    capture = Capture(spark, data_dir)
    index = capture.restore_index()
    job = ReportJob(
        capture.restore_archive(),
        capture.restore_word_list(),
        mode="per_post",
        index=index,
        on_malformed="drop",
    )
    rankings = job.run(spark)
    labels = map(F.lit, ("index", 1, "documents", None))
    return rankings.union(index.documents().agg(*labels, F.count("*").cast("double")))


BATCH_REPORT_INDEXED_SQL = f"""
    ({sql.rankings(sql.ARCHIVED_POSTS, is_pooled=False)})
    UNION ALL SELECT 'index', 1, 'documents', NULL, count(*)
    FROM (SELECT id FROM index_docs UNION SELECT id FROM {sql.ARCHIVED_POSTS})"""
