"""Plans that load, query and delete from the search index, which is simulated with a table."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import indexing
from moodwire.jobs.reports import ReportJob
from moodwire.operators import post_json
from moodwire.plans import shared_sql as sql
from moodwire.sources.capture import Capture
from moodwire.sources.search_index import TermQuery
from moodwire.streaming import consumers
from moodwire.streaming.runner import AVAILABLE_NOW

EXAMPLE_QUERY = TermQuery(field="text", term="huh")
TRACKED_ORIGINALS = (
    r"NOT retweet AND lower(text) RLIKE r'(?<!\w)(a?merica|obama|texas)(?!\w)'"
)


def _upserted_sql(posts: str, latest_first_order: str) -> str:
    return f"""
        WITH incoming AS (
            SELECT DISTINCT ON (id) {sql.POST_COLUMNS} FROM {posts} ORDER BY {latest_first_order})
        SELECT *, if(id IN (SELECT id FROM index_docs), 'replaced', 'inserted') AS action
        FROM incoming
        UNION ALL SELECT *, 'untouched' FROM index_docs ANTI JOIN incoming USING (id)"""


def _search_results_sql(documents: str) -> str:
    return f"""
        SELECT * REPLACE ({sql.array_distinct('hashtags')} AS hashtags)
        FROM (SELECT {sql.POST_COLUMNS} FROM {documents})
        WHERE COLUMNS(*) IS NOT NULL AND list_count(hashtags) = len(hashtags)
            AND list_contains({sql.words()}, 'huh')"""


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archived posts into the index and return each document with the action taken."""
    capture = Capture(spark, data_dir)
    archived_posts = post_json.decode(
        capture.texts("archive_lines"), "line", on_malformed="drop"
    )
    return indexing.load_and_audit(archived_posts, capture.restore_index())


INDEX_UPSERT_SQL = _upserted_sql(sql.ARCHIVED_POSTS, "batch_time DESC, line DESC")


def index_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts from the post topic into the index and return its documents."""
    capture = Capture(spark, data_dir)
    index = capture.restore_index()
    messages = capture.stream("topic_messages")
    consumers.index_messages(
        messages, index, capture.output("checkpoint"), AVAILABLE_NOW
    )
    return index.documents()


INDEX_UPSERT_STREAM_SQL = f"""
    SELECT {sql.POST_COLUMNS}
    FROM ({_upserted_sql(sql.TOPIC_POSTS, 'sent_at DESC, partition_no DESC, msg_offset DESC')})"""


def index_search(
    spark: SparkSession, data_dir: str, query: TermQuery | None = EXAMPLE_QUERY
) -> DataFrame:
    """Return the documents with no missing fields, filtered by ``query`` if one is given."""
    documents = Capture(spark, data_dir).table("index_docs")
    return post_json.filter_complete_posts(
        documents.filter(query.matches()) if query else documents
    )


INDEX_SEARCH_SQL = _search_results_sql("index_docs")


def index_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report via the index: load the archive, search, and rank the results."""
    capture = Capture(spark, data_dir)
    job = ReportJob(
        capture.restore_archive(),
        capture.restore_word_list(),
        index=capture.restore_index(),
        search=EXAMPLE_QUERY,
        on_malformed="drop",
    )
    return job.run(spark)


INDEX_SEARCH_REPORT_SQL = sql.rankings(
    f"({_search_results_sql(f'({INDEX_UPSERT_SQL})')})", is_pooled=True
)


def index_score_update(
    spark: SparkSession, data_dir: str, query: str | None = TRACKED_ORIGINALS
) -> DataFrame:
    """Score the documents that match a SQL predicate and return the full updated index."""
    capture = Capture(spark, data_dir)
    index = capture.restore_index()
    indexing.score_documents(index, capture.scorer(), query)
    return index.scored_documents()


_SELECTED_DOCUMENTS = f"(FROM index_docs WHERE NOT retweet AND {sql.IS_TRACKED})"
INDEX_SCORE_UPDATE_SQL = f"""
    FROM index_docs
    LEFT JOIN (SELECT id, sentiment, passion FROM {sql.with_scores(_SELECTED_DOCUMENTS)}) USING (id)"""


def index_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's delete events to the index and return the remaining documents."""
    capture = Capture(spark, data_dir)
    index = capture.restore_index()
    indexing.apply_deletes(capture.texts("raw_statuses"), index)
    return index.documents()


INDEX_APPLY_DELETES_SQL = f"""
    FROM index_docs ANTI JOIN
        (SELECT {sql.string_at('delete.status.id_str')} AS id FROM {sql.PAYLOADS}) USING (id)"""
