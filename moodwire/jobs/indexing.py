"""Batch jobs that update the search index."""

from pyspark.sql import DataFrame

from moodwire.operators import ingest, stores
from moodwire.operators.scoring import Scorer
from moodwire.sources.search_index import Query, SearchIndex


def load(archived_posts: DataFrame, index: SearchIndex) -> None:
    """Upsert the latest version of each archived post into the index. The load is idempotent."""
    index.load(stores.deduplicate_archived_posts(archived_posts))


def load_and_audit(archived_posts: DataFrame, index: SearchIndex) -> DataFrame:
    """Like :func:`load`, but return all documents with the load's effect on each in ``action``."""
    return index.load_and_audit(stores.deduplicate_archived_posts(archived_posts))


def score_documents(
    index: SearchIndex, scorer: Scorer, query: Query | None = None
) -> None:
    """Update sentiment and passion on documents matching ``query``, or on all if it is omitted."""
    index.update_scores(scorer.per_post(index.documents(query).select("id", "text")))


def apply_deletes(deliveries: DataFrame, index: SearchIndex) -> None:
    """Remove posts referenced by the feed's delete notices from the index."""
    index.remove(ingest.extract_deleted_ids(deliveries))
