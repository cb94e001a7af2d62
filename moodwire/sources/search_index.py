"""Search index with one document per post id, backed by Elasticsearch or a table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.functions.text import has_any_word
from moodwire.operators import ordering, post_json
from moodwire.sources.tables import KeyedTable

DEFAULT_NODES = "localhost:9200"
SCORE_COLUMNS = ("sentiment", "passion")

_FINAL_VERSION = 2**63 - 1


class TermQuery(NamedTuple):
    """A case-insensitive query for documents whose ``field`` contains ``term`` as a whole word."""

    field: str
    term: str

    def matches(self) -> Column:
        """Return the query as a filter condition on documents."""
        if self.field not in schemas.POST_COLUMNS:
            raise ValueError(f"Documents have no field {self.field!r}")
        return has_any_word(F.concat_ws(" ", self.field), [self.term])


# A string is passed through unchanged as a native query: a URI or JSON query for Elasticsearch,
# or a Spark SQL condition for the table backend.
Query = TermQuery | str


class SearchIndex(Protocol):
    """A store of posts keyed by id, created on first write."""

    def documents(self, query: Query | None = None) -> DataFrame:
        """Return the stored documents without validation, optionally filtered by ``query``."""

    def scored_documents(self) -> DataFrame:
        """Return all documents with their ``SCORE_COLUMNS``, which are null until written."""

    def load(self, posts: DataFrame) -> None:
        """Store posts, overwriting documents with the same id. Input ids must be unique."""

    def load_and_audit(self, posts: DataFrame) -> DataFrame:
        """Like :meth:`load`, but also return all documents with the ``action`` applied to each."""

    def upsert(
        self, posts: DataFrame, version: Sequence[Column], batch_key: str | None = None
    ) -> None:
        """Upsert the latest version of each post by id.

        ``version`` is the record's time in epoch microseconds, followed by integer tie-breakers.
        """

    def update_scores(self, scores_df: DataFrame) -> None:
        """Update only the ``SCORE_COLUMNS`` of the documents with these ids."""

    def remove(self, ids: DataFrame) -> None:
        """Remove the documents with these ids."""


class TableIndex:
    """A table-backed search index. ``write_options`` are passed to the Parquet writer.

    The cost of an upsert depends only on the incoming posts. A load or score update rewrites the
    table, after which searches need no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        schema = ", ".join(
            [schemas.POST, *(f"{score} bigint" for score in SCORE_COLUMNS)]
        )
        self.table = KeyedTable(spark, path, schema, ["id"], write_options)

    def documents(self, query: Query | None = None) -> DataFrame:
        if not query:
            return self.table.read().drop(*SCORE_COLUMNS)
        condition = F.expr(query) if isinstance(query, str) else query.matches()
        return self.table.read_where(condition).drop(*SCORE_COLUMNS)

    def scored_documents(self) -> DataFrame:
        return self.table.read()

    def load(self, posts: DataFrame) -> None:
        self.table.merge(posts)

    def load_and_audit(self, posts: DataFrame) -> DataFrame:
        return self.table.merge(posts).drop(*SCORE_COLUMNS)

    def upsert(
        self, posts: DataFrame, version: Sequence[Column], batch_key: str | None = None
    ) -> None:
        self.table.upsert(posts, batch_key, version)

    def update_scores(self, scores_df: DataFrame) -> None:
        self.table.update(scores_df.select("id", *SCORE_COLUMNS))

    def remove(self, ids: DataFrame) -> None:
        """Remove documents permanently: reloading a deleted post does not restore it."""
        self.table.remove(ids, [F.lit(_FINAL_VERSION)])


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index. Requires its Spark connector, which receives ``write_options``.

    Versions only deduplicate posts within a single write. Across writes, the last write wins.
    """

    spark: SparkSession
    name: str
    nodes: str = DEFAULT_NODES
    write_options: Mapping[str, str] = field(default_factory=dict)

    def documents(self, query: Query | None = None) -> DataFrame:
        if not isinstance(query, TermQuery):
            return self._read(query).drop(*SCORE_COLUMNS)
        match = {schemas.POST_JSON_FIELDS.get(query.field): query.term}
        condition = query.matches()
        return (
            self._read(json.dumps({"query": {"match": match}}))
            .drop(*SCORE_COLUMNS)
            .filter(condition)
        )

    def scored_documents(self) -> DataFrame:
        return self._read(None)

    def load(self, posts: DataFrame) -> None:
        json_cols = [
            F.col(name).alias(json_field)
            for name, json_field in schemas.POST_JSON_FIELDS.items()
        ]
        self._write(posts.select(*json_cols), {"es.index.auto.create": "true"})

    def load_and_audit(self, posts: DataFrame) -> DataFrame:
        existing_ids = self.documents().select("id", F.lit("replaced").alias("action"))
        with workspace.temporary_table(posts) as posts:
            actions = (
                posts.select("id")
                .join(existing_ids, "id", "left")
                .fillna({"action": "inserted"})
            )
            actions = workspace.materialize(actions)
            self.load(posts)
        return (
            self.documents().join(actions, "id", "left").fillna({"action": "untouched"})
        )

    def upsert(
        self, posts: DataFrame, version: Sequence[Column], batch_key: str | None = None
    ) -> None:
        versioned_posts = posts.select(
            *schemas.POST_COLUMNS, F.array(*version).alias("version")
        )
        self.load(ordering.last_per_key(versioned_posts, ["id"], ["version"]))

    def update_scores(self, scores_df: DataFrame) -> None:
        self._write(
            scores_df.select("id", *SCORE_COLUMNS), {"es.write.operation": "update"}
        )

    def remove(self, ids: DataFrame) -> None:
        existing_ids = ids.select("id").join(self.documents(), "id", "left_semi")
        self._write(existing_ids, {"es.write.operation": "delete"})

    def _read(self, query: str | None) -> DataFrame:
        options = {
            "es.read.field.as.array.include": "hashtags",
            "es.field.read.empty.as.null": "false",
            **({"es.query": query} if query else {}),
        }
        hits = self.spark.read.load(format="es", **self._connection(), **options)
        scores = {
            name: F.col(name) if name in hits.columns else F.lit(None)
            for name in SCORE_COLUMNS
        }
        return hits.select(
            *(
                F.col(json_field).alias(name)
                for name, json_field in schemas.POST_JSON_FIELDS.items()
            ),
            *(score.cast("bigint").alias(name) for name, score in scores.items()),
        )

    def _write(self, df: DataFrame, options: dict[str, str]) -> None:
        options = {
            **self._connection(),
            "es.mapping.id": "id",
            **options,
            **self.write_options,
        }
        df.write.save(format="es", mode="append", **options)

    def _connection(self) -> dict[str, str]:
        return {"es.nodes": self.nodes, "es.resource": self.name}


def open_index(spark: SparkSession, address: str, **write_options: str) -> SearchIndex:
    """Open ``es://<nodes>/<name>`` as an Elasticsearch index, or any other path as a table index."""
    if not address.startswith("es://"):
        return TableIndex(spark, address, write_options)
    nodes, _, name = address.removeprefix("es://").partition("/")
    if not name:
        raise ValueError(f"Expected es://<nodes>/<index>, got {address!r}")
    return ElasticsearchIndex(spark, name, nodes or DEFAULT_NODES, write_options)


def search(index: SearchIndex, query: Query | None = None) -> DataFrame:
    """Return the documents that are complete posts, optionally filtered by ``query``."""
    return post_json.filter_complete_posts(index.documents(query))
