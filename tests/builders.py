"""Test data builders. All posts, places and word scores here are synthetic."""

import json
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire import schemas
from moodwire.sources.capture import TABLES

START_TIME = datetime(2024, 3, 10, tzinfo=UTC)

WORD_LIST = [
    ("good", 3),
    ("bad", -3),
    ("fine", 1),
    ("grim", -2),
    ("meh", 0),
    ("w00t", 4),
    ("twice", 5),
    ("twice", -1),
    ("not good", -2),
    ("not good at all", -5),
    ("so-so", -1),
    ("Loud", 2),
    ("café", 5),
    ("padded ", 2),
]

# Sentinel for a field that should be omitted from a JSON object.
ABSENT = object()


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


def split_words(text: str | None) -> list[str]:
    """Tokenize text into lowercase words without Spark."""
    return re.findall("[a-z0-9_]+", (text or "").lower())


def make_post(id: object, text: str | None = "", **overrides: object) -> tuple:
    """Build a row of the posts table."""
    defaults = dict(
        hashtags=[], retweet=False, country_code="US", state_code="TX", city="Lorn"
    )
    return (
        str(id),
        text,
        *{**defaults, "batch_time": START_TIME, **overrides}.values(),
    )


def make_post_json(id: object = "1", text: object = "good", **overrides: object) -> str:
    """Build a post as a JSON string."""
    defaults = dict(
        hashtags=[], retweet=False, countryCode="US", stateCode="TX", city="Lorn"
    )
    return json.dumps(
        _drop_absent_fields({"id": id, "text": text, **defaults, **overrides})
    )


def make_place(**overrides: object) -> dict:
    """Build the ``place`` object of a status."""
    defaults = dict(place_type="city", name="Lorn", full_name="Lorn, TX")
    return _drop_absent_fields(
        {**defaults, "country_code": "US", "country": "United States", **overrides}
    )


def make_status_json(
    id: object = 1, text: object = "good texas", **overrides: object
) -> str:
    """Build a status as a raw JSON feed payload."""
    defaults = dict(id_str=str(id), retweeted=False, place=make_place(), user={"id": 7})
    return json.dumps(
        _drop_absent_fields({"id": id, "text": text, **defaults, **overrides})
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def posts(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a posts DataFrame from :func:`make_post` rows."""
    return make_df(spark, TABLES["posts"], rows)


def make_lexicon_df(
    spark: SparkSession, word_scores: Iterable[tuple[str, int]]
) -> DataFrame:
    """Build a lexicon DataFrame from (word, score) pairs."""
    return make_df(spark, schemas.LEXICON_ENTRY, add_row_ids(word_scores))


def make_deliveries_df(
    spark: SparkSession, payloads: Iterable[str | None]
) -> DataFrame:
    """Build a deliveries DataFrame from payloads, with ids starting at 1."""
    return make_df(
        spark,
        schemas.DELIVERY,
        add_row_ids((START_TIME, payload) for payload in payloads),
    )


def add_row_ids(rows: Iterable[Sequence], step: int = 1) -> list[tuple]:
    """Prepend an increasing id to each row."""
    return [(row_number * step, *row) for row_number, row in enumerate(rows, 1)]


def write_capture(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a capture as Parquet files. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(capture_dir: str, name: str) -> list[dict]:
    """Read the rows of a capture table without Spark."""
    return pq.read_table(f"{capture_dir}/{name}.parquet").to_pylist()


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}
