"""Test the data and options exchanged with the Kafka and Elasticsearch connectors.

No server is required: Spark's ``load`` and ``save`` are mocked, and the host names are placeholders.
"""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from moodwire.jobs import indexing
from moodwire.sources.search_index import TermQuery, open_index
from moodwire.sources.topics import Subscription, open_topic
from tests.builders import START_TIME, at, make_df, make_post, posts
from tests.comparison import assert_rows_equal

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)
DOCUMENT_SCHEMA = (
    "id string, text string, hashtags array<string>, retweet boolean, "
    "countryCode string, stateCode string, city string"
)


@pytest.fixture
def saved(monkeypatch):
    """Capture the DataFrame and options of the last write."""
    call = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: call.update(options, rows=writer._df),
    )
    return call


@pytest.fixture
def serve(monkeypatch):
    """Provide a helper that stubs reads with a DataFrame and returns a dict capturing the read options."""

    def stub_load(df):
        read_options = {}
        for reader in (DataFrameReader, DataStreamReader):
            monkeypatch.setattr(
                reader, "load", lambda _, **options: read_options.update(options) or df
            )
        return read_options

    return stub_load


def test_kafka_writes_use_compression_and_acks_all(spark, saved):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/posts")
    topic.publish(
        spark.sql("SELECT '1' AS msg_key, 'v' AS msg_value, map('n', '2') AS headers")
    )
    assert_rows_equal(saved.pop("rows"), [("1", "v", [{"key": "n", "value": b"2"}])])
    assert saved == {
        "format": "kafka",
        "mode": "append",
        "topic": "posts",
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "kafka.compression.type": "gzip",
        "kafka.acks": "all",
    }
    topic.publish(spark.sql("SELECT 'unkeyed' AS msg_value"))
    assert_rows_equal(saved["rows"], [(None, "unkeyed", None)])


def test_kafka_records_are_decoded_to_messages(spark, serve):
    headers = [{"key": "n", "value": b"1"}, {"key": "n", "value": b"2"}]
    records = [
        (b"k", "é".encode(), 3, 9, START_TIME, headers),
        (None, None, 0, 0, START_TIME, None),
    ]
    read_options = serve(make_df(spark, KAFKA_RECORD_SCHEMA, records))
    assert_rows_equal(
        open_topic(spark, "kafka:///posts").read(),
        [
            (3, 9, START_TIME, "k", "é", [("n", "1")]),
            (0, 0, START_TIME, None, None, None),
        ],
    )
    assert (read_options["subscribe"], read_options["kafka.bootstrap.servers"]) == (
        "posts",
        "127.0.0.1:9092",
    )


def test_kafka_streams_are_rate_limited_and_accept_offsets_and_options(spark, serve):
    topic = open_topic(spark, "kafka:///posts", **{"kafka.security.protocol": "SSL"})
    read_options = serve(make_df(spark, KAFKA_RECORD_SCHEMA, []))
    topic.read_stream()
    assert (
        read_options["startingOffsets"] == "earliest"
        and int(read_options["maxOffsetsPerTrigger"]) > 0
    )
    topic.read_stream(Subscription("latest", 500, {"minPartitions": "64"}))
    expected = {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }
    assert (
        expected.items() < read_options.items()
        and read_options["kafka.security.protocol"] == "SSL"
    )
    topic.read_stream(Subscription({0: 7, 1: 0}))
    assert json.loads(starting_offsets := read_options["startingOffsets"]) == {
        "posts": {"0": 7, "1": 0}
    }
    topic.read(before={0: 7, 1: 0})
    assert (read_options["startingOffsets"], read_options["endingOffsets"]) == (
        "earliest",
        starting_offsets,
    )


def test_kafka_end_offsets_are_read_from_empty_stream_progress(
    spark, serve, monkeypatch
):
    null_record = F.lit(None).cast(f"struct<{KAFKA_RECORD_SCHEMA}>").alias("record")
    read_options = serve(
        spark.readStream.load(format="rate").select(null_record).select("record.*")
    )
    progress = json.dumps({"sources": [{"endOffset": {"posts": {"0": 7, "1": 0}}}]})
    query = SimpleNamespace(
        awaitTermination=bool, lastProgress=SimpleNamespace(json=progress)
    )
    monkeypatch.setattr(DataStreamWriter, "start", lambda *_, **__: query)
    assert open_topic(spark, "kafka:///posts").end_offsets() == {0: 7, 1: 0}
    assert read_options["startingOffsets"] == "latest"


def test_elasticsearch_upserts_latest_post_version_by_id(spark, saved):
    versions_df = posts(
        spark, [make_post(1, "new", batch_time=at(days=1)), make_post(1, "old")]
    )
    open_index(spark, "es://search.example/posts").upsert(
        versions_df, [F.unix_micros("batch_time")]
    )
    assert saved["rows"].dtypes == make_df(spark, DOCUMENT_SCHEMA, []).dtypes
    assert_rows_equal(saved["rows"], [make_post(1, "new")[:-1]])
    assert (saved["es.mapping.id"], saved["es.resource"]) == ("id", "posts")


def test_term_query_is_pushed_down_to_elasticsearch(spark, serve):
    read_options = serve(
        make_df(spark, DOCUMENT_SCHEMA, [make_post(1, state_code="TX")[:-1]])
    )
    matches_df = open_index(spark, "es:///posts").documents(
        TermQuery("state_code", "tx")
    )
    assert_rows_equal(matches_df.select("id", "state_code"), [("1", "TX")])
    assert json.loads(read_options["es.query"]) == {
        "query": {"match": {"stateCode": "tx"}}
    }


def test_elasticsearch_receives_query_and_options_unchanged(
    spark, scorer, serve, saved
):
    read_options = serve(
        make_df(spark, DOCUMENT_SCHEMA, [make_post(1, "good bad")[:-1]])
    )
    index = open_index(spark, "es:///posts", **{"es.batch.size.entries": "50"})
    indexing.score_documents(index, scorer, "?q=text:(good OR bad) AND retweet:false")
    assert read_options["es.query"] == "?q=text:(good OR bad) AND retweet:false"
    assert (saved["es.write.operation"], saved["es.batch.size.entries"]) == (
        "update",
        "50",
    )
    assert_rows_equal(saved["rows"], [("1", 0, 6)])
