"""Test each plan against its DuckDB reference query on sample, edge-case and empty captures."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from moodwire.plans.catalog import all_plans
from moodwire.sources import file_streams
from moodwire.sources.capture import TABLES
from tests import builders, odd_rows
from tests.comparison import assert_matches_sql, run_sql

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]
WITHOUT_SQL = [name for name, plan in PLANS.items() if not plan.sql]

# Together, these plans cover every kind of join, lookup and row numbering that has a size limit.
SIZE_DEPENDENT_PLANS = [
    "score_posts",
    "score_sentiment_join",
    "word_matches",
    "lexicon_usage",
    "track_filter",
    "state_daily_trend",
    "country_code_repair",
    "lexicon_scan",
    "hashtag_pairs",
    "reply_thread_emotion",
    "stream_score_inline",
    "stream_track_sliding",
    "stream_reply_pairs",
]


def compare(spark, name, data_dir):
    assert_matches_sql(PLANS[name].run(spark, data_dir), PLANS[name].sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return a future per selected comparison. Small jobs mostly wait, so they run concurrently."""
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["capture"], test.callspec.params["name"])
        for test in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (capture, name): pool.submit(
                compare, spark, name, request.getfixturevalue(capture)
            )
            for capture, name in cases
        }


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("capture", ["sample_capture", "odd_capture", "empty_capture"])
def test_plan_matches_reference_query(comparisons, capture, name):
    comparisons[capture, name].result()


def test_every_reference_query_returns_rows(any_capture):
    assert [
        name for name in WITH_SQL if not run_sql(PLANS[name].sql, any_capture).num_rows
    ] == []


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_large_input_code_paths_match_reference_query(
    spark, odd_capture, tiny_limits, name
):
    compare(spark, name, odd_capture)


@pytest.mark.parametrize(
    "name", ["stream_feed_all_sinks", "stream_topic_scoring", "batch_report"]
)
def test_handles_multi_file_tables_and_multiple_micro_batches(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    for table_name, rows in odd_rows.generate_tables().items():
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = builders.make_arrow_table(TABLES[table_name], rows[part::3])
            pq.write_table(part_table, table_dir / f"{part}.parquet")
    compare(spark, name, str(tmp_path))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_capture, name):
    assert PLANS[name].run(spark, empty_capture).collect() == []
