"""Tests on small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date

import pytest

from moodwire.plans.catalog import all_plans
from tests.builders import (
    START_TIME,
    WORD_LIST,
    at,
    add_row_ids,
    make_post,
    make_post_json,
    make_status_json,
    write_capture,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def answer(spark, tmp_path):
    def run_plan(plan_name, **tables):
        capture = write_capture(
            tmp_path, **{"lexicon": add_row_ids(WORD_LIST), **tables}
        )
        return all_plans()[plan_name].run(spark, capture)

    return run_plan


def date_at_offset(days):
    return date(2024, 3, 10 + days)


def test_daily_trend_lookback_window_uses_calendar_days(answer):
    samples = [("TX", 0, "good"), ("TX", 0, "fine"), ("OH", 0, "fine")]
    samples += [("TX", 1, "grim"), ("OH", 1, "meh"), ("TX", 7, "w00t")]
    rows = [
        make_post(1, text, state_code=state, batch_time=at(days=day))
        for state, day, text in samples
    ]
    assert_rows_equal(
        answer("state_daily_trend", posts=rows),
        [
            ("TX", date_at_offset(0), 2, 2.0, 2.0, 1, None),
            ("OH", date_at_offset(0), 1, 1.0, 1.0, 2, None),
            ("OH", date_at_offset(1), 1, 0.0, 0.5, 1, 1),
            ("TX", date_at_offset(1), 1, -2.0, 2 / 3, 2, -1),
            ("TX", date_at_offset(7), 1, 4.0, 1.0, 1, None),
        ],
    )


def test_sentiment_spread_uses_discrete_percentiles(answer):
    rows = [make_post(1, text) for text in ("bad", None, "good", "w00t")]
    result_df = answer(
        "state_sentiment_spread", posts=[*rows, make_post(2, "fine", state_code="")]
    )
    expected = [("TX", 1, 1, 2, -3, 0, 4, math.sqrt(7.5)), ("", 0, 0, 1, 1, 1, 1, 0.0)]
    assert_rows_equal(result_df, expected)


def test_trending_hashtags_require_day_over_day_growth(answer):
    samples = [
        (0, ["b", "a", "A"]),
        (1, ["a", "b"]),
        (1, ["b"]),
        (1, ["b"]),
        (3, ["a"]),
    ]
    rows = [
        make_post(1, "good", hashtags=tags, batch_time=at(days=day))
        for day, tags in samples
    ]
    assert_rows_equal(
        answer("trending_hashtags", posts=rows),
        [
            (date_at_offset(0), 1, "a", 1, 1, 3.0),
            (date_at_offset(0), 2, "b", 1, 1, 3.0),
            (date_at_offset(1), 1, "b", 3, 2, 3.0),
            (date_at_offset(3), 1, "a", 1, 1, 3.0),
        ],
    )


def test_gaps_between_received_offsets_are_detected_per_partition(answer):
    received_offsets = [(0, 3), (0, 4), (0, 4), (0, 7), (0, 20_000), (1, 5)]
    rows = [
        (partition, offset, at(seconds=offset), None, None)
        for partition, offset in received_offsets
    ]
    assert_rows_equal(
        answer("topic_offset_gaps", topic_messages=rows),
        [
            (0, 5, 6, 2, at(seconds=4), at(seconds=7)),
            (0, 8, 19_999, 19_992, at(seconds=7), at(seconds=20_000)),
        ],
    )


def test_snapshot_keeps_latest_value_per_key_and_applies_tombstones(answer):
    rows = [
        *[(0, 1, at(hours=1), "k", make_post_json("1", "last"))] * 2,
        (0, 2, START_TIME, "k", make_post_json("1", "first")),
        (0, 3, START_TIME, "erased", make_post_json("2")),
        (1, 0, START_TIME, "erased", None),
        (1, 1, START_TIME, None, make_post_json("3")),
    ]
    snapshot_df = answer("topic_latest_snapshot", topic_messages=rows)
    assert_rows_equal(
        snapshot_df.select("msg_key", "id", "text", "messages"), [("k", "1", "last", 2)]
    )


def test_reconciliation_reports_missing_duplicate_and_changed_posts(answer):
    ids = ["fine", "twice", "changed", "lost"]
    messages = [
        (0, offset, START_TIME, None, make_post_json(id))
        for offset, id in enumerate(ids)
    ]
    result_df = answer(
        "sink_reconciliation",
        topic_messages=messages * 2,
        archive_lines=[
            (START_TIME, "part", make_post_json(id)) for id in [*ids[:3], "twice"]
        ],
        index_docs=[
            make_post(id, text)[:-1] for id, text in zip(ids, ["good", None, "edited"])
        ],
    )
    assert_rows_equal(
        result_df,
        [("twice", 1, 2, 1, 1), ("changed", 1, 1, 1, 2), ("lost", 1, 0, 0, 1)],
    )


def test_retweet_reach_counts_distinct_retweets_of_originals(answer):
    originals = [
        make_status_json(1, "good"),
        make_status_json(2, "fine", place=None),
        make_status_json(3, "bad"),
    ]
    id_pairs = [(4, 1), (4, 1), (5, 1), (6, 4), (7, 99)]
    retweets = [
        make_status_json(id, "grim", retweeted_status={"id": retweeted_id})
        for id, retweeted_id in id_pairs
    ]
    rows = add_row_ids(
        (START_TIME, payload)
        for payload in [*retweets, *originals, make_status_json(1, "bad")]
    )
    expected = [("positive", 2, 1, 2, 2), ("negative", 1, 0, 0, 0)]
    assert_rows_equal(answer("retweet_reach", raw_statuses=rows), expected)


def test_lexicon_usage_flags_overridden_unmatchable_and_unused_entries(answer):
    entries = add_row_ids([("up", 1), ("up", 2), ("Up", 3), ("down", -1)])
    result_df = answer(
        "lexicon_usage",
        lexicon=entries,
        posts=[make_post(1, "Up, up"), make_post(1, "up")],
    )
    assert_rows_equal(
        result_df.drop("word", "score"),
        [
            (1, 3, 2, "overridden"),
            (2, 3, 2, "used"),
            (3, 0, 0, "unmatchable"),
            (4, 0, 0, "unused"),
        ],
    )


def test_country_name_maps_to_most_frequent_code_without_chaining(answer):
    name_code_pairs = [("Vale", "VB"), ("Vale", "VB"), ("Vale", "VA"), ("VB", "XX")]
    name_code_pairs += [("Oak", "OZ"), ("Oak", "OA"), ("Oak", ""), ("Oak", "")]
    places = ({"country": name, "country_code": code} for name, code in name_code_pairs)
    result_df = answer(
        "country_code_repair",
        raw_statuses=add_row_ids(
            (START_TIME, json.dumps({"place": place})) for place in places
        ),
        posts=[make_post(1, country_code=name) for name in ("Vale", "vale", "Oak", "")],
    )
    assert_rows_equal(
        result_df.drop("id", "state_code"),
        [
            ("Vale", "VB", True),
            ("vale", "vale", False),
            ("Oak", "OA", True),
            ("", "", False),
        ],
    )
