"""Tests for parsing raw statuses and for encoding and decoding post JSON."""

import json
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from moodwire.operators import feed_audit, ingest, post_json
from moodwire.schemas import POST, POST_COLUMNS
from tests.builders import (
    ABSENT,
    make_deliveries_df,
    make_df,
    make_place,
    make_post,
    make_post_json,
    posts,
    make_status_json,
)
from tests.comparison import assert_rows_equal

# (place type, name, full name, expected city, expected state)
PLACE_CASES = [
    ("city", "Lorn", "Lorn, TX", "Lorn", "TX"),
    ("city", "Lorn", "Lorn \t, TX ", "Lorn", "TX "),
    ("city", "Lorn", "Lorn, TX , ,", "Lorn", "TX"),
    ("city", "Fort Oak", "Fort Oak,New Vale", "Fort Oak", "New Vale"),
    ("city", "", ", TX", "", "TX"),
    ("city", "", "", "", ""),
    ("city", "Lorn", "Lorn, ", "", ""),
    ("city", "Lorn", "Lorn,, TX", "", ""),
    ("city", "Lorn", "Lorn, TX, US", "", ""),
    ("city", "Lorn", " Lorn, TX", "", ""),
    ("city", "lorn", "Lorn, TX", "", ""),
    ("City", "Lorn", "Lorn, TX", "", ""),
]


def lines(spark, values):
    return make_df(spark, "line string", zip(values))


def test_parses_city_and_state_from_two_part_names(spark):
    payloads = [
        make_status_json(
            post_id,
            place=make_place(place_type=place_type, name=name, full_name=full_name),
        )
        for post_id, (place_type, name, full_name, _, _) in enumerate(PLACE_CASES)
    ]
    assert_rows_equal(
        ingest.parse_posts_lenient(make_deliveries_df(spark, payloads)).select(
            "id", "city", "state_code"
        ),
        [(str(post_id), *case[3:]) for post_id, case in enumerate(PLACE_CASES)],
    )


def test_place_regex_matches_reference_split_on_all_short_names(spark):
    names = [
        "".join(chars) for length in range(7) for chars in product("a ,", repeat=length)
    ]
    payloads = [
        make_status_json(text=name, place=make_place(name="a", full_name=name))
        for name in names
    ]

    def parse_state(name):
        parts = re.split(r"\s*,\s*", name)
        while parts and not parts[-1]:
            parts.pop()
        return parts[1] if len(parts) == 2 and parts[0] == "a" else ""

    parsed_df = ingest.parse_posts_lenient(make_deliveries_df(spark, payloads)).select(
        "text", "state_code"
    )
    assert_rows_equal(parsed_df, [(name, parse_state(name)) for name in names])


def test_lenient_and_strict_parsers_read_different_fields(spark):
    hashtags = {"hashtags": [{"text": text} for text in ("a", "", "a", "A", 5)]}
    payload = make_status_json(
        2**63 - 1, "hi", id_str="other", retweeted_status={}, entities=hashtags
    )
    deliveries_df = make_deliveries_df(spark, [payload])
    assert_rows_equal(
        ingest.parse_posts_lenient(deliveries_df).select(*POST_COLUMNS),
        [(str(2**63 - 1), "hi", ["a", "", "A"], True, "United States", "TX", "Lorn")],
    )
    assert_rows_equal(
        ingest.parse_posts_strict(deliveries_df).select(*POST_COLUMNS),
        [("other", "hi", ["a", "A"], False, "US", "TX", "Lorn")],
    )


def test_lenient_and_strict_parsers_accept_different_statuses(spark):
    payloads = [
        make_status_json(),
        make_status_json(place=make_place(name=ABSENT)),
        make_status_json(id_str=1),
        make_status_json(place={}),
        make_status_json(id="5"),
        make_status_json(place=None),
        make_status_json(text=7),
    ]
    deliveries_df = make_deliveries_df(spark, payloads)
    assert_rows_equal(
        ingest.parse_posts_lenient(deliveries_df).select("delivery_id"),
        zip([1, 2, 3, 4]),
    )
    assert_rows_equal(
        ingest.parse_posts_strict(deliveries_df).select("delivery_id"), zip([1, 5])
    )


def test_detects_keywords_and_delete_notices_with_unicode_escapes(spark):
    payloads = [
        make_status_json(text="TEXAS"),
        make_status_json(text="texas").replace("texas", r"t\u0065xas"),
        make_status_json(text="o\u212a"),
        make_status_json(text="texan", place=make_place(name="Texas")),
        r'{"\u0064elete": {"status": {"id_str": "5"}}}',
    ]
    deliveries_df = make_deliveries_df(spark, payloads)
    tracked_df = ingest.parse_tracked_posts(
        deliveries_df, ["texas", "ok", "(two words"]
    )
    assert_rows_equal(tracked_df.select("delivery_id"), zip([1, 2, 3]))
    assert_rows_equal(ingest.extract_deleted_ids(deliveries_df), [("5",)])


# The malformed JSON in the following tests is synthetic.
@pytest.mark.parametrize("broken", ["", '{"id":', make_post_json() + " x"])
def test_malformed_json_raises_except_in_drop_mode(spark, broken):
    with pytest.raises(SparkRuntimeException, match="Malformed JSON"):
        post_json.decode(lines(spark, [broken]), "line").collect()
    with pytest.raises(SparkRuntimeException, match="Malformed JSON"):
        ingest.parse_posts_strict(make_deliveries_df(spark, [broken])).count()
    assert (
        post_json.decode(
            lines(spark, [broken, make_post_json()]), "line", "drop"
        ).count()
        == 1
    )


def test_accepts_duplicate_keys_and_rejects_forged_end_markers(spark):
    duplicate_key_json = make_status_json(user="?").replace('"?"', '{"x": 1, "x": 1}')
    suffixes = (',"end of documents"] junk', ',"end of document é"] junk', "] junk")
    deliveries_df = make_deliveries_df(
        spark,
        [duplicate_key_json, *(make_status_json() + suffix for suffix in suffixes)],
    )
    assert_rows_equal(
        ingest.parse_posts_lenient(deliveries_df).select("delivery_id"), [(1,)]
    )
    assert_rows_equal(
        ingest.parse_posts_strict(deliveries_df, "drop").select("delivery_id"), [(1,)]
    )
    health_df = feed_audit.hourly_health(deliveries_df).select("kind", "deliveries")
    assert_rows_equal(health_df, [("kept", 1), ("malformed", 3)])


def test_drops_nulls_and_schema_mismatches_without_raising(spark):
    assert post_json.decode(
        lines(spark, [None, "null", "[1]", make_post_json(id=1)]), "line"
    ).isEmpty()


def test_rejected_rows_report_first_reason_and_all_invalid_fields(spark):
    expected = [
        (" \t", "blank", []),
        ("{} {}", "malformed", []),
        ("1, 2", "malformed", []),
        ("{'id': '1'}", "malformed", []),
        ("null", "not_object", []),
        (
            make_post_json(id=1, hashtags=[None], city=ABSENT),
            "bad_member",
            ["id", "hashtags", "city"],
        ),
    ]
    lines_df = lines(spark, [make_post_json(), *(line for line, _, _ in expected)])
    assert_rows_equal(post_json.get_rejected_rows(lines_df, "line"), expected)


def test_encodes_compact_json_with_minimal_escaping(spark):
    posts_df = posts(
        spark,
        [make_post(1, 'é/"\\\n\x1f\x7f\U0001f335', hashtags=["b", None, "a", "b"])],
    )
    assert post_json.to_messages(posts_df).first().msg_value == (
        '{"id":"1","text":"é/\\"\\\\\\n\\u001F\x7f\U0001f335","hashtags":["b","a"],'
        '"retweet":false,"countryCode":"US","stateCode":"TX","city":"Lorn"}'
    )


TEXT_STRATEGY = st.text(max_size=12)
POST_STRATEGY = st.tuples(
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.lists(TEXT_STRATEGY, unique=True),
    st.booleans(),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(POST_STRATEGY, min_size=5))
def test_encode_decode_round_trip(spark, rows):
    messages_df = post_json.to_messages(make_df(spark, POST, rows))
    assert_rows_equal(
        post_json.decode(messages_df, "msg_value").select(*POST_COLUMNS), rows
    )


def test_json_validation_matches_python_after_char_deletion_or_truncation(spark):
    valid_json = make_post_json(
        text='say "é"', hashtags=["a", "b"], extra={"n": [-1.5e3, None]}
    )
    mutated_lines = {
        valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
    }
    mutated_lines |= {valid_json[:i] for i in range(1, len(valid_json))}
    mutated_lines |= {valid_json[i:] for i in range(len(valid_json))}

    def is_malformed(line):
        try:
            json.loads(line)
        except ValueError:
            return True
        return False

    malformed_df = post_json.get_rejected_rows(
        lines(spark, mutated_lines), "line"
    ).filter("reason = 'malformed'")
    assert_rows_equal(
        malformed_df.select("line"), zip(filter(is_malformed, mutated_lines))
    )
