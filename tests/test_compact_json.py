"""Test the fast path for parsing the compact post JSON that the library writes."""

import json

from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import json_values
from moodwire.jobs import exports
from moodwire.operators import post_json
from tests.builders import make_df, make_post, make_post_json, posts
from tests.comparison import assert_rows_equal, collect_sorted_rows

# Synthetic edge-case and malformed JSON values.
JSON_VALUES = [
    *r'"" "é😀" "\"\\\/\b\f\n\r\t" "é😀\u0000" "\ud83d" "\x" "\u12" "\"'.split(),
    *"""'a' "false" "7" "a"b" null true True 0 -0 07 -7 1.0 1e2 {} 9223372036854775807""".split(),
    *'9223372036854775808 [] [""] ["a","A","a"] ["a",] ["a",null] ["a",1] [["a"]]'.split(),
    '"raw\ttab"',
    json.dumps('","city":"x\n' * 20_000),
    json.dumps([str(number) for number in range(20_000)], separators=(",", ":")),
]


def test_export_round_trips_without_full_json_parse(
    spark, scorer, tmp_path, monkeypatch
):
    original_parse = json_values.parse
    error_expr = F.raise_error("Made-up failure").isNull()
    monkeypatch.setattr(
        json_values, "parse", lambda column: F.when(error_expr, original_parse(column))
    )
    text = 'bad "é"\\\n😀'
    posts_df = posts(
        spark, [make_post(1, text, hashtags=["a", ""]), make_post(2, "good")]
    )
    exported_df = exports.export_scored(posts_df, scorer, str(tmp_path))
    expected = [(text, ["a", ""], -3), ("good", [], 3)]
    assert_rows_equal(exported_df.select("text", "hashtags", "sentiment"), expected)


def test_compact_and_padded_lines_decode_to_same_posts(spark):
    base_fields = {
        name: json.dumps(value)
        for name, value in json.loads(make_post_json(score=1)).items()
    }
    variations = (
        base_fields | {name: value} for name in base_fields for value in JSON_VALUES
    )
    lines = [
        "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}"
        for fields in variations
    ]
    lines += [lines[0] + "x", lines[0] * 2, lines[0][:-1], f"[{lines[0]}]", None]
    compact_df = workspace.materialize(
        make_df(spark, "number int, line string", enumerate(lines))
    )
    padded_df = compact_df.withColumn("line", F.concat(F.lit(" "), "line"))
    fast_path_df, full_parse_df = (
        post_json.decode(df, "line", "drop", {"score": json_values.integer}).drop(
            "line"
        )
        for df in (compact_df, padded_df)
    )
    # Valid cases: strings in five fields, string arrays, one boolean, and any well-formed score.
    assert full_parse_df.count() == 5 * 8 + 4 + 1 + 25
    assert_rows_equal(fast_path_df, collect_sorted_rows(full_parse_df))


def test_extra_members_accept_any_extractor(spark):
    lines_df = make_df(
        spark, "line string", [(make_post_json(place={}),), (make_post_json(),)]
    )
    decoded_df = post_json.decode(
        lines_df, "line", extra_members={"place": json_values.is_object}
    )
    assert_rows_equal(decoded_df.select("id", "place"), [("1", True), ("1", False)])
