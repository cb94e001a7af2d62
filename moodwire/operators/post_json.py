"""Serialize and parse post JSON, the format of archive lines, topic messages and exports."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions import json_values
from moodwire.functions.text import distinct_strings, empty_string_array
from moodwire.operators.parsing import (
    OnMalformed,
    with_columns_no_pushdown,
    with_parsed_json,
    drop_parsed_json,
)
from moodwire.schemas import POST_COLUMNS, POST_JSON_FIELDS

FieldReader = Callable[[str], Column]

_NON_STRING_READERS = {"hashtags": json_values.strings, "retweet": json_values.boolean}
_READERS = {
    field: _NON_STRING_READERS.get(name, json_values.string)
    for name, field in POST_JSON_FIELDS.items()
}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long strings.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# Maps each reader to its SQL return type and a regex for compact JSON that it always accepts.
_COMPACT_FIELD_FORMATS = {
    json_values.string: ("string", _JSON_STRING_PATTERN),
    json_values.strings: (
        "array<string>",
        rf"\[(?:{_JSON_STRING_PATTERN}(?:,{_JSON_STRING_PATTERN})*+)?\]",
    ),
    json_values.boolean: ("boolean", "(?:true|false)"),
    json_values.integer: ("bigint", "(?:0|-?[1-9][0-9]{0,17})"),
}
_COMPACT_COLUMN = "_compact"


def to_json(*extra_members: Column) -> Column:
    """Serialize the post columns, then ``extra_members``, to JSON that :func:`decode` accepts."""
    values = {name: F.col(name) for name in POST_COLUMNS}
    values["text"] = F.coalesce("text", F.lit(""))
    values["hashtags"] = distinct_strings("hashtags")
    fields = [values[name].alias(field) for name, field in POST_JSON_FIELDS.items()]
    return F.to_json(F.struct(*fields, *extra_members))


def to_messages(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build one message per post, keyed by post id, passing through ``extra_cols``."""
    return posts.select(
        F.col("id").alias("msg_key"), to_json().alias("msg_value"), *extra_cols
    )


def to_scored_messages(scored: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like :func:`to_messages`, but add ``sentiment`` as the JSON string that consumers expect."""
    value = to_json(F.col("sentiment").cast("string").alias("sentiment"))
    return scored.select(
        F.col("id").alias("msg_key"), value.alias("msg_value"), *extra_cols
    )


def decode(
    df: DataFrame,
    source_col: str,
    on_malformed: OnMalformed = "fail",
    extra_members: Mapping[str, FieldReader] | None = None,
) -> DataFrame:
    """Parse ``source_col`` into post columns, keeping only rows that contain a valid post.

    All seven fields must be present with the correct type. Well-formed JSON that does not match
    the schema is dropped. ``extra_members`` maps optional fields to their ``json_values`` readers.

    JSON in the compact layout written by :func:`to_json` takes a fast path directly to typed
    columns. Other rows fall back to document parsing and per-field validation, which is much slower.
    """
    extra_readers = extra_members or {}
    readers = {**_READERS, **extra_readers}
    compact = F.col(_COMPACT_COLUMN)
    with_compact = with_columns_no_pushdown(
        df, {_COMPACT_COLUMN: _parse_compact(source_col, readers)}
    )
    parsed = with_parsed_json(
        with_compact, source_col, on_malformed, only=compact.isNull()
    )
    fallback = F.struct(
        *(reader(field).alias(field) for field, reader in readers.items())
    )
    fields = F.inline(F.array(F.coalesce(compact, fallback))).alias(
        *POST_JSON_FIELDS, *extra_readers
    )
    return filter_complete_posts(
        drop_parsed_json(parsed.select("*", fields)).drop(_COMPACT_COLUMN)
    )


def decode_scored(messages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Decode scored messages into key, post columns and sentiment string, plus ``extra_cols``."""
    decoded = decode(
        messages, "msg_value", extra_members={"sentiment": json_values.string}
    )
    return decoded.select("msg_key", *POST_COLUMNS, "sentiment", *extra_cols)


def filter_complete_posts(df: DataFrame) -> DataFrame:
    """Drop rows with nulls in their post columns and deduplicate each post's hashtags."""
    complete = df.dropna(subset=POST_COLUMNS).filter(~_is_invalid_field("hashtags"))
    return complete.withColumn("hashtags", F.array_distinct("hashtags"))


def get_rejected_rows(df: DataFrame, source_col: str) -> DataFrame:
    """Return the rows that :func:`decode` rejects, with their ``reason`` and ``bad_members``."""
    is_object = json_values.is_object()
    field_errors = [
        F.when(_is_invalid_field(name), field)
        for name, field in POST_JSON_FIELDS.items()
    ]
    invalid_fields = F.when(
        is_object, F.array_compact(F.array(*field_errors))
    ).otherwise(empty_string_array())
    reason = (
        F.when(json_values.is_blank(F.col(source_col)), "blank")
        .when(F.isnull(json_values.DOCUMENT), "malformed")
        .when(~is_object, "not_object")
        .when(F.size("bad_members") > 0, "bad_member")
    )
    return (
        with_columns_no_pushdown(
            with_parsed_json(df, source_col), _extract_post_fields()
        )
        .withColumn("bad_members", invalid_fields)
        .select(*df.columns, reason.alias("reason"), "bad_members")
        .filter(F.col("reason").isNotNull())
    )


def _extract_post_fields() -> dict[str, Column]:
    return {name: _READERS[field](field) for name, field in POST_JSON_FIELDS.items()}


def _parse_compact(source_col: str, readers: Mapping[str, FieldReader]) -> Column:
    """Parse compact JSON with exactly the given fields, in order, into a struct; otherwise null.

    The regex validates the type of every field, so ``from_json`` never coerces a value.
    """
    if not all(
        name.isidentifier() and reader in _COMPACT_FIELD_FORMATS
        for name, reader in readers.items()
    ):
        return F.lit(None)
    field_formats = [
        (name, *_COMPACT_FIELD_FORMATS[reader]) for name, reader in readers.items()
    ]
    fields_regex = ",".join(f'"{name}":{pattern}' for name, _, pattern in field_formats)
    schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type, _ in field_formats)
    return F.when(
        F.col(source_col).rlike(rf"\A\{{{fields_regex}\}}\z"),
        F.from_json(source_col, schema),
    )


def _is_invalid_field(name: str) -> Column:
    is_null = F.col(name).isNull()
    return is_null | F.exists(name, F.isnull) if name == "hashtags" else is_null
