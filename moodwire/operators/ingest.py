"""Parse raw feed payloads into typed statuses and flattened posts.

The input has a JSON column ``payload``; its other columns are passed through. All functions are
stateless, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions import json_values, places
from moodwire.functions.text import distinct_strings
from moodwire.operators import filters
from moodwire.operators.parsing import (
    OnMalformed,
    with_columns_no_pushdown,
    with_parsed_json,
    drop_parsed_json,
)
from moodwire.schemas import POST_COLUMNS

# Maps each place column to its JSON path in a status.
PLACE_PATHS = {
    "place_type": "place.place_type",
    "place_name": "place.name",
    "full_name": "place.full_name",
}


def parse_payloads(
    deliveries: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Add a typed column for every payload field used by downstream jobs.

    Every delivery is retained, regardless of its payload. Missing or wrongly typed fields become
    null. Column pruning ensures that Spark extracts only the fields a job uses.
    """
    timestamp_ms = F.regexp_substr(
        json_values.string("timestamp_ms"), F.lit(r"\A[0-9]{1,13}\z")
    )
    parsed = with_columns_no_pushdown(
        with_parsed_json(deliveries, "payload", on_malformed),
        {
            "status_id": json_values.integer("id"),
            "text": json_values.string("text"),
        },
    )
    fields = {
        "is_json": F.isnotnull(json_values.DOCUMENT),
        "is_status": F.col("status_id").isNotNull() & F.col("text").isNotNull(),
        "is_delete": json_values.is_object("delete"),
        "is_limit": json_values.is_object("limit"),
        "deleted_id": json_values.string("delete.status.id_str"),
        "id_str": json_values.string("id_str"),
        "author_id": json_values.integer("user.id"),
        "written_at": F.timestamp_millis(timestamp_ms.cast("bigint")),
        "reply_to": json_values.integer("in_reply_to_status_id"),
        "retweeted": json_values.boolean("retweeted"),
        "has_original": json_values.is_set("retweeted_status"),
        "original_id": json_values.integer("retweeted_status.id"),
        "hashtag_texts": json_values.extract_field_strings("entities.hashtags", "text"),
        "has_place": json_values.is_object("place"),
        "place_country": json_values.string("place.country"),
        "place_country_code": json_values.string("place.country_code"),
        **{name: json_values.string(path) for name, path in PLACE_PATHS.items()},
    }
    location = places.parse_city_and_state(
        *(_null_to_empty(name) for name in PLACE_PATHS)
    )
    return drop_parsed_json(parsed.withColumns(fields)).withColumns(location)


def parse_statuses(deliveries: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_payloads` that have an integer ID and non-null text."""
    return parse_payloads(deliveries).filter("is_status")


def parse_posts_lenient(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one post per delivered status that has a place, even if fields are missing.

    This mode is used for the live feed, so notices and malformed payloads are skipped.
    ``extra_columns`` lists additional columns of :func:`parse_payloads` to keep.
    """
    is_valid, post_columns = lenient_parse_exprs()
    passthrough_columns = [*deliveries.drop("payload").columns, *extra_columns]
    return (
        parse_payloads(deliveries)
        .filter(is_valid)
        .select(*passthrough_columns, *_alias_post_columns(post_columns))
    )


def parse_tracked_posts(deliveries: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Filter :func:`parse_posts_lenient` by keyword, skipping most non-matches before parsing."""
    if keywords:
        deliveries = deliveries.filter(
            json_values.may_contain(F.col("payload"), keywords)
        )
    return filters.filter_by_keywords(parse_posts_lenient(deliveries), keywords)


def parse_posts_strict(
    deliveries: DataFrame, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Return one post per delivered status whose seven required fields all have the right type."""
    is_valid, post_columns = strict_parse_exprs()
    passthrough_columns = deliveries.drop("payload").columns
    return (
        parse_payloads(deliveries, on_malformed)
        .filter(is_valid)
        .select(*passthrough_columns, *_alias_post_columns(post_columns))
    )


def extract_deleted_ids(deliveries: DataFrame) -> DataFrame:
    """Return the distinct post IDs referenced by the feed's delete notices."""
    notices = deliveries.filter(json_values.may_contain(F.col("payload"), ["delete"]))
    return (
        parse_payloads(notices)
        .select(F.col("deleted_id").alias("id"))
        .dropna()
        .distinct()
    )


def lenient_parse_exprs() -> tuple[Column, dict[str, Column]]:
    """Return the lenient filter condition and post columns for :func:`parse_payloads` output."""
    post_columns = {
        "id": F.col("status_id").cast("string"),
        "text": F.col("text"),
        "hashtags": distinct_strings("hashtag_texts"),
        "retweet": F.col("has_original"),
        "country_code": _null_to_empty("place_country"),
        "state_code": F.col("state_code"),
        "city": F.col("city"),
    }
    return F.col("is_status") & F.col("has_place"), post_columns


def strict_parse_exprs() -> tuple[Column, dict[str, Column]]:
    """Return the strict filter condition and post columns for :func:`parse_payloads` output."""
    post_columns = {
        "id": F.col("id_str"),
        "text": F.col("text"),
        "hashtags": F.array_remove(distinct_strings("hashtag_texts"), ""),
        "retweet": F.col("retweeted"),
        "country_code": F.col("place_country_code"),
        "state_code": F.col("state_code"),
        "city": F.col("city"),
    }
    is_valid = F.col("text").isNotNull()
    for required_column in ("place_country_code", *PLACE_PATHS, "id_str", "retweeted"):
        is_valid &= F.col(required_column).isNotNull()
    return is_valid, post_columns


def _alias_post_columns(post_columns: dict[str, Column]) -> list[Column]:
    return [post_columns[name].alias(name) for name in POST_COLUMNS]


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))
