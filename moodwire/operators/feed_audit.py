"""Data quality checks on feed deliveries and their parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.json_values import is_blank
from moodwire.functions.times import HOUR, floor_time
from moodwire.operators import filters, ingest
from moodwire.operators.parsing import with_columns_no_pushdown


def hourly_health(
    deliveries: DataFrame, keywords: Sequence[str] = filters.DEFAULT_KEYWORDS
) -> DataFrame:
    """Count deliveries and bytes per UTC hour and ``kind`` (``kept`` or the exclusion reason)."""
    non_status_kind = (
        F.when(is_blank(F.col("payload")), "blank")
        .when(~F.col("is_json"), "malformed")
        .when(F.col("is_delete"), "delete")
        .when(F.col("is_limit"), "limit")
        .otherwise("other")
    )
    kind = (
        F.when(~F.col("is_status"), non_status_kind)
        .when(~F.col("has_place"), "no_place")
        .when(~filters.is_tracked(keywords), "untracked")
        .when(F.col("has_original"), "retweet")
        .otherwise("kept")
    )
    return (
        ingest.parse_payloads(deliveries)
        .groupBy(
            floor_time("received_at", HOUR).alias("hour_start"), kind.alias("kind")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
        )
    )


def compare_parsing_modes(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by which parsing modes accept them and, if both do, which columns differ."""
    strict_condition, strict_columns = ingest.strict_parse_exprs()
    lenient_condition, lenient_columns = ingest.lenient_parse_exprs()
    passes_strict = F.col("by_strict")
    passes_lenient = F.col("by_lenient")
    outcome = (
        F.when(passes_strict & passes_lenient, "both")
        .when(passes_strict, "strict_only")
        .when(passes_lenient, "lenient_only")
        .otherwise("neither")
    )
    mismatches = F.concat_ws(
        ",",
        *(
            F.when(strict_columns[name] != lenient_columns[name], name)
            for name in strict_columns
        )
    )
    differing = F.when(passes_strict & passes_lenient, mismatches).otherwise("")
    acceptance_flags = {"by_strict": strict_condition, "by_lenient": lenient_condition}
    return (
        with_columns_no_pushdown(ingest.parse_payloads(deliveries), acceptance_flags)
        .groupBy(outcome.alias("outcome"), differing.alias("differing"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivery_id").alias("first_delivery_id"),
        )
    )
