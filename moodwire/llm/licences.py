"""Licence detection by canonical digest, using only built-in column functions.

Text is normalized roughly according to the SPDX matching guidelines, and its SHA-256 digest is
joined against the digests of known texts. Matching is therefore exact: changing or adding a single
word yields a different licence or no match. Document text is never shuffled.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.llm.known_licences import CATEGORIES, LICENCES, Licence, generate_wordings
from moodwire.llm.texts import sanitize_text
from moodwire.operators import joins

# Granularities at which a document is segmented, widest first. A segment must match in full.
SCOPES = ("text", "paragraph", "line")

_LINE_START = r"(?m)^[^\p{L}\p{N}\n©]*+"
_SIGN_OR_YEAR = r"(?:©|\(c\)|[0-9]{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT = rf"(?:copyright[\h:]*+{_SIGN_OR_YEAR}|©|(?<=\()c\)\h*+[0-9]{{4}}).*+"
_RIGHTS_RESERVED = r"(?:\R[^\p{L}\p{N}]*+all rights reserved)?"
_LIST_MARKER = r"(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h++\p{L})"

# Equivalent spellings (as stems) and phrases (without spaces), mapped to their canonical forms.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder"}


def build_catalogue(
    spark: SparkSession, licences: Iterable[Licence] = LICENCES
) -> DataFrame:
    """Return known wordings as ``(licence, category, text)`` rows for :func:`detect_licences`."""
    entries = [
        {
            "licence": licence.identifier,
            "category": licence.category,
            "texts": [*generate_wordings(licence)],
        }
        for licence in licences
    ]
    schema = "array<struct<licence: string, category: string, texts: array<string>>>"
    licences_df = spark.tvf.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    return licences_df.select("licence", "category", F.explode("texts").alias("text"))


def canonical_digest(text: Column | str) -> Column:
    """Return the hex digest of the canonicalized text.

    Canonicalization ignores case, whitespace, punctuation, comment and list markers, copyright
    lines, and spelling variants.
    """
    return _hash_segment(_apply_replacements(_canonicalize_lines(text), {"\n": ""}))


def detect_licences(docs_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Match documents against a :func:`build_catalogue` result, which may include custom texts.

    The full text, each paragraph and each line are looked up. This finds a licence embedded in
    other content, such as a source file header, as long as all its paragraphs are consecutive.

    Returns ``doc_id``, the text's ``digest``, the sorted ``licences``, the strictest ``category``
    among them, and the widest ``scope`` that matched. A full-text match takes precedence over
    paragraph and line matches. Categories not in ``CATEGORIES`` are treated as the strictest.

    Unmatched documents have no licences and a null category and scope. Null text is treated as
    empty, and empty text never matches. Duplicate rows are deduplicated, null ids are preserved,
    and other columns are ignored. Empty input yields an empty result.
    """
    known_digests_df = workspace.materialize(_hash_known_wordings(catalogue_df))
    is_full_text = F.col("scope") == 0
    is_match = F.col("entry").isNotNull()
    start_position = (F.col("position") - F.col("part_no")).alias("start")
    matches_df = (
        joins.lookup_join(_hash_segments(docs_df), known_digests_df, ["digest"], "left")
        .filter(is_full_text | is_match)
        .groupBy(
            "doc_id", "content", "scope", "entry", "wording", "n_parts", start_position
        )
        .agg(F.max("digest").alias("digest"), F.collect_set("part_no").alias("parts"))
        .withColumn(
            "entry", F.when(F.size("parts") == F.col("n_parts"), F.col("entry"))
        )
        .groupBy("doc_id", "content")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(F.when(is_match, F.col("scope"))).alias("widest"),
            F.collect_set(F.when(is_full_text, F.col("entry"))).alias("of_whole"),
            F.collect_set("entry").alias("of_any"),
        )
    )
    entries = F.when(F.col("widest") == 0, F.col("of_whole")).otherwise(F.col("of_any"))
    return matches_df.select(
        "doc_id",
        "digest",
        F.sort_array(F.array_distinct(entries["licence"])).alias("licences"),
        F.array_max(entries)["category"].alias("category"),
        F.get(F.lit(list(SCOPES)), "widest").alias("scope"),
    )


def _hash_known_wordings(catalogue_df: DataFrame) -> DataFrame:
    """Hash each ``wording`` both as a whole and by paragraph, returning one row per part."""
    strictness = F.coalesce(
        F.nullif(
            F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
        ),
        F.lit(len(CATEGORIES) + 1),
    )
    entry = F.struct(strictness.alias("strictness"), "category", "licence")
    full_text, paragraphs, _ = _segment_by_scope(F.col("lines"))
    wording_columns = [
        F.xxhash64("parts").alias("wording"),
        F.size("parts").alias("n_parts"),
    ]
    return (
        catalogue_df.select(
            entry.alias("entry"), _canonicalize_lines("text").alias("lines")
        )
        .select("entry", F.explode(F.array(full_text, paragraphs)).alias("spaced"))
        .select("entry", _split_segments("spaced").alias("parts"))
        .distinct()
        .select(
            "entry", *wording_columns, F.posexplode("parts").alias("part_no", "part")
        )
        .select(
            "entry",
            "wording",
            "n_parts",
            "part_no",
            _hash_segment(F.col("part")).alias("digest"),
        )
    )


def _hash_segments(docs_df: DataFrame) -> DataFrame:
    """Return the digest of each document segment and its ``position`` within its ``scope``."""
    lines = F.col("lines")
    content_hash = F.xxhash64(lines).alias("content")
    by_scope = F.array(*_segment_by_scope(lines))
    segments = F.posexplode_outer(_split_segments("spaced")).alias(
        "position", "stretch"
    )
    return (
        docs_df.select("doc_id", _canonicalize_lines("text").alias("lines"))
        .select("doc_id", content_hash, by_scope.alias("by_scope"))
        .select(
            "doc_id", "content", F.posexplode_outer("by_scope").alias("scope", "spaced")
        )
        .select("doc_id", "content", "scope", segments)
        .withColumn("digest", _hash_segment(F.coalesce("stretch", F.lit(""))))
        .drop("stretch")
    )


def _segment_by_scope(lines: Column) -> list[Column]:
    """Return each scope's segments delimited by spaces, which never occur in canonical text."""
    return [
        _apply_replacements(lines, {"\n": ""}),
        _apply_replacements(lines, {"\n\n": " ", "\n": ""}),
        _apply_replacements(lines, {"\n": " "}),
    ]


def _split_segments(column_name: str) -> Column:
    return F.array_remove(F.split(column_name, " "), "")


def _canonicalize_lines(text: Column | str) -> Column:
    """Canonicalize text, leaving line breaks and equivalent phrases for later steps."""
    ignore_pattern = f"{_LINE_START}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_MARKER})"
    cleaned_text = _apply_replacements(
        F.regexp_replace(F.lower(sanitize_text(text)), ignore_pattern, ""), {"&": "and"}
    )
    return _apply_replacements(
        F.regexp_replace(cleaned_text, r"[^\p{L}\p{N}\n]+", ""), _SPELLING_VARIANTS
    )


def _hash_segment(segment: Column) -> Column:
    return F.sha2(_apply_replacements(segment, _EQUIVALENT_PHRASES), 256)


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
