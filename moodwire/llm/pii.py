"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all anchors: at-signs, URL schemes, digits and keywords. Each
anchor's parser then scans only the surrounding text, so the cost is linear in text length. No
shuffle is required.
"""

import string
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm import pii_parsers as parsers
from moodwire.llm import workers
from moodwire.llm.pii_parsers import Anchor, Span
from moodwire.llm.texts import sanitize_text, with_text

# Base kinds are detected by format alone. The rest rely on context or occur within longer runs.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "spelled_email",
    "ipv6",
    "adjoining_card",
    "adjoining_phone",
    "local_phone",
    "street_address",
    "url_login",
    "secret",
    "access_key",
    "bearer_token",
    "private_key",
    "iban",
    "ssn",
    "account",
    "passport",
)

# Lowercase anchor strings that trigger each parser.
_ANCHORS = {
    parsers.email: ["@"],
    parsers.spelled_email: ["[at]", "(at)", "{at}"],
    parsers.ip: [f"{digit}." for digit in string.digits],
    parsers.ipv6: [f"{digit:x}:" for digit in range(16)],
    parsers.card: list(string.digits),
    parsers.phone: [f"+{digit}" for digit in string.digits],
    parsers.local_phone: ["phone", "telephone", "tel:", "tel.", "mobile", "fax"],
    parsers.street_address: [
        f" {word}"
        for word in "street st. avenue ave road rd. boulevard blvd lane drive".split()
    ],
    parsers.url_login: ["://"],
    parsers.secret: "password passwd secret secret_key token api_key apikey access_key".split(),
    parsers.access_key: [prefix.lower() for prefix in parsers.ACCESS_KEY_PATTERNS],
    parsers.bearer_token: ["bearer "],
    parsers.private_key: ["-----begin "],
    parsers.iban: [
        "iban",
        *(
            country.lower() + digit
            for country in parsers.IBAN_LENGTHS
            for digit in string.digits
        ),
    ],
    parsers.ssn: ["ssn", "social security"],
    parsers.account: ["account", "acct"],
    parsers.passport: ["passport"],
}

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def detect(docs: DataFrame) -> DataFrame:
    """Add or replace a ``pii`` column with the spans detected in each row's full ``text``.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Spans are
    sorted by start, then by ``KINDS`` order. Spans of the same kind never overlap: the leftmost
    candidate is consumed in full, and no part of it is retried if it fails validation. Null or
    empty text has no spans. All rows and other columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_spans, texts.to_pylist()), pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.withColumn(
        "pii", workers.apply_arrow_udf(detect_batch, sanitize_text(), return_type)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the spans found by :func:`detect` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null. All
    rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _redact_text(text) for text in texts.to_pylist()], pa.string()
        )

    return with_text(
        docs, workers.apply_arrow_udf(redact_batch, F.make_valid_utf8("text"), "string")
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f.name] for f in _SPAN_TYPE))
    )
    return F.array_join(parts, ",")


def find_spans(text: str) -> list[Span]:
    """Return the sorted PII spans in a single text."""
    # Unlike str.lower, ASCII case folding preserves character offsets.
    lowercased = text.encode("ascii", "replace").lower().decode()
    scan_offsets = dict.fromkeys(_ANCHORS, 0)
    spans = []
    for last_index, (anchor_length, parser) in _build_automaton().iter(lowercased):
        start = last_index + 1 - anchor_length
        min_start = scan_offsets[parser]
        if start >= min_start:
            for span in parser(text, Anchor(start, last_index + 1, min_start)):
                scan_offsets[parser] = span.end
                if span.kind:
                    spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in find_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser, anchors in _ANCHORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parser))
    automaton.make_automaton()
    return automaton
