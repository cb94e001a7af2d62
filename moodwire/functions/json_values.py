"""Strictly typed JSON accessors: a type mismatch yields null instead of being coerced.

``from_json`` would coerce the number 1 to the string "1", so JSON is parsed as a variant. The
accessors expect the struct fields from :func:`parse` as top-level columns. Paths are dot-separated
keys, and the empty path refers to the document root.
"""

import secrets
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DOCUMENT = "_document"
SOURCE = "_source"

# The sentinel is random so that input data cannot spoof it.
_END_MARK = secrets.token_hex(8)
# Escapes for ASCII, plus the Kelvin sign and dotted I, whose lowercase forms contain ASCII letters.
_WORD_CHARACTER_ESCAPES = (r"\u00", r"\u212a", r"\u0130")


def parse(column: str) -> Column:
    """Parse the JSON in ``column`` into a struct of :data:`DOCUMENT` and :data:`SOURCE`.

    Returns null for malformed JSON. See also :func:`allow_duplicate_keys`.

    The text is parsed as the first of two array elements. The second is a sentinel string that
    guards against two quirks of Spark's variant type:

    * The parser ignores trailing content after the first value. Such content displaces the sentinel.
    * Strings are decoded with the JVM's default charset. If that is not UTF-8, the sentinel's accent
      is corrupted, and :data:`SOURCE` retains the raw JSON as a fallback for reading strings.
    """
    return F.expr(f"""
        transform(array(try_parse_json('[' || `{column}` || ',"{_END_MARK} é"]')), pair -> CASE
            WHEN try_variant_get(pair, '$[1]', 'string') = '{_END_MARK} é'
                THEN named_struct('{DOCUMENT}', pair, '{SOURCE}', string(NULL))
            WHEN startswith(try_variant_get(pair, '$[1]', 'string'), '{_END_MARK}')
                THEN named_struct('{DOCUMENT}', pair, '{SOURCE}', `{column}`)
        END)[0]
    """)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to parse objects with duplicate keys, which JSON permits.

    Spark reads the setting whenever it plans a query, so it must remain enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"\A\s*+\z")


def may_contain(text: Column, words: Iterable[str]) -> Column:
    """Cheaply prefilter raw JSON for any of ``words``, ignoring case, with no false negatives.

    Text with a Unicode escape that could encode a word character always passes.
    """
    substrings = [*(word.lower() for word in words), *_WORD_CHARACTER_ESCAPES]
    # Wrap the text in an array so it is lowercased once rather than once per substring.
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: reduce(or_, map(lowered.contains, substrings)),
    )


def string(path: str) -> Column:
    """Extract the string at ``path``. Relies on only JSON strings being castable to binary."""
    return F.expr(_as_text(_variant_get_sql(path, "binary"), f"'$.{path}'"))


def strings(path: str) -> Column:
    """Extract the array at ``path``, replacing non-string elements with null."""
    return _as_text_array(_variant_get_sql(path, "array<binary>"), f"$.{path}[%d]")


def extract_field_strings(path: str, field: str) -> Column:
    """Extract the string ``field`` from each element of the array at ``path``; null if absent."""
    array_sql = _variant_get_sql(path, f"array<struct<{field}:binary>>")
    return _as_text_array(f"{array_sql}.{field}", f"$.{path}[%d].{field}")


def integer(path: str) -> Column:
    """Extract the 64-bit integer at ``path``."""
    return _get_if_type(path, "BIGINT")


def boolean(path: str) -> Column:
    """Extract the boolean at ``path``."""
    return _get_if_type(path, "BOOLEAN")


def is_object(path: str = "") -> Column:
    """Check whether the value at ``path`` is an object, including an empty one."""
    return F.expr(f"{_variant_get_sql(path, 'struct<>')} IS NOT NULL")


def is_set(path: str) -> Column:
    """Check whether ``path`` exists and has a non-null value."""
    value_sql = _variant_get_sql(path)
    # Check for objects first because that is much cheaper than extracting them.
    return is_object(path) | F.expr(
        f"{value_sql} IS NOT NULL AND NOT is_variant_null({value_sql})"
    )


def _get_if_type(path: str, sql_type: str) -> Column:
    has_type = f"schema_of_variant({_variant_get_sql(path)}) = '{sql_type}'"
    return F.expr(f"if({has_type}, {_variant_get_sql(path, sql_type)}, NULL)")


def _as_text(value: str, json_path_sql: str) -> str:
    return f"""CASE WHEN {SOURCE} IS NULL THEN string({value})
        WHEN {value} IS NOT NULL THEN get_json_object({SOURCE}, {json_path_sql}) END"""


def _as_text_array(array_sql: str, json_path_format: str) -> Column:
    element_sql = _as_text("element", f"format_string('{json_path_format}', position)")
    return F.expr(f"transform({array_sql}, (element, position) -> {element_sql})")


def _variant_get_sql(path: str, sql_type: str = "variant") -> str:
    json_path = f"$[0].{path}" if path else "$[0]"
    return f"try_variant_get({DOCUMENT}, '{json_path}', '{sql_type}')"
