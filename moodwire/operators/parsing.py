"""Parse a JSON column once per row."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions import json_values

OnMalformed = Literal["fail", "drop"]


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Generator output is not inlined, so the columns are emitted by a single-row generator.
    """
    return _emit(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def with_parsed_json(
    df: DataFrame,
    source_col: str,
    on_malformed: OnMalformed = "drop",
    only: Column | None = None,
) -> DataFrame:
    """Parse the JSON in ``source_col`` for use with the readers in ``json_values``.

    With ``"fail"``, malformed JSON fails the job. With ``"drop"``, it yields a null document, which
    fails every field check. Null input is treated as a missing record and never raises an error.
    If ``only`` is given, rows that do not satisfy it skip parsing and also get a null document.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    json_values.allow_duplicate_keys(df.sparkSession)
    raw_json = F.col(source_col)
    document = json_values.parse(source_col)
    if on_malformed == "fail":
        parse_error = F.raise_error(
            F.concat(F.lit(f"Malformed JSON in {source_col}: "), raw_json)
        )
        document = F.when(raw_json.isNotNull(), F.coalesce(document, parse_error))
    return _emit(df, document if only is None else F.when(only, document))


def drop_parsed_json(df: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`with_parsed_json`."""
    return df.drop(json_values.DOCUMENT, json_values.SOURCE)


def _emit(df: DataFrame, record: Column) -> DataFrame:
    return df.select("*", F.inline(F.array(record)))
