"""Parse, deduplicate and compare sentiment lexicons.

An *entry* is a row with ``line_no``, ``word`` and ``score``. Words are never trimmed or
lower-cased, and a word may be listed more than once.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OnInvalid = Literal["fail", "flag", "skip"]


def parse_lines(lines: DataFrame, on_invalid: OnInvalid = "fail") -> DataFrame:
    """Parse numbered ``word<TAB>score`` lines into entries, ignoring any extra fields.

    A line without a 32-bit integer score fails the job, is skipped, or is flagged. Flagging adds
    the column ``problem`` and leaves the word and score of such lines null.
    """
    fields = F.split("line", "\t")
    raw_score = F.coalesce(F.get(fields, 1), F.lit(""))
    score = F.when(raw_score.rlike(r"\A[+-]?[0-9]+\z"), raw_score.try_cast("int"))
    is_valid = score.isNotNull()
    entry_columns = [
        "line_no",
        F.when(is_valid, fields[0]).alias("word"),
        score.alias("score"),
    ]
    if on_invalid == "flag":
        problem = F.when(raw_score == "", "no_score").when(~is_valid, "bad_score")
        return lines.select(*entry_columns, problem.alias("problem"))
    if on_invalid == "skip":
        return lines.filter(is_valid).select(*entry_columns)
    if on_invalid == "fail":
        message = F.format_string(
            "Word list line %d has no integer score: %s", "line_no", "line"
        )
        return lines.filter(F.assert_true(is_valid, message).isNull()).select(
            *entry_columns
        )
    raise ValueError(f"on_invalid must be 'fail', 'flag' or 'skip', not {on_invalid!r}")


def resolve_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by word, returning its last ``score``, score ``total`` and ``entries`` count."""
    return entries.groupBy("word").agg(
        F.max_by("score", "line_no").alias("score"),
        F.sum("score").alias("total"),
        F.count("*").alias("entries"),
    )


def compare_lexicons(new_lexicon: DataFrame, old_lexicon: DataFrame) -> DataFrame:
    """Diff two resolved lexicons, labelling each word as added, removed, rescored or same."""
    old_scores = old_lexicon.select("word", F.col("score").alias("old_score"))
    change = (
        F.when(F.col("old_score").isNull(), "added")
        .when(F.col("score").isNull(), "removed")
        .when(F.col("score") != F.col("old_score"), "rescored")
        .otherwise("same")
    )
    return (
        new_lexicon.join(old_scores, "word", "full")
        .fillna({"entries": 0})
        .select("word", "score", "entries", "old_score", change.alias("change"))
    )


def words_by_score(entries: DataFrame) -> DataFrame:
    """Collect the sorted words for each score, including duplicates."""
    return entries.groupBy("score").agg(
        F.sort_array(F.collect_list("word")).alias("words"),
        F.count("*").alias("entries"),
    )


def get_extreme_entries(entries: DataFrame) -> DataFrame:
    """Return all entries with the minimum (side ``harshest``) or maximum (``nicest``) score."""
    extreme_scores = entries.agg(
        F.min("score").alias("harshest"), F.max("score").alias("nicest")
    ).unpivot([], ["harshest", "nicest"], "side", "score")
    return entries.join(F.broadcast(extreme_scores), "score").select(
        "side", "word", "score"
    )
