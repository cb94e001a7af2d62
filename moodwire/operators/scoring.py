"""Score text against a sentiment lexicon.

The two scoring modes return different rows:

``per_post``
    Each post is scored independently. If a word has duplicate lexicon entries, the last is used.
``pooled``
    Posts with the same id share one total. Duplicate lexicon entries are summed, and ids with no
    lexicon match are dropped.
"""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions.text import is_word, extract_words
from moodwire.operators import joins, lexicon
from moodwire.operators.lookup import WordLookup

Mode = Literal["per_post", "pooled"]
MODES = get_args(Mode)


def is_pooled(mode: Mode) -> bool:
    """Return whether ``mode`` is ``"pooled"``. Raise ``ValueError`` for an unknown mode."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode == "pooled"


class Scorer:
    """A lexicon-based scorer for any DataFrame with a ``text`` column."""

    def __init__(self, entries: DataFrame) -> None:
        resolved = lexicon.resolve_entries(entries.filter(is_word("word")))
        self._totals = resolved.select("word", "total")
        self._lookup = WordLookup(resolved.select("word", "score", "total", "entries"))

    @property
    def is_inline(self) -> bool:
        """Whether per-post scoring is a projection that can run directly on a stream."""
        return self._lookup.is_inline

    def per_post(self, posts: DataFrame, tokens_col: str | None = None) -> DataFrame:
        """Add ``sentiment`` and ``passion``. Pass ``tokens_col`` for already tokenized text."""
        tokens = F.col(tokens_col) if tokens_col else extract_words()
        matched = self._lookup.matches(posts, tokens, "_matches", "score")
        scores = {
            "sentiment": _sum_over_matches("match"),
            "passion": _sum_over_matches("abs(bigint(match))"),
        }
        return matched.withColumns(scores).drop("_matches")

    def in_detail(self, posts: DataFrame) -> DataFrame:
        """Add the columns needed by both scoring modes, tokenizing each text only once.

        These are ``sentiment``, ``passion``, ``pool_share`` (the row's contribution to its pooled
        total, null if no word matches) and ``repeated_entry`` (whether any of its words has
        duplicate lexicon entries).
        """
        scores = {
            "sentiment": _sum_over_matches("match.score"),
            "passion": _sum_over_matches("abs(bigint(match.score))"),
            "pool_share": F.when(
                F.size("_matches") > 0, _sum_over_matches("match.total")
            ),
            "repeated_entry": F.expr("exists(_matches, match -> match.entries > 1)"),
        }
        return (
            self._lookup.matches(posts, extract_words(), "_matches")
            .withColumns(scores)
            .drop("_matches")
        )

    def word_by_word(self, posts: DataFrame, repeats: bool = True) -> DataFrame:
        """Add ``scored_words``: each ``word`` in order with its ``score``, null if unmatched."""
        tokenized = posts.withColumn(
            "_tokens", extract_words() if repeats else F.array_distinct(extract_words())
        )
        scored = self._lookup.translate(tokenized, F.col("_tokens"), "_scores", "score")
        pairs = F.arrays_zip("_tokens", "_scores").cast(
            "array<struct<word:string,score:int>>"
        )
        return scored.select(*posts.columns, pairs.alias("scored_words"))

    def pooled(self, posts: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Add the ``sentiment`` and ``pool_size`` of each row's pool (rows with the same ``keys``).

        Pools with no lexicon match are dropped; pools whose scores sum to zero are kept.
        """
        return join_pool_totals(
            posts, workspace.materialize(self.pools(posts, keys)), keys
        )

    def pools(self, posts: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Return per-pool totals for :meth:`pooled`. A lexicon too large to inline is joined."""
        if self.is_inline:
            return pool_totals(self.in_detail(posts), keys).dropna(subset="sentiment")
        tokens = posts.select(
            *keys, F.posexplode_outer(extract_words()).alias("_word_no", "word")
        )
        is_first_token = F.zeroifnull("_word_no") == 0
        return (
            joins.lookup_join(tokens, self._totals, ["word"], "left")
            .groupBy(*keys)
            .agg(
                F.sum("total").alias("sentiment"),
                F.count_if(is_first_token).alias("pool_size"),
            )
            .dropna(subset="sentiment")
        )


def pool_totals(score_details: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Aggregate :meth:`Scorer.in_detail` output per pool. Sentiment is null if no word matches."""
    return score_details.groupBy(*keys).agg(
        F.sum("pool_share").alias("sentiment"), F.count("*").alias("pool_size")
    )


def join_pool_totals(
    posts: DataFrame, pools: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Join posts to their materialized pool totals, using ``pool_size`` to detect skewed keys."""
    return joins.summary_join(posts, pools, keys, "pool_size")


def compare_scoring_modes(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the posts whose sentiment differs between the two modes, with diagnostic columns."""
    score_details = workspace.materialize(
        scorer.in_detail(posts).select(
            "id", "sentiment", "pool_share", "repeated_entry"
        )
    )
    pools = workspace.materialize(
        pool_totals(score_details).toDF("id", "pooled_sentiment", "id_rows")
    )
    return (
        joins.summary_join(score_details, pools, ["id"], "id_rows")
        .filter(~F.col("sentiment").eqNullSafe(F.col("pooled_sentiment")))
        .select("id", "sentiment", "pooled_sentiment", "id_rows", "repeated_entry")
    )


def word_occurrences(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per word, with ``id``, a 1-based ``word_no`` and ``word``."""
    exploded = posts.select(
        "id", F.posexplode(extract_words()).alias("word_no", "word")
    )
    return exploded.withColumn("word_no", F.col("word_no") + 1)


def word_matches(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per word occurrence and matching lexicon entry."""
    matches = joins.lookup_join(word_occurrences(posts), entries, ["word"])
    return matches.select("id", "word_no", "word", "line_no", "score")


def _sum_over_matches(sql_expr: str) -> Column:
    return F.expr(f"aggregate(_matches, 0L, (so_far, match) -> so_far + {sql_expr})")
