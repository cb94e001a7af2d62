"""Build the five rankings: states by passion and by sentiment, and the most extreme posts.

Each ranking is a *section*. A *candidate* is a row with ``section``, ``item``, ``text`` and
``score`` that may qualify for its section; :func:`rank_candidates` turns candidates into the report.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.operators import ordering, regions, scoring
from moodwire.operators.scoring import Mode, Scorer

# Default number of states and posts per ranking.
TOP_STATES = 55
TOP_POSTS = 5


class Section(NamedTuple):
    """A named ranking, defined by its sort column and direction."""

    name: str
    measure: str
    lowest_first: bool = False

    @property
    def order(self) -> Column:
        """The sort expression for the measure column."""
        return F.asc(self.measure) if self.lowest_first else F.desc(self.measure)


STATES_BY_PASSION = Section("states_by_passion", "passion_score")
STATES_BY_SENTIMENT = Section("states_by_sentiment", "sentiment_score")
TOP_PASSIONATE = Section("top_passionate", "passion")
TOP_POSITIVE = Section("top_positive", "sentiment")
TOP_NEGATIVE = Section("top_negative", "sentiment", lowest_first=True)

STATE_SECTIONS = (STATES_BY_PASSION, STATES_BY_SENTIMENT)
POST_SECTIONS = (TOP_PASSIONATE, TOP_POSITIVE, TOP_NEGATIVE)


def build_report(
    posts: DataFrame,
    scorer: Scorer,
    mode: Mode = "pooled",
    state_count: int = TOP_STATES,
    post_count: int = TOP_POSTS,
) -> DataFrame:
    """Compute all five rankings, reading and scoring ``posts`` once.

    ``mode`` affects only the rankings of the most positive and most negative posts.
    """
    pooled = scoring.is_pooled(mode)
    texts = posts.select("id", "text", "state_code")
    scores = (
        scorer.in_detail(texts).drop("repeated_entry")
        if pooled
        else scorer.per_post(texts)
    )
    with workspace.temporary_table(scores) as scored:
        states = state_candidates(regions.emotion_by_state(scored))
        candidates = states.union(post_candidates(scored, post_count, pooled))
        return workspace.checkpoint(
            rank_candidates(candidates, state_count, post_count)
        )


def top_states(
    states: DataFrame, section: Section, top_n: int = TOP_STATES
) -> DataFrame:
    """Return the top states from ``regions.emotion_by_state``, breaking ties by state code."""
    ranked = ordering.top(states, [section.order, "state_code"], top_n)
    return ranked.select("rank_no", "state_code", "posts", section.measure)


def top_posts(scored: DataFrame, section: Section, top_n: int = TOP_POSTS) -> DataFrame:
    """Return the top scored posts for ``section``, breaking ties by id, then text."""
    ranked = ordering.top(scored, _post_order(section.order), top_n)
    return ranked.select("rank_no", "id", "text", section.measure)


def top_posts_by_state(scored: DataFrame, top_n: int = TOP_POSTS) -> DataFrame:
    """Compute the three post rankings within each state."""
    candidates = _explode_sections(scored, POST_SECTIONS, "state_code", "id", "text")
    order = _post_order(_score_order())
    ranked = ordering.top_per_group(candidates, ["state_code", "section"], order, top_n)
    return ranked.select("state_code", "section", "rank_no", "id", "text", "score")


def state_candidates(states: DataFrame) -> DataFrame:
    """Build the candidates for both state sections from per-state mean scores."""
    null_text = F.lit(None).cast("string")
    return _to_candidates(
        _explode_sections(states, STATE_SECTIONS, "state_code"), "state_code", null_text
    )


def post_candidates(
    scored: DataFrame, top_n: int = TOP_POSTS, pooled: bool = False
) -> DataFrame:
    """Return the posts that can rank within ``top_n`` in each of the three post sections."""
    if not pooled:
        return _union(
            [_top_post_candidates(scored, section, top_n) for section in POST_SECTIONS]
        )
    return _top_post_candidates(scored, TOP_PASSIONATE, top_n).union(
        _get_posts_in_top_pools(scored, top_n)
    )


def rank_candidates(
    candidates: DataFrame, state_count: int = TOP_STATES, post_count: int = TOP_POSTS
) -> DataFrame:
    """Rank the candidates within each section and apply the section's row limit."""
    order = [_score_order(), "item", F.asc_nulls_last("text")]
    is_state_section = F.col("section").isin(
        [section.name for section in STATE_SECTIONS]
    )
    return (
        ordering.top_per_group(
            candidates, ["section"], order, max(state_count, post_count)
        )
        .filter(
            F.col("rank_no")
            <= F.when(is_state_section, state_count).otherwise(post_count)
        )
        .select("section", "rank_no", "item", "text", "score")
    )


def _top_post_candidates(scored: DataFrame, section: Section, top_n: int) -> DataFrame:
    top_rows = scored.orderBy(*_post_order(section.order)).limit(top_n)
    return _to_candidates(
        _explode_sections(top_rows, [section], "id", "text"), "id", F.col("text")
    )


def _get_posts_in_top_pools(score_details: DataFrame, top_n: int) -> DataFrame:
    """Join only the ``top_n`` pools back to their posts, since they contain the ``top_n`` posts."""
    pools = scoring.pool_totals(score_details).dropna(subset="sentiment")
    top_pools = _union(
        [
            _explode_sections(
                pools.orderBy(section.order, "id").limit(top_n), [section], "id"
            )
            for section in (TOP_POSITIVE, TOP_NEGATIVE)
        ]
    )
    return _to_candidates(
        score_details.join(F.broadcast(top_pools), "id"), "id", F.col("text")
    )


def _explode_sections(
    df: DataFrame, sections: Sequence[Section], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and ``section``, with the section's measure as ``score``."""
    stack_args = (
        arg for name, measure, _ in sections for arg in (F.lit(name), measure)
    )
    return df.select(
        *id_cols, F.stack(F.lit(len(sections)), *stack_args).alias("section", "score")
    )


def _to_candidates(df: DataFrame, item_col: str, text: Column) -> DataFrame:
    score = F.col("score").cast("double")
    return df.select(
        "section", F.col(item_col).alias("item"), text.alias("text"), score
    )


def _post_order(score_order: Column) -> list[Column]:
    return [score_order, F.asc("id"), F.asc_nulls_last("text")]


def _score_order() -> Column:
    is_ascending = F.col("section") == TOP_NEGATIVE.name
    return F.when(is_ascending, F.col("score")).otherwise(-F.col("score"))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
