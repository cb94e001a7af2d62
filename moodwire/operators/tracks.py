"""Match posts to tracks, the named keyword lists that users follow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions import emotion
from moodwire.functions.text import is_word, extract_words
from moodwire.operators.lookup import WordLookup
from moodwire.operators.scoring import Scorer


class TrackMatcher:
    """Matches texts against all tracks in one pass.

    Keywords are lowercased and matched against whole words only.
    """

    def __init__(self, track_terms: DataFrame) -> None:
        keyword = F.col("word").alias("keyword")
        tracks = F.sort_array(F.collect_set("track_name")).alias("tracks")
        self._lookup = WordLookup(
            keywords(track_terms).groupBy("word").agg(keyword, tracks)
        )

    @property
    def is_inline(self) -> bool:
        """Whether matching is a simple projection that can run directly on a stream."""
        return self._lookup.is_inline

    def with_tracks(
        self, posts: DataFrame, words_column: str | None = None
    ) -> DataFrame:
        """Add a ``tracks`` column with the distinct names of each row's matching tracks."""
        tokens = F.col(words_column) if words_column else extract_words()
        return self._with_hits(posts, tokens).drop("_hits")

    def route(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matching track, with the sorted ``keywords`` that matched."""

        def belongs_to_track(hit: Column) -> Column:
            return F.array_contains(hit["tracks"], F.col("track_name"))

        routed_posts = self._with_hits(posts, extract_words()).withColumn(
            "track_name", F.explode_outer("tracks")
        )
        matched_keywords = F.sort_array(F.filter("_hits", belongs_to_track)["keyword"])
        return routed_posts.dropna(subset="track_name").select(
            *posts.columns, "track_name", matched_keywords.alias("keywords")
        )

    def _with_hits(self, posts: DataFrame, tokens: Column) -> DataFrame:
        hits = self._lookup.matches(posts, F.array_distinct(tokens), "_hits")
        return hits.withColumn("tracks", F.array_distinct(F.flatten("_hits.tracks")))


def keywords(track_terms: DataFrame) -> DataFrame:
    """Return each ``track_name`` with its matchable keywords, lowercased as ``word``."""
    return track_terms.select("track_name", F.lower("keyword").alias("word")).filter(
        is_word("word")
    )


def score_and_match(
    posts: DataFrame, scorer: Scorer, matcher: TrackMatcher
) -> DataFrame:
    """Add ``sentiment``, ``passion`` and ``tracks``, tokenizing each text only once."""
    scored_posts = scorer.per_post(
        posts.withColumn("_split", extract_words()), "_split"
    )
    return matcher.with_tracks(scored_posts, "_split").drop("_split")


def emotion_by_track(
    posts: DataFrame, scorer: Scorer, matcher: TrackMatcher
) -> DataFrame:
    """Aggregate emotion by track and state, with each track's ``share`` of the state's posts."""
    # Append a null track to every post to get each state's total post count in the same pass.
    tracks_with_sentinel = F.array_append("tracks", F.lit(None).cast("string"))
    totals = (
        score_and_match(posts, scorer, matcher)
        .withColumn("track_name", F.explode(tracks_with_sentinel))
        .groupBy("track_name", "state_code")
        .agg(*emotion.totals())
    )
    share = F.col("posts") / F.max("posts").over(Window.partitionBy("state_code"))
    with_share = totals.select("*", *emotion.mean_scores(), share.alias("share"))
    return with_share.dropna(subset="track_name")
