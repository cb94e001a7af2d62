"""Streaming job that incrementally updates the five report rankings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas, workspace
from moodwire.functions import emotion
from moodwire.operators import report
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import SnapshotTable
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner


class LiveReport:
    """Maintains the report with bounded storage: only per-state totals and top-ranked posts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._states = SnapshotTable(spark, f"{folder}/states", schemas.STATE_TOTALS)
        self._rankings = SnapshotTable(spark, f"{folder}/rankings", schemas.REPORT)

    def rankings(self) -> DataFrame:
        """Return the report as of the last completed batch. Posts are scored individually."""
        return self._rankings.read()

    def run(
        self, posts: DataFrame, scorer: Scorer, schedule: Schedule = RUN_FOREVER
    ) -> None:
        """Refresh the rankings after every micro-batch of a stream of posts."""

        def refresh_rankings(batch_df: DataFrame, batch_key: str) -> None:
            with workspace.cached(scorer.per_post(batch_df)) as scored:
                states = self._states.advance(
                    batch_key, partial(_update_state_totals, scored)
                )
                self._rankings.advance(
                    batch_key, partial(_update_rankings, scored, states)
                )

        input_df = posts.select("id", "text", "state_code")
        StreamRunner(self._checkpoint).each_batch(
            "refresh", input_df, refresh_rankings
        ).run(schedule)


def _update_state_totals(scored: DataFrame, states: DataFrame) -> DataFrame:
    batch_totals = scored.groupBy("state_code").agg(*emotion.totals())
    return (
        states.union(batch_totals)
        .groupBy("state_code")
        .agg(*emotion.sum_columns(*emotion.TOTAL_COLUMNS))
    )


def _update_rankings(
    scored: DataFrame, states: DataFrame, rankings: DataFrame
) -> DataFrame:
    top_posts = rankings.filter(
        rankings["section"].isin([s.name for s in report.POST_SECTIONS])
    )
    state_candidates = report.state_candidates(
        states.select("*", *emotion.mean_scores())
    )
    return report.rank_candidates(
        state_candidates.union(report.post_candidates(scored)).union(
            top_posts.drop("rank_no")
        )
    )
