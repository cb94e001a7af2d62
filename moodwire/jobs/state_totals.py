"""Per-state emotion totals, updated incrementally from new archive batches."""

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas, workspace
from moodwire.functions import emotion
from moodwire.operators import history, joins, post_json
from moodwire.operators.parsing import OnMalformed
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import open_totals_table


class StateTotals:
    """Stores per-state totals and processed batch markers in one table, updated atomically.

    A run therefore either merges its batches and records them, or does neither. Batch marker rows
    have a null ``state_code``, and aggregate rows have a null ``batch_time``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"batch_time timestamp, {schemas.STATE_TOTALS}"
        self._table = open_totals_table(
            spark, path, schema, ["batch_time", "state_code"]
        )

    def totals(self) -> DataFrame:
        """Return total and mean emotion scores per state across all merged batches."""
        totals = self._table.read().dropna(subset="state_code").drop("batch_time")
        return totals.select("*", *emotion.mean_scores())

    def merged_batches(self) -> DataFrame:
        """Return the ``batch_time`` of every batch included in the totals."""
        return self._table.read().select("batch_time").dropna()

    def merge_new_batches(
        self,
        archive_lines: DataFrame,
        scorer: Scorer,
        on_malformed: OnMalformed = "fail",
    ) -> int:
        """Parse, score and merge unprocessed batches, and return the number merged."""
        input_batches = archive_lines.select("batch_time").distinct()
        new_batches = workspace.checkpoint(
            input_batches.join(self.merged_batches(), "batch_time", "left_anti")
        )
        batch_count = new_batches.count()
        if batch_count:
            candidate_lines = history.around(archive_lines, new_batches, "batch_time")
            lines = joins.lookup_join(
                candidate_lines, new_batches, ["batch_time"], "left_semi"
            )
            scored_posts = scorer.per_post(
                post_json.decode(lines, "line", on_malformed)
            )
            new_totals = scored_posts.groupBy("state_code").agg(*emotion.totals())
            self._table.append(
                new_batches.unionByName(new_totals, allowMissingColumns=True)
            )
        return batch_count
