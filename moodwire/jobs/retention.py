"""Archive retention: roll up expired batches into daily totals so their folders can be deleted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.functions import emotion
from moodwire.functions.times import utc_date
from moodwire.operators import post_json
from moodwire.operators.scoring import Scorer
from moodwire.sources import archive
from moodwire.sources.tables import open_totals_table

KEEP_DAYS = 7

_KEY_COLUMNS = ["post_day", "state_code"]


class ArchiveRetention:
    """Maintains totals per UTC day and state for expired batches in the ``summary`` folder.

    Totals and processed batch times are committed in one atomic write, so a batch is counted in
    either the summary or the archive, never both, even if its folder has not been deleted yet.
    """

    def __init__(
        self, spark: SparkSession, pattern: str, summary: str, scorer: Scorer
    ) -> None:
        self._spark = spark
        self._pattern = pattern
        self._scorer = scorer
        schema = f"batch_time timestamp, post_day date, {schemas.STATE_TOTALS}"
        self._summary = open_totals_table(
            spark, summary, schema, ["batch_time", *_KEY_COLUMNS]
        )

    def expire(self, keep_days: int = KEEP_DAYS) -> DataFrame:
        """Roll up batches older than the archive's latest ``keep_days`` calendar days.

        Returns the name of each ``folder`` that the archive's owner can now safely delete.
        """
        if keep_days < 1:
            raise ValueError("At least the newest day must be kept")
        listing = archive.FileListing(self._spark, self._pattern)
        batches = workspace.checkpoint(listing.batches())
        batch_day = utc_date("batch_time")
        (latest_day,) = batches.agg(F.max(batch_day)).first()
        expired = batches.filter(
            batch_day <= (latest_day and latest_day - timedelta(days=keep_days))
        )
        newly_expired = workspace.checkpoint(self._not_folded(expired))
        if not newly_expired.isEmpty():
            totals = self._totals_of(listing.lines_in(newly_expired))
            self._summary.append(
                newly_expired.unionByName(totals, allowMissingColumns=True)
            )
        return expired.select("folder")

    def daily_totals(self) -> DataFrame:
        """Return all daily totals, with their source in ``kept_in``: ``summary`` or ``archive``."""
        listing = archive.FileListing(self._spark, self._pattern)
        active_batches = workspace.checkpoint(self._not_folded(listing.batches()))
        totals_by_source = {
            "summary": self._summary.read().dropna(subset="post_day"),
            "archive": self._totals_of(listing.lines_in(active_batches)),
        }
        summary_totals, archive_totals = (
            totals.select(
                *_KEY_COLUMNS, F.lit(source).alias("kept_in"), *emotion.TOTAL_COLUMNS
            )
            for source, totals in totals_by_source.items()
        )
        return summary_totals.union(archive_totals)

    def _not_folded(self, batches: DataFrame) -> DataFrame:
        return batches.select("batch_time").subtract(
            self._summary.read().select("batch_time")
        )

    def _totals_of(self, lines: DataFrame) -> DataFrame:
        scored_posts = self._scorer.per_post(
            post_json.decode(lines, "line", on_malformed="drop")
        )
        post_day = utc_date("batch_time").alias("post_day")
        return scored_posts.groupBy(post_day, "state_code").agg(*emotion.totals())
