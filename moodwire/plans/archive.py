"""Queries for reading and maintaining the archive."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import exports
from moodwire.jobs.retention import KEEP_DAYS, ArchiveRetention
from moodwire.jobs.state_totals import StateTotals
from moodwire.plans import shared_sql as sql
from moodwire.schemas import POST_COLUMNS, POST_JSON_FIELDS
from moodwire.sources import archive
from moodwire.sources.capture import Capture


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive files as typed posts, dropping malformed lines."""
    archive_glob = Capture(spark, data_dir).restore_archive()
    posts = archive.read_posts(spark, archive_glob, on_malformed="drop")
    return posts.select("batch_time", *POST_COLUMNS)


ARCHIVE_SCAN_SQL = f"SELECT batch_time, {sql.POST_COLUMNS} FROM {sql.ARCHIVED_POSTS}"


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that the reader would drop or fail on, with rejection reasons."""
    capture = Capture(spark, data_dir)
    return exports.quarantine_rejects(
        capture.texts("archive_lines"), capture.output("quarantine")
    )


_FAULTS = ", ".join(
    f"if({column} IS NULL, '{json_key}', NULL)"
    for column, json_key in POST_JSON_FIELDS.items()
)
ARCHIVE_REJECTS_SQL = rf"""
    SELECT batch_time, file_name, line,
        CASE WHEN regexp_full_match(line, '[\s\v]*') THEN 'blank' WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' ELSE 'bad_member' END AS reason,
        if(reason = 'bad_member', faults, []) AS bad_members
    FROM (
        SELECT *, list_filter([{_FAULTS}], lambda fault: fault IS NOT NULL) AS faults
        FROM {sql.extract_post_fields('archive_lines', 'line')})
    WHERE len(faults) > 0"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small batch directories into a table deduplicated by post ID."""
    capture = Capture(spark, data_dir)
    posts = archive.read_posts(spark, capture.restore_archive(), on_malformed="drop")
    return exports.compact_archive(posts, capture.output("compacted"))


ARCHIVE_COMPACTION_SQL = f"""
    SELECT {sql.POST_COLUMNS}, min({sql.utc_date('batch_time')}) OVER (PARTITION BY id) AS post_day,
        count(*) OVER (PARTITION BY id) AS copies
    FROM {sql.ARCHIVED_POSTS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_time DESC, line DESC) = 1"""


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived posts with their pooled sentiment and read the export back."""
    capture = Capture(spark, data_dir)
    posts = archive.read_posts(spark, capture.restore_archive(), on_malformed="drop")
    return exports.export_scored(posts, capture.scorer(), capture.output("export"))


SCORED_EXPORT_SQL = (
    f"SELECT {sql.POST_COLUMNS}, sentiment FROM {sql.pooled(sql.ARCHIVED_POSTS)}"
)


def state_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state totals after merging the later batches, then all batches twice."""
    capture = Capture(spark, data_dir)
    state_totals = StateTotals(spark, capture.output("totals"))
    scorer = capture.scorer()
    _, later_batches = capture.halves("archive_lines", "batch_time")
    all_batches = capture.texts("archive_lines")
    for input_batches in (later_batches, all_batches, all_batches):
        state_totals.merge_new_batches(input_batches, scorer, on_malformed="drop")
    return state_totals.totals()


STATE_TOTALS_INCREMENTAL_SQL = f"""
    SELECT state_code, {sql.TOTALS}, {sql.MEANS}
    FROM {sql.with_scores(sql.ARCHIVED_POSTS)} GROUP BY state_code"""


def archive_retention(
    spark: SparkSession, data_dir: str, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Roll up and delete a restored archive's expired batches; return daily totals per state."""
    capture = Capture(spark, data_dir)
    archive_glob = capture.restore_archive()
    summary_path = capture.output("summary")
    retention = ArchiveRetention(spark, archive_glob, summary_path, capture.scorer())
    expired_batches = retention.expire(keep_days)
    capture.remove_restored_batches(
        row.folder for row in expired_batches.toLocalIterator()
    )
    return retention.daily_totals()


_DAY = sql.utc_date("batch_time")
ARCHIVE_RETENTION_SQL = f"""
    SELECT post_day, state_code,
        if(post_day > newest - {KEEP_DAYS}, 'archive', 'summary') AS kept_in, {sql.TOTALS}
    FROM (SELECT *, {_DAY} AS post_day FROM {sql.with_scores(sql.ARCHIVED_POSTS)}),
        (SELECT max({_DAY}) AS newest FROM archive_lines)
    GROUP BY ALL"""
