"""Command-line interface. Each command builds a job from its options and runs it."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import exports, indexing, reports
from moodwire.jobs.retention import KEEP_DAYS, ArchiveRetention
from moodwire.jobs.state_totals import StateTotals
from moodwire.operators.filters import DEFAULT_KEYWORDS
from moodwire.operators.scoring import MODES, Scorer
from moodwire.plans.catalog import all_plans
from moodwire.sources import archive, feed, word_lists
from moodwire.sources.search_index import (
    SearchIndex,
    TableIndex,
    TermQuery,
    open_index,
    search,
)
from moodwire.sources.topics import Subscription, Topic, open_topic
from moodwire.streaming import consumers
from moodwire.streaming.feed_job import FeedJob, compact_history, view_feed
from moodwire.streaming.handover import TopicScores
from moodwire.streaming.monitors import MONITORS, compact_monitor, run_monitor
from moodwire.streaming.runner import AVAILABLE_NOW, RUN_FOREVER, Schedule

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"moodwire {options.command}")
    if options.master:
        builder = builder.master(options.master)
    options.run(builder.getOrCreate(), options)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Rank the archive's states and posts by passion and sentiment."""
    reports.ReportJob(
        options.batches,
        options.word_list,
        mode=options.mode or "pooled",
        index=options.index and _open_index(spark, options),
        search=options.search,
        on_malformed=options.on_malformed,
    ).run(spark)


def _print_extreme_words(spark: SparkSession, options: Namespace) -> None:
    """Print a word list's lowest- and highest-scoring words."""
    reports.report_extreme_words(spark, options.word_list, options.on_invalid)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Filter the feed by keyword; store, score and publish the original posts."""
    FeedJob(
        _scorer(spark, options),
        options.checkpoint,
        keywords=DEFAULT_KEYWORDS if options.keywords is None else options.keywords,
        mode=options.mode or "per_post",
        input_topic=options.input_topic and _topic(spark, options.input_topic, options),
        scored_topic=options.scored_topic
        and _topic(spark, options.scored_topic, options),
        index=options.index and _open_index(spark, options),
        archive=options.archive,
        show=not options.quiet,
        subscription=_subscription(options),
    ).run(
        feed.read_stream(spark, options.feed, options.format),
        _build_schedule(options, Schedule()),
    )


def _view_feed(spark: SparkSession, options: Namespace) -> None:
    """Print a few posts from every batch of the feed, until interrupted."""
    deliveries = feed.read_stream(spark, options.feed, options.format)
    schedule = _build_schedule(options, RUN_FOREVER)
    view_feed(
        deliveries, options.checkpoint, options.keywords or (), schedule, options.show
    )


def _score_topic(spark: SparkSession, options: Namespace) -> None:
    """Score posts from one topic and publish them to another, until interrupted."""
    consumers.score_messages(
        _read_input_stream(spark, options),
        _scorer(spark, options),
        _topic(spark, options.scored_topic, options),
        options.checkpoint,
        _build_schedule(options, RUN_FOREVER),
        options.on_malformed,
    )


def _index_topic(spark: SparkSession, options: Namespace) -> None:
    """Stream posts from a topic into the index, until interrupted."""
    messages = _read_input_stream(spark, options)
    index = _open_index(spark, options)
    consumers.index_messages(
        messages, index, options.checkpoint, _build_schedule(options, RUN_FOREVER)
    )


def _archive_topic(spark: SparkSession, options: Namespace) -> None:
    """Archive a topic's message values, until interrupted."""
    messages = _read_input_stream(spark, options)
    schedule = _build_schedule(options, RUN_FOREVER)
    consumers.archive_messages(messages, options.archive, options.checkpoint, schedule)


def _follow_topic(spark: SparkSession, options: Namespace) -> None:
    """Score a live topic into a table, starting at the latest offsets, until interrupted."""
    _build_topic_scores(spark, options).follow(_build_schedule(options, RUN_FOREVER))


def _backfill_topic(spark: SparkSession, options: Namespace) -> None:
    """Backfill the scores table with messages that predate the first follow-topic run."""
    _build_topic_scores(spark, options).backfill()


def _replay_archive(spark: SparkSession, options: Namespace) -> None:
    """Publish the archive's lines to a topic, without keys."""
    lines = archive.read_lines(spark, options.batches)
    _topic(spark, options.input_topic, options).publish(
        lines.select("line").toDF("msg_value")
    )


def _run_monitor(spark: SparkSession, options: Namespace) -> None:
    """Run one streaming analysis of the feed; print its first rows when the run ends."""
    result = run_monitor(
        options.job,
        feed.read_stream(spark, options.feed, options.format),
        _scorer(spark, options),
        options.keywords or DEFAULT_KEYWORDS,
        options.output,
        _build_schedule(options, RUN_FOREVER),
    )
    result.show(options.show, truncate=False)


def _search_index(spark: SparkSession, options: Namespace) -> None:
    """Print the index's complete documents that match a query."""
    search(_open_index(spark, options), options.search).show(
        options.show, truncate=False
    )


def _score_index(spark: SparkSession, options: Namespace) -> None:
    """Update sentiment and passion on the indexed documents that match a query."""
    indexing.score_documents(
        _open_index(spark, options), _scorer(spark, options), options.search
    )


def _apply_deletes(spark: SparkSession, options: Namespace) -> None:
    """Remove posts referenced by the feed's delete notices from the index."""
    deliveries = feed.read(spark, options.feed, options.format)
    indexing.apply_deletes(deliveries, _open_index(spark, options))


def _export_posts(spark: SparkSession, options: Namespace) -> None:
    """Export the archive's posts with their pooled sentiment as JSON lines."""
    posts = archive.read_posts(spark, options.batches, options.on_malformed)
    exports.export_scored(posts, _scorer(spark, options), options.output)


def _compact_archive(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the archive as a typed table with one row per post, partitioned by day."""
    posts = archive.read_posts(spark, options.batches, options.on_malformed)
    exports.compact_archive(posts, options.output)


def _quarantine_rejects(spark: SparkSession, options: Namespace) -> None:
    """Copy invalid archive lines to a quarantine table, with their rejection reasons."""
    exports.quarantine_rejects(
        archive.read_lines(spark, options.batches), options.output
    )


def _update_totals(spark: SparkSession, options: Namespace) -> None:
    """Merge the archive's new batches into the stored totals per state."""
    totals = StateTotals(spark, options.output)
    lines = archive.read_unseen_lines(spark, options.batches, totals.merged_batches())
    merged_count = totals.merge_new_batches(
        lines, _scorer(spark, options), options.on_malformed
    )
    print(f"Merged {merged_count} new batches")


def _expire_batches(spark: SparkSession, options: Namespace) -> None:
    """Roll up expired batches into daily totals, and print the folders that are safe to delete."""
    retention = ArchiveRetention(
        spark, options.batches, options.output, _scorer(spark, options)
    )
    for row in retention.expire(options.keep_days or KEEP_DAYS).toLocalIterator():
        print(row.folder)


def _compact_state(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of an index folder, a stopped stream or a stopped monitor."""
    retention_period = timedelta(days=options.keep_days) if options.keep_days else None
    if bool(options.job) != bool(options.output):
        raise SystemExit("--job and --output go together")
    if options.index:
        TableIndex(spark, options.index).table.compact()
    if options.checkpoint:
        compact_history(spark, options.checkpoint, retention_period)
    if options.job:
        compact_monitor(options.job, spark, options.output, retention_period)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a capture; print its first rows, or write all as Parquet."""
    result = all_plans()[options.name].run(spark, options.capture)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _scorer(spark: SparkSession, options: Namespace) -> Scorer:
    return Scorer(word_lists.read(spark, options.word_list))


def _open_index(spark: SparkSession, options: Namespace) -> SearchIndex:
    return open_index(spark, options.index, **dict(options.index_option))


def _topic(spark: SparkSession, address: str, options: Namespace) -> Topic:
    return open_topic(spark, address, **dict(options.kafka_option))


def _read_input_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return _topic(spark, options.input_topic, options).read_stream(
        _subscription(options)
    )


def _subscription(options: Namespace) -> Subscription:
    return Subscription(
        options.start, options.batch_messages, record_in=options.checkpoint
    )


def _build_topic_scores(spark: SparkSession, options: Namespace) -> TopicScores:
    topic = _topic(spark, options.input_topic, options)
    subscription = Subscription("latest", vars(options).get("batch_messages"))
    return TopicScores(topic, options.output, _scorer(spark, options), subscription)


def _build_schedule(options: Namespace, default: Schedule) -> Schedule:
    if options.drain:
        return AVAILABLE_NOW
    timeout = default.timeout_seconds if options.timeout is None else options.timeout
    return Schedule(options.interval, timeout or None)


def _parse_term_query(text: str) -> TermQuery:
    field, _, term = text.partition(":")
    if not term:
        raise ArgumentTypeError("expected <field>:<word>")
    return TermQuery(field, term)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected <name>=<value>")
    return key, value


_KEY_VALUE_KWARGS = dict(
    type=_parse_key_value, action="append", default=[], metavar="NAME=VALUE"
)
_TOPIC_HELP = "kafka://<brokers>/<topic>, or a folder"
_OPTIONS = {
    "archive": dict(help="folder that receives one folder of post JSON per batch"),
    "batch-messages": dict(
        type=int, help="most messages to take from the topic per batch"
    ),
    "batches": dict(
        help="pattern of the archive's batch folders, such as 'archive/batch=*'"
    ),
    "capture": dict(help="folder of captured Parquet tables"),
    "checkpoint": dict(help="folder in which the job records its progress"),
    "drain": dict(
        action="store_true", help="process the input that is there, then stop"
    ),
    "feed": dict(help="folder in which the feed's deliveries land"),
    "format": dict(
        choices=["parquet", "json"], default="parquet", help="format of the feed"
    ),
    "index": dict(help="es://<nodes>/<index>, or a folder"),
    "index-option": dict(
        **_KEY_VALUE_KWARGS, help="passed on when writing to the index"
    ),
    "input-topic": dict(help=f"topic of unscored posts: {_TOPIC_HELP}"),
    "interval": dict(
        type=float, default=Schedule().interval_seconds, help="seconds per batch"
    ),
    "job": dict(choices=MONITORS, help="the analysis to run"),
    "kafka-option": dict(**_KEY_VALUE_KWARGS, help="passed on to the Kafka connector"),
    "keep-days": dict(type=int, help="how many of the newest days to keep in full"),
    "keywords": dict(nargs="*", help="words to follow; give none to keep every post"),
    "mode": dict(
        choices=MODES, help="default: pooled for reports, per_post for streams"
    ),
    "name": dict(
        choices=sorted(all_plans()), metavar="NAME", help="one of: %(choices)s"
    ),
    "on-invalid": dict(
        choices=["fail", "skip"], default="fail", help="for lines without a score"
    ),
    "on-malformed": dict(
        choices=["fail", "drop"], default="fail", help="for broken JSON"
    ),
    "output": dict(help="folder for the result"),
    "query": dict(
        dest="search", help="like --search, in the index's own query language"
    ),
    "quiet": dict(action="store_true", help="do not print the scored messages"),
    "scored-topic": dict(help=f"topic of scored posts: {_TOPIC_HELP}"),
    "search": dict(
        type=_parse_term_query, metavar="FIELD:WORD", help="use only matching documents"
    ),
    "show": dict(type=int, default=10, help="how many rows to print"),
    "start": dict(
        choices=["earliest", "latest"], default="earliest", help="for a first run"
    ),
    "timeout": dict(type=float, help="seconds until the job stops, 0 for never"),
    "word-list": dict(
        help="file of word<TAB>score lines; default: a small starter list"
    ),
}

_SCHEDULE_OPTIONS = "interval timeout drain"
_CONSUMER_OPTIONS = f"start batch-messages kafka-option {_SCHEDULE_OPTIONS}"
_STORAGE_OPTIONS = "input-topic scored-topic index index-option archive"
_SEARCH_OPTIONS = "search query index-option"

# (command name, handler, required options, optional options)
_COMMANDS: list[tuple[str, Command, str, str]] = [
    (
        "report",
        _run_report,
        "batches",
        f"word-list mode index {_SEARCH_OPTIONS} on-malformed",
    ),
    ("extreme-words", _print_extreme_words, "", "word-list on-invalid"),
    (
        "stream",
        _run_stream,
        "feed checkpoint",
        f"word-list format keywords mode {_STORAGE_OPTIONS} quiet {_CONSUMER_OPTIONS}",
    ),
    (
        "view-feed",
        _view_feed,
        "feed checkpoint",
        f"format keywords show {_SCHEDULE_OPTIONS}",
    ),
    (
        "monitor",
        _run_monitor,
        "job feed output",
        f"word-list format keywords show {_SCHEDULE_OPTIONS}",
    ),
    (
        "score-topic",
        _score_topic,
        "input-topic scored-topic checkpoint",
        f"word-list on-malformed {_CONSUMER_OPTIONS}",
    ),
    (
        "index-topic",
        _index_topic,
        "input-topic index checkpoint",
        f"index-option {_CONSUMER_OPTIONS}",
    ),
    (
        "archive-topic",
        _archive_topic,
        "input-topic archive checkpoint",
        _CONSUMER_OPTIONS,
    ),
    (
        "follow-topic",
        _follow_topic,
        "input-topic output",
        f"word-list batch-messages kafka-option {_SCHEDULE_OPTIONS}",
    ),
    ("backfill-topic", _backfill_topic, "input-topic output", "word-list kafka-option"),
    ("replay", _replay_archive, "batches input-topic", "kafka-option"),
    ("search", _search_index, "index", f"{_SEARCH_OPTIONS} show"),
    ("score-index", _score_index, "index", f"word-list {_SEARCH_OPTIONS}"),
    ("apply-deletes", _apply_deletes, "feed index", "format index-option"),
    ("export", _export_posts, "batches output", "word-list on-malformed"),
    ("compact", _compact_archive, "batches output", "on-malformed"),
    ("quarantine", _quarantine_rejects, "batches output", ""),
    ("update-totals", _update_totals, "batches output", "word-list on-malformed"),
    ("expire", _expire_batches, "batches output", "word-list keep-days"),
    ("compact-state", _compact_state, "", "index checkpoint job output keep-days"),
    ("query", _run_query, "name capture", "output show"),
]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="moodwire", description="Sentiment of social-media posts."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
