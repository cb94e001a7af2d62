"""Tests for streaming jobs with out-of-order input, restarts and replayed batches."""

from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from moodwire.operators import post_json
from moodwire.plans import feed_job as feed_plans
from moodwire.plans import messages, search_index, streams
from moodwire.plans import shared_sql as sql
from moodwire.schemas import POST, POST_COLUMNS
from moodwire.sources import archive
from moodwire.sources.capture import TABLES, Capture
from moodwire.sources.topics import TableTopic
from moodwire.streaming import consumers, feed_job, post_scoring
from moodwire.streaming.bursts import HashtagBursts
from moodwire.streaming.feed_job import FeedJob
from moodwire.streaming.handover import TopicScores
from moodwire.streaming.live_report import LiveReport
from moodwire.streaming.mood_shifts import MoodShifts
from moodwire.streaming.redeliveries import RedeliveryFilter
from moodwire.streaming.reply_pairs import ReplyPairs
from moodwire.streaming.runner import AVAILABLE_NOW, Schedule
from moodwire.streaming.state_hours import HourlyStateTotals
from moodwire.streaming.track_windows import TrackWindows
from tests import odd_rows
from tests.builders import (
    START_TIME,
    make_arrow_table,
    at,
    make_df,
    make_post,
    make_post_json,
    make_status_json,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


def delete_last_commit(commits_dir):
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for commit_file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        commit_file.unlink()


@pytest.fixture
def capture(spark, odd_capture):
    return Capture(spark, odd_capture)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new Parquet file and returns a stream over all files."""
    landing_dir = tmp_path / "landing"
    file_numbers = count()
    landing_dir.mkdir()

    def append_to_stream(schema, rows):
        pq.write_table(
            make_arrow_table(schema, rows),
            landing_dir / f"{next(file_numbers)}.parquet",
        )
        return spark.readStream.schema(schema).parquet(str(landing_dir))

    return append_to_stream


@pytest.fixture
def rough_ride(deliver, folder):
    """Provide a generator that streams an edge-case table in three randomly ordered chunks.

    After each run, the last checkpoint commit is deleted to force the job to replay that batch.
    The optional compaction callback is invoked before the final run.
    """

    def generate_streams(table_name, compact=None):
        rows = odd_rows.generate_tables()[table_name]
        Random(4).shuffle(rows)
        for chunk_index in range(3):
            yield deliver(TABLES[table_name], rows[chunk_index::3])
            for commits_dir in Path(folder).rglob("commits"):
                delete_last_commit(commits_dir)
            if compact and chunk_index == 1:
                compact()

    return generate_streams


def test_feed_job_archive_and_index_writes_are_idempotent_on_replay(
    spark, capture, folder, rough_ride
):
    job = FeedJob(
        capture.scorer(),
        folder,
        scored_topic=capture.new_topic("scored"),
        index=capture.new_index(),
        archive=capture.output("archive"),
    )
    for stream in rough_ride("raw_statuses"):
        job.run(stream, AVAILABLE_NOW)

    def build_expected_sql(sink):
        all_sinks_sql = feed_plans.STREAM_FEED_ALL_SINKS_SQL
        return f"SELECT {sql.POST_COLUMNS} FROM ({all_sinks_sql}) WHERE sink = '{sink}'"

    archived_df = archive.read_posts(spark, archive.all_batches_glob(job.archive))
    assert archived_df.select("batch_time").distinct().count() == 3
    assert_matches_sql(
        archived_df.select(*POST_COLUMNS), build_expected_sql("archive"), capture.path
    )
    assert_matches_sql(job.index.documents(), build_expected_sql("index"), capture.path)
    published = Counter(
        map(repr, collect_sorted_rows(post_json.decode_scored(job.scored_topic.read())))
    )
    expected = Counter(
        map(
            repr,
            collect_sorted_rows(
                run_sql(feed_plans.STREAM_FEED_SCORING_SQL, capture.path)
            ),
        )
    )
    assert published > expected and published.keys() == expected.keys()


@pytest.mark.parametrize("mode, sentiments", [("per_post", "331"), ("pooled", "661")])
@pytest.mark.parametrize("was_consumed", [False, True])
def test_posts_rebuffered_after_restart_are_deduplicated(
    spark, scorer, capture, folder, deliver, mode, sentiments, was_consumed
):
    class FailAfterPublishTopic(TableTopic):
        def publish(self, messages):
            super().publish(messages)
            raise InterruptedError("Made-up failure")

    stores = {name: capture.new_topic(name) for name in ("input_topic", "scored_topic")}
    stores |= {"index": capture.new_index(), "archive": capture.output("archive")}
    job = FeedJob(scorer, folder, mode=mode, **stores)
    feed = deliver(
        TABLES["raw_statuses"],
        [(1, START_TIME, make_status_json(1)), (2, START_TIME, make_status_json(1))],
    )
    if was_consumed:
        job.run(feed, AVAILABLE_NOW)
        delete_last_commit(Path(folder, "buffer", "commits"))
    else:
        failing_job = replace(
            job, input_topic=FailAfterPublishTopic(spark, job.input_topic.path)
        )
        with pytest.raises(StreamingQueryException, match="Made-up failure"):
            failing_job.run(feed, AVAILABLE_NOW)
    job.run(
        deliver(
            TABLES["raw_statuses"], [(3, START_TIME, make_status_json(2, "fine texas"))]
        ),
        AVAILABLE_NOW,
    )

    assert job.input_topic.read().count() == 5
    assert_rows_equal(
        archive.read_posts(spark, archive.all_batches_glob(job.archive)).select("id"),
        "112",
    )
    assert_rows_equal(job.index.documents().select("id"), "12")
    assert_rows_equal(
        post_json.decode_scored(job.scored_topic.read()).select("sentiment"), sentiments
    )


def test_feed_job_prints_every_scored_message_by_default(
    scorer, folder, deliver, capsys
):
    feed = deliver(
        TABLES["raw_statuses"],
        [(id, START_TIME, make_status_json(id)) for id in range(25)],
    )
    FeedJob(scorer, folder).run(feed, AVAILABLE_NOW)
    assert capsys.readouterr().out.count('"sentiment":"3"') == 25


def test_printed_messages_are_compressed_for_transfer_to_driver(
    scorer, folder, deliver, capsys, monkeypatch
):
    feed = deliver(
        TABLES["raw_statuses"],
        [(id, START_TIME, make_status_json(id)) for id in range(500)],
    )
    payload_sizes = []
    to_local_iterator = type(feed).toLocalIterator

    def record_payload_sizes(df, **kwargs):
        for row in to_local_iterator(df, **kwargs):
            payload_sizes.append(len(row[0]))
            yield row

    monkeypatch.setattr(type(feed), "toLocalIterator", record_payload_sizes)
    FeedJob(scorer, folder).run(feed, AVAILABLE_NOW)
    stdout = capsys.readouterr().out
    assert len(set(stdout.splitlines())) == stdout.count('"sentiment":"3"}\n') == 500
    assert 0 < sum(payload_sizes) < len(stdout) / 3


def test_pooled_scores_are_independent_of_micro_batch_boundaries(
    scorer, folder, deliver
):
    for rows in (
        [make_post(1, "good")],
        [make_post(1, "good"), make_post(1, "good", batch_time=at(seconds=10))],
    ):
        scored_df = post_scoring.score_pooled(
            deliver(TABLES["posts"], rows), scorer, folder, AVAILABLE_NOW
        )
    assert_rows_equal(
        scored_df,
        [("1", START_TIME, 6), ("1", START_TIME, 6), ("1", at(seconds=10), 3)],
    )


def test_backfill_and_stream_score_exactly_once_with_default_word_list(
    spark, capture, folder
):
    topic = capture.new_topic("posts")
    for text in ("good", "awful", "okay"):
        topic.publish(
            make_df(spark, "msg_value string", [[make_post_json(text=text)], [None]])
        )
        TopicScores(topic, folder).follow(AVAILABLE_NOW)
        delete_last_commit(Path(folder, "checkpoint", "score", "commits"))
        TopicScores(topic, folder).backfill()
    scores_df = TopicScores(topic, folder).scores().select("route", "sentiment")
    assert_rows_equal(scores_df, [("backfill", 3), ("live", -4), ("live", 1)])


def test_pooled_scores_are_corrected_across_micro_batches(
    spark, capture, folder, rough_ride
):
    job = FeedJob(
        capture.scorer(), folder, mode="pooled", scored_topic=capture.new_topic("out")
    )
    for stream in rough_ride(
        "raw_statuses", lambda: feed_job.compact_history(spark, folder)
    ):
        job.run(stream, AVAILABLE_NOW)
    final_df = feed_job.final_pooled_messages(job.scored_topic.read())
    expected_sql = f"""
        SELECT delivery_id, sentiment::VARCHAR AS sentiment
        FROM ({feed_plans.STREAM_FEED_POOLED_SCORING_SQL})"""
    decoded_df = post_json.decode_scored(final_df, "delivery_id").select(
        "delivery_id", "sentiment"
    )
    assert_matches_sql(decoded_df, expected_sql, capture.path)


def test_feed_job_recovers_from_restart_without_data_loss(spark, any_capture):
    expected_sql = f"""
        SELECT id, count(*) AS archived,
            first(text ORDER BY received_at DESC, delivery_id DESC) AS indexed_text,
            list_sort(list(DISTINCT sentiment)) AS sentiments
        FROM {sql.with_scores(sql.TRACKED_ORIGINAL_POSTS)} GROUP BY id"""
    result_df = feed_plans.stream_feed_restart(spark, any_capture)
    assert_matches_sql(result_df.drop("messages"), expected_sql, any_capture)
    duplicate_counts = {row.messages - row.archived for row in result_df.collect()}
    assert min(duplicate_counts) == 0 < max(duplicate_counts)


def test_timed_run_buffers_scores_prints_and_stops(
    spark, scorer, capture, folder, deliver, capsys
):
    rows = [
        (id, START_TIME, *make_post(id, text)[:-1])
        for id, text in ((1, "good, fine"), (2, "so grim"))
    ]
    source = deliver(f"delivery_id bigint, received_at timestamp, {POST}", rows)
    topics = {
        "input_topic": capture.new_topic("in"),
        "scored_topic": capture.new_topic("out"),
    }
    job = FeedJob(scorer, folder, **topics)
    job.run_on_posts(source, Schedule(interval_seconds=0.5, timeout_seconds=15))
    assert not spark.streams.active
    published_df = post_json.decode_scored(job.scored_topic.read())
    assert_rows_equal(
        published_df.select("msg_key", "sentiment"), [("1", "4"), ("2", "-2")]
    )
    assert '"sentiment":"-2"' in capsys.readouterr().out


@pytest.mark.parametrize(
    "schedule", [AVAILABLE_NOW, Schedule(0.5, 60)], ids=["drain", "timed"]
)
def test_job_fails_on_write_error_and_recovers_on_restart(
    spark, capture, tmp_path, schedule
):
    (tmp_path / "file").touch()
    unwritable_topic = TableTopic(spark, str(tmp_path / "file" / "topic"))
    job = FeedJob(
        capture.scorer(), str(tmp_path / "job"), scored_topic=unwritable_topic
    )
    with pytest.raises(StreamingQueryException):
        job.run(capture.stream("raw_statuses"), schedule)
    assert not spark.streams.active

    restarted_job = replace(job, scored_topic=capture.new_topic("scored"))
    restarted_job.run(capture.stream("raw_statuses"), AVAILABLE_NOW)
    published_df = post_json.decode_scored(restarted_job.scored_topic.read())
    assert_matches_sql(published_df, feed_plans.STREAM_FEED_SCORING_SQL, capture.path)


def test_topic_scoring_fails_on_malformed_json_by_default(capture, scorer, folder):
    with pytest.raises(StreamingQueryException, match="Malformed JSON"):
        source = capture.stream("topic_messages")
        consumers.score_messages(
            source, scorer, capture.new_topic("scored"), folder, AVAILABLE_NOW
        )


def test_index_consumer(capture, folder, rough_ride):
    index = capture.restore_index()
    for stream in rough_ride("topic_messages", index.table.compact):
        consumers.index_messages(stream, index, folder, AVAILABLE_NOW)
    assert_matches_sql(
        index.documents(), search_index.INDEX_UPSERT_STREAM_SQL, capture.path
    )


def test_archive_consumer(spark, capture, folder, rough_ride):
    path = capture.output("archive")
    for stream in rough_ride("topic_messages"):
        consumers.archive_messages(stream, path, folder, AVAILABLE_NOW)
    line_counts_df = (
        archive.read_lines(spark, archive.all_batches_glob(path))
        .groupBy("line")
        .count()
    )
    assert_matches_sql(
        line_counts_df.toDF("line", "copies"), messages.ARCHIVE_SINK_SQL, capture.path
    )


def test_word_list_swap(capture, folder, rough_ride):
    word_lists = capture.scorer(), capture.table("lexicon_lines")
    for stream in rough_ride("posts"):
        scored_df = post_scoring.score_across_swap(
            stream,
            *word_lists,
            streams.PLANNED_SWAP,
            folder,
            AVAILABLE_NOW,
            on_invalid="skip",
        )
    assert_matches_sql(scored_df, streams.STREAM_LEXICON_SWAP_SQL, capture.path)


def test_invalid_replacement_word_list_fails_before_stream_starts(
    capture, scorer, folder
):
    stream = capture.stream("posts")
    lines_df = capture.table("lexicon_lines")
    with pytest.raises(SparkRuntimeException, match="no integer score"):
        post_scoring.score_across_swap(
            stream, scorer, lines_df, at(days=900), folder, AVAILABLE_NOW
        )
    assert not Path(folder).exists()


def test_live_report(spark, capture, folder, rough_ride):
    for stream in rough_ride("posts"):
        LiveReport(spark, folder).run(stream, capture.scorer(), AVAILABLE_NOW)
    rankings_df = LiveReport(spark, folder).rankings()
    assert_matches_sql(rankings_df, streams.STREAM_LIVE_REPORT_SQL, capture.path)


def test_hourly_state_totals_count_or_quarantine_every_post(
    spark, capture, folder, rough_ride
):
    for stream in rough_ride("raw_statuses", HourlyStateTotals(spark, folder).compact):
        HourlyStateTotals(spark, folder).run(stream, capture.scorer(), AVAILABLE_NOW)
    job = HourlyStateTotals(spark, folder)
    assert_matches_sql(job.totals(), streams.STREAM_STATE_HOURLY_SQL, capture.path)
    quarantine_counts = Counter(row.reason for row in job.set_aside().collect())
    aggregated_count = sum(row.posts for row in job.totals().collect())
    assert quarantine_counts.keys() == {"late", "undated"}
    assert (
        aggregated_count + quarantine_counts.total()
        == run_sql(f"FROM {sql.FEED_POSTS}", capture.path).num_rows
    )


def test_track_windows(spark, capture, folder, rough_ride):
    for stream in rough_ride("posts", TrackWindows(spark, folder).compact):
        TrackWindows(spark, folder).run(
            stream, capture.scorer(), capture.track_matcher(), AVAILABLE_NOW
        )
    windows_df = TrackWindows(spark, folder).windows()
    assert_matches_sql(windows_df, streams.STREAM_TRACK_SLIDING_SQL, capture.path)


def test_watermark_drops_late_posts_to_bound_state(
    spark, capture, scorer, folder, deliver
):
    job = TrackWindows(spark, folder, watermark="1 day")
    for day in (10, 11, 0):
        stream = deliver(
            TABLES["posts"], [make_post(day, "america", batch_time=at(days=day))]
        )
        job.run(stream, scorer, capture.track_matcher(), AVAILABLE_NOW)
    assert job.windows().count() == 2 * 4


def test_mood_shifts_and_alerts(spark, capture, folder, rough_ride):
    for stream in rough_ride("posts"):
        MoodShifts(spark, folder, threshold=1).run(
            stream, capture.scorer(), AVAILABLE_NOW
        )
    job = MoodShifts(spark, folder)
    expected_sql = streams.STREAM_MOOD_SHIFTS_SQL
    assert_matches_sql(job.shifts(), expected_sql, capture.path)
    assert_matches_sql(
        job.alerts(), f"FROM ({expected_sql}) WHERE abs(shift) >= 1", capture.path
    )


def test_late_posts_can_retract_an_alert(spark, scorer, folder, deliver):
    job = MoodShifts(spark, folder)
    baseline = [make_post(1, "fine"), make_post(2, "meh")] * 5
    job.run(
        deliver(
            TABLES["posts"], [*baseline, make_post(3, "bad", batch_time=at(days=7))]
        ),
        scorer,
        AVAILABLE_NOW,
    )
    assert_rows_equal(job.alerts().select("hour_start", "shift"), [(at(days=7), -7.0)])
    job.run(
        deliver(TABLES["posts"], [make_post(4, "bad bad")] * 5), scorer, AVAILABLE_NOW
    )
    assert job.alerts().isEmpty()


def test_hashtag_bursts(spark, capture, folder, rough_ride):
    for stream in rough_ride("posts", HashtagBursts(spark, folder).compact):
        HashtagBursts(spark, folder).run(stream, capture.scorer(), AVAILABLE_NOW)
    bursts_df = HashtagBursts(spark, folder).bursts()
    assert_matches_sql(bursts_df, streams.STREAM_HASHTAG_BURSTS_SQL, capture.path)


def test_redeliveries_are_deduplicated(spark, capture, folder, rough_ride):
    for stream in rough_ride("raw_statuses", RedeliveryFilter(spark, folder).compact):
        RedeliveryFilter(spark, folder).run(stream, AVAILABLE_NOW)
    columns = ("delivery_id", "received_at", "id", "text", "state_code")
    deduplicated_df = RedeliveryFilter(spark, folder).passed().select(*columns)
    assert_matches_sql(
        deduplicated_df, streams.STREAM_DROP_REDELIVERIES_SQL, capture.path
    )


def test_dropped_redelivery_extends_deduplication_window(spark, folder, deliver):
    job = RedeliveryFilter(spark, folder)
    for hours, expected_ids in (([0, 12, 30], [0, 12, 30]), ([6], [0, 30])):
        rows = [(hour, at(hours=hour), make_status_json(id=1)) for hour in hours]
        job.run(deliver(TABLES["raw_statuses"], rows), AVAILABLE_NOW)
        assert_rows_equal(job.passed().select("delivery_id"), zip(expected_ids))


def test_reply_pairs(spark, capture, folder, rough_ride):
    for stream in rough_ride("raw_statuses", ReplyPairs(spark, folder).compact):
        ReplyPairs(spark, folder).run(stream, capture.scorer(), AVAILABLE_NOW)
    pairs_df = ReplyPairs(spark, folder).pairs()
    assert_matches_sql(pairs_df, streams.STREAM_REPLY_PAIRS_SQL, capture.path)
