"""Tests for tables, versioned exports, the archive, topics, the search index and word list files."""

import gzip
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.jobs import exports, indexing
from moodwire.jobs.retention import ArchiveRetention
from moodwire.jobs.state_totals import StateTotals
from moodwire.operators import post_json, stores
from moodwire.operators.scoring import Scorer
from moodwire.plans.messages import topic_sink_unkeyed
from moodwire.sources import archive, editions, folders, word_lists
from moodwire.sources.search_index import TableIndex, TermQuery, search
from moodwire.sources.tables import (
    HistoryTable,
    KeyedTable,
    StoredTable,
    open_totals_table,
)
from moodwire.sources.topics import Subscription, TableTopic
from moodwire.streaming.runner import AVAILABLE_NOW, StreamRunner
from tests.builders import (
    START_TIME,
    at,
    make_df,
    make_post,
    make_post_json,
    posts,
    read_table,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows

COUNTS_SCHEMA = "key string, n bigint"
TIMESTAMP_SCHEMA = "time timestamp, n int"


def archived(spark, *rows):
    return make_df(
        spark,
        schemas.ARCHIVE_LINE,
        [(batch_time, "part-0", line) for batch_time, line in rows],
    )


def inject_failure(df):
    return df.filter(F.raise_error("Made-up failure").isNull())


def test_append_is_idempotent_per_batch_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert table.read().isEmpty()
    for batch_key in ("job-0", "job-0", "job-1"):
        table.append(make_df(spark, COUNTS_SCHEMA, [(batch_key, 1)]), batch_key)
    assert_rows_equal(table.read(), [("job-0", 1), ("job-1", 1)])


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA)
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    table.append(df)
    for write in (table.append, table.replace):
        with pytest.raises(SparkRuntimeException, match="Made-up failure"):
            write(inject_failure(df))
    assert_rows_equal(table.read(), [("a", 1)])
    assert len(list(tmp_path.glob("*"))) == len(list(tmp_path.glob("*/*"))) == 1


def test_compaction_merges_batches_and_preserves_replay_detection(spark, tmp_path):
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1), ("a", 1)])
    table = open_totals_table(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_key in (None, "job-8", "job-9", "job-10"):
        table.append(df, batch_key)
    paths_before = set(tmp_path.rglob("*"))
    table.compact()
    table.append(df, "job-10")
    assert_rows_equal(table.read(), [("a", 8)])
    assert len(table.read().inputFiles()) == 2
    assert paths_before < set(tmp_path.rglob("*"))


def test_history_table_prunes_old_partitions(spark, tmp_path, monkeypatch):
    history = HistoryTable(spark, str(tmp_path), TIMESTAMP_SCHEMA, "time")
    history.append(make_df(spark, TIMESTAMP_SCHEMA, [(at(days=1), 0)]), "job-0")
    (root,) = tmp_path.iterdir()
    for batch_id in range(5_000):
        # These old batches are deliberately corrupt, so any reader that lists or opens them fails.
        folder = (
            root / f"period_no={batch_id // 100}" / f"batch=old-{batch_id}" / "deeper=1"
        )
        folder.mkdir(parents=True)
        (folder / "part.parquet").write_text("broken")
    listed, list_children = [], folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda *args: listed.extend(list_children(*args)) or list_children(*args),
    )

    batch_df = make_df(spark, TIMESTAMP_SCHEMA, [(at(days=1, minutes=-5), 1)])
    assert not history.has_batch("job-1")
    history.append(batch_df, "job-1")
    assert history.has_batch("job-1")
    assert_rows_equal(
        history.around(batch_df, "job-1", timedelta(minutes=5)), [(at(days=1), 0)]
    )
    assert len(listed) < 10


def test_history_table_completes_partial_batch_and_applies_retention(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), TIMESTAMP_SCHEMA, "time")
    rows = [(at(days=day), day) for day in (0, 5, 9)]
    df = make_df(spark, TIMESTAMP_SCHEMA, rows)
    history.append(df.filter("n = 0"), "job-0")
    history.append(df.filter("n < 9"), "job-0")
    history.append(df.filter("n = 9"), "job-1")
    assert_rows_equal(history.around(df, "job-2"), rows)
    history.compact(keep=timedelta(days=4))
    assert_rows_equal(history.around(df, "job-2"), rows[1:])
    assert_rows_equal(history.around(df, "job-1"), rows[1:2])


def test_keyed_table_resolves_conflicts_by_version_then_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 0), ("b", 0), ("c", 0)]))
    table.upsert(
        make_df(spark, COUNTS_SCHEMA, [("a", 9), ("a", 5)]), version=[F.col("n")]
    )
    table.compact()
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 7)]), version=[F.col("n")])
    table.revise(
        make_df(spark, COUNTS_SCHEMA, [("b", 1)]),
        make_df(spark, "key string", ["c"]),
        "job-0",
    )
    assert_rows_equal(table.read(), [("a", 9), ("b", 1)])


def test_export_replaces_previous_version_without_deleting_unrelated_files(
    spark, scorer, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    for text in ("bad", "good", "good"):
        exported_df = exports.export_scored(
            posts(spark, [make_post(1, text)]), scorer, str(tmp_path)
        )
    assert_rows_equal(exported_df.select("text", "sentiment"), [("good", 3)])
    assert (tmp_path / "notes.txt").exists()


def test_archive_compaction_partitions_posts_by_first_seen_date(spark, tmp_path):
    lines_df = archived(
        spark,
        (at(days=1), make_post_json("1", "new")),
        (START_TIME, make_post_json("1", "old")),
        (at(days=2), make_post_json("2", "other")),
    )
    for _ in range(2):
        compacted_df = exports.compact_archive(
            post_json.decode(lines_df, "line"), str(tmp_path)
        )
    assert_rows_equal(
        compacted_df.select("id", "text", "copies"),
        [("1", "new", 2), ("2", "other", 1)],
    )
    partitions = Path(editions.current_version_path(spark, str(tmp_path))).glob(
        "post_day=*"
    )
    assert sorted(partition.name for partition in partitions) == [
        "post_day=2024-03-10",
        "post_day=2024-03-12",
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_archive_reads_native_and_external_batch_folders(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(folders, "mounted_at", lambda *_: None)
    root = tmp_path / "archive"
    millis = int(START_TIME.timestamp() * 1000)
    history_df = archived(spark, (at(seconds=10), "1\né"), (at(days=1), ""))
    archive.write_history(history_df, str(root))
    archive.write_batch(
        make_df(spark, "v string", [("a\r\nb",), (None,)]), str(root), millis
    )
    archive.write_batch(make_df(spark, "v string", [("replayed",)]), str(root), millis)
    assert len(list(root.glob("batch=*"))) == 3
    external_folder = root / f"posts-{millis + 20_000}"
    external_folder.mkdir()
    (external_folder / "part-00000").write_text("3\t4\n")
    native_rows = [(START_TIME, "a  b"), (at(seconds=10), "1\té"), (at(days=1), "")]
    for pattern, expected in (
        ("batch=*", native_rows),
        ("*", [*native_rows, (at(seconds=20), "3\t4")]),
    ):
        assert_rows_equal(
            archive.read_lines(spark, f"{root}/{pattern}").drop("file_name"), expected
        )


@pytest.mark.parametrize("tiny_bytes", [0, 3, 1_000])
def test_read_lines_is_independent_of_small_file_threshold(
    spark, tmp_path, monkeypatch, tiny_bytes
):
    monkeypatch.setattr(archive, "_TINY_FILE_BYTES", tiny_bytes)
    folder = tmp_path / "batch=0"
    folder.mkdir()
    for i, content in enumerate(["", "\n", "a", "b\n\n", "\ufeffé\r\n\rc\x85\r\n"]):
        (folder / f"part-{i}").write_bytes(content.encode())
    (folder / "part.gz").write_bytes(gzip.compress(b"packed\n"))
    lines_df = archive.read_lines(
        spark, archive.all_batches_glob(str(tmp_path))
    ).select("line")
    assert_rows_equal(lines_df, zip(["", "a", "b", "", "é", "", "c\x85", "packed"]))


def test_archive_prunes_time_filtered_and_already_seen_batches(spark, tmp_path):
    for second in range(0, 50, 10):
        folder = tmp_path / f"batch={int(at(seconds=second).timestamp() * 1000)}"
        folder.mkdir()
        # Plain text with a .gz extension fails any reader that opens it.
        (folder / ("part" if second in (10, 30) else "part.gz")).write_text(
            f"at {second}\n"
        )
    pattern = archive.all_batches_glob(str(tmp_path))
    for lines_df in (
        archive.read_lines(spark, pattern),
        archive.read_lines(spark, f"{tmp_path}/*"),
    ):
        assert_rows_equal(
            lines_df.filter(F.col("batch_time") == at(seconds=10)).select("line"),
            [["at 10"]],
        )
    seen_df = make_df(
        spark, "batch_time timestamp", [[at(seconds=second)] for second in (0, 20, 40)]
    )
    unseen_df = archive.read_unseen_lines(spark, pattern, seen_df)
    assert_rows_equal(
        unseen_df.drop("file_name"),
        [(at(seconds=10), "at 10"), (at(seconds=30), "at 30")],
    )


def test_file_listing_is_cached_across_reads(spark, tmp_path):
    def write_batch(second):
        folder = tmp_path / f"batch={int(at(seconds=second).timestamp() * 1000)}"
        folder.mkdir()
        (folder / "part").write_text(f"at {second}\n")

    write_batch(0)
    listing = archive.FileListing(spark, archive.all_batches_glob(str(tmp_path)))
    write_batch(10)
    assert_rows_equal(listing.batches().select("batch_time"), [[START_TIME]])
    assert_rows_equal(listing.lines().select("line"), [["at 0"]])


def test_write_history_coalesces_small_batches_and_splits_large_ones(spark, tmp_path):
    lines_df = spark.range(4_000).selectExpr(
        "timestamp_seconds(if(id < 2000, id DIV 4, 999)) AS batch_time",
        "concat('part-', id % 4) AS file_name",
        "string(id) AS line",
    )
    archive.write_history(
        workspace.materialize(lines_df.repartition(8)), str(root := tmp_path / "a")
    )
    file_counts = Counter(file.parent.name for file in root.glob("*/*"))
    assert (
        len(file_counts) == 501
        and file_counts.total() < 750
        and file_counts["batch=999000"] > 1
    )
    restored_df = archive.read_lines(spark, archive.all_batches_glob(str(root)))
    assert_rows_equal(
        restored_df.drop("file_name"), collect_sorted_rows(lines_df.drop("file_name"))
    )


@pytest.mark.parametrize("named_files", [0, 10])
def test_distributed_listing_of_mounted_archive_matches_unmounted_read(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(archive, "_TINY_FILE_BYTES", 15)
    monkeypatch.setattr(archive, "_MAX_NAMED_FILES", named_files)
    visible_files = ["batch=-1/a", "batch=0/a", "batch=0/in/b", "batch=1/large [1] 50%"]
    for name in (
        *visible_files,
        "batch=0/_a",
        "batch=0/.a",
        "batch=2/a._COPYING_",
        "_draft/batch=3/a",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    pattern = archive.all_batches_glob(str(tmp_path))
    listing = archive.FileListing(spark, pattern)
    assert not any(str(tmp_path) in name for name in listing.batches().inputFiles())
    assert_rows_equal(listing.lines().select("line"), zip(visible_files))
    monkeypatch.setattr(folders, "mounted_at", lambda *_: None)
    assert_rows_equal(
        listing.lines(), collect_sorted_rows(archive.read_lines(spark, pattern))
    )


def test_expired_batches_are_counted_once_before_and_after_deletion(
    spark, scorer, tmp_path
):
    texts = [(START_TIME, "good"), (at(hours=23), "grim"), (at(days=1), "bad")]
    lines = [
        *((batch_time, make_post_json(text=text)) for batch_time, text in texts),
        (at(days=2), "[]"),
    ]
    root = str(tmp_path / "archive")
    archive.write_history(archived(spark, *lines), root)
    job = ArchiveRetention(
        spark, archive.all_batches_glob(root), str(tmp_path / "summary"), scorer
    )
    for expected_count in (2, 1, 0):
        expired_folders = [row.folder for row in job.expire(keep_days=2).collect()]
        assert len(expired_folders) == expected_count
        assert_rows_equal(
            job.daily_totals().drop("state_code"),
            [
                (date(2024, 3, 10), "summary", 2, 1, 5),
                (date(2024, 3, 11), "archive", 1, -3, 3),
            ],
        )
        folders.remove_children(spark, root, expired_folders[:1])


def test_distributed_delete_removes_only_specified_subfolders(
    spark, tmp_path, monkeypatch
):
    for name in ("own/old/deeper", "own/new", "outside"):
        (tmp_path / name).mkdir(parents=True)
    monkeypatch.setattr(folders, "children", None)
    folders.remove_children(
        spark, str(tmp_path / "own"), ["old", "gone", "../outside", ""]
    )
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "new",
        "outside",
        "own",
    ]


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    def write(staging_path):
        spark.sql("SELECT 'line'").write.text(staging_path)
        assert archive.read_lines(spark, f"{tmp_path}/*").isEmpty()

    folders.publish(spark, f"{tmp_path}/batch=1", write)
    assert archive.read_lines(spark, f"{tmp_path}/*").count() == 1


def test_empty_archive_returns_no_lines_and_missing_archive_raises(spark, tmp_path):
    assert archive.read_lines(spark, archive.all_batches_glob(str(tmp_path))).isEmpty()
    with pytest.raises(FileNotFoundError):
        archive.read_lines(spark, archive.all_batches_glob(f"{tmp_path}/mistyped"))


def test_totals_merge_each_batch_exactly_once_after_failed_run(spark, scorer, tmp_path):
    totals = StateTotals(spark, str(tmp_path))
    initial_rows = [
        (at(seconds=20), make_post_json(text="good")),
        (at(seconds=30), "[]"),
    ]
    late_row = (START_TIME, make_post_json(text="grim"))
    assert totals.merge_new_batches(archived(spark, *initial_rows), scorer) == 2
    with pytest.raises(SparkRuntimeException, match="Malformed JSON"):
        totals.merge_new_batches(
            archived(spark, *initial_rows, late_row, (START_TIME, "{")), scorer
        )
    for new_batch_count in (1, 0):
        assert (
            totals.merge_new_batches(archived(spark, *initial_rows, late_row), scorer)
            == new_batch_count
        )
    assert_rows_equal(totals.totals(), [("TX", 2, 1, 5, 0.5, 2.5)])


def test_new_index_is_searchable_and_excludes_deleted_posts_after_reload(
    spark, tmp_path
):
    index = TableIndex(spark, str(tmp_path / "new"))
    lines = [
        make_post_json("1", "HUH?"),
        make_post_json("2", "huhh", hashtags=["Oak"]),
        make_post_json("3"),
    ]
    posts_df = post_json.decode(
        archived(spark, *((START_TIME, line) for line in lines)), "line"
    )
    indexing.load(posts_df, index)
    index.remove(make_df(spark, "id string", ["3", "9"]))
    indexing.load(posts_df, index)
    ids_by_query = {
        None: "12",
        TermQuery("text", "Huh"): "1",
        TermQuery("hashtags", "oak"): "2",
    }
    for query, expected_ids in ids_by_query.items():
        assert_rows_equal(search(index, query).select("id"), expected_ids)


def test_load_overwrites_newer_documents_and_audits_changes(spark, tmp_path):
    index = TableIndex(spark, str(tmp_path))
    streamed_df = posts(
        spark, [make_post(id, "streamed", batch_time=at(days=9)) for id in (1, 2, 4)]
    )
    index.upsert(streamed_df, [F.unix_micros("batch_time")])
    index.remove(make_df(spark, "id string", ["4"]))
    for day, action in ((1, "inserted"), (0, "replaced")):
        lines_df = archived(
            spark, *((at(days=day), make_post_json(id, f"day {day}")) for id in "134")
        )
        audit_df = indexing.load_and_audit(post_json.decode(lines_df, "line"), index)
        loaded_rows = [("1", f"day {day}", "replaced"), ("3", f"day {day}", action)]
        assert_rows_equal(
            audit_df.select("id", "text", "action"),
            [*loaded_rows, ("2", "streamed", "untouched")],
        )
        assert_rows_equal(index.documents(), audit_df.drop("action").collect())


def test_scores_are_written_to_matching_documents_and_are_searchable(
    spark, scorer, tmp_path
):
    index = TableIndex(spark, str(tmp_path), {"compression": "gzip"})
    index.load(
        posts(
            spark,
            [
                make_post(1, "good bad"),
                make_post(2, "grim", city=None),
                make_post(3, None),
            ],
        )
    )
    original_documents = index.documents().collect()
    for _ in range(2):
        indexing.score_documents(index, scorer, "city IS NULL OR id = '1'")
    scores_df = index.scored_documents().select("id", "sentiment", "passion")
    assert_rows_equal(scores_df, [("1", 0, 6), ("2", -2, 2), ("3", None, None)])
    assert_rows_equal(index.documents(), original_documents)
    assert_rows_equal(index.documents("sentiment < 0").select("id"), ["2"])
    assert all(".gz." in name for name in scores_df.inputFiles())


def test_subscription_from_latest_offsets_loses_no_messages_on_restart(spark, tmp_path):
    topic = TableTopic(spark, str(tmp_path / "topic"))
    batches = []
    subscription = Subscription(
        "latest", batch_messages=1, record_in=str(tmp_path / "job")
    )

    def collect_batch(batch_df, _batch_key):
        batches.append([message.msg_value for message in batch_df.collect()])

    for values in (["before"], ["while", "stopped"]):
        for value in values:
            topic.publish(make_df(spark, "msg_value string", [[value]]))
        runner = StreamRunner(subscription.record_in)
        runner.each_batch("take", topic.read_stream(subscription), collect_batch).run(
            AVAILABLE_NOW
        )
    assert batches == [[], ["while"], ["stopped"]]


def test_publish_partitions_by_key_and_keeps_offsets_contiguous(spark, tmp_path):
    topic = TableTopic(spark, str(tmp_path))
    messages_df = spark.range(200).selectExpr(
        "string(id % 40) AS msg_key", "'v' AS msg_value"
    )
    topic.publish(messages_df)
    topic.publish(messages_df.repartition(3))
    assert topic.read().select("partition_no", "msg_offset").distinct().count() == 400
    assert (
        sum(topic.end_offsets().values()) == 400
        and stores.find_offset_gaps(topic.read()).isEmpty()
    )
    assert topic.read().select("msg_key", "partition_no").distinct().count() == 40
    assert all(".gz." in name for name in topic.read().inputFiles())


def test_unkeyed_messages_are_unchanged_and_distributed_across_partitions(
    spark, any_capture
):
    messages_df = topic_sink_unkeyed(spark, any_capture)
    lines = [row["line"] for row in read_table(any_capture, "archive_lines")]
    assert_rows_equal(
        messages_df.select("msg_key", "msg_value"), [(None, line) for line in lines]
    )
    partition_sizes = Counter(row.partition_no for row in messages_df.collect())
    assert (
        sorted(partition_sizes) == list(range(8))
        and max(partition_sizes.values()) < len(lines) / 4
    )


def test_word_list_preserves_line_order_across_splits(spark, tmp_path, tiny_limits):
    path = tmp_path / "words.tsv"
    path.write_bytes(
        "\r\n".join(f"wörd\t{line_no}" for line_no in range(1, 301)).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        entries_df = word_lists.read(spark, str(path))
        assert_rows_equal(
            entries_df, [(line_no, "wörd", line_no) for line_no in range(1, 301)]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_word_list_line_with_invalid_score_raises_unless_skipped(spark, tmp_path):
    path = tmp_path / "words.tsv"
    path.write_text("good\t+3\tnote\nNot a word\t2.5\n")
    with pytest.raises(SparkRuntimeException, match="line 2 has no integer score"):
        Scorer(word_lists.read(spark, str(path)))
    assert_rows_equal(word_lists.read(spark, str(path), "skip"), [(1, "good", 3)])


def test_temporary_tables_use_configured_folder_and_are_cleaned_up(spark, tmp_path):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "set")
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/x/"}, sparkContext=context
    )
    assert workspace.new_folder_path(cluster_session, "job").startswith(
        "hdfs:/x/moodwire/job-"
    )
    with workspace.temporary_table(spark.range(3).coalesce(1)) as temp_df:
        (file,) = (Path(name.removeprefix("file://")) for name in temp_df.inputFiles())
        assert file.exists()
    assert not file.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
