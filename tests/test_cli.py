"""End-to-end CLI tests that run commands in sequence on shared files, as a user would."""

import json
import shlex

import pytest

from moodwire import cli
from moodwire.jobs import exports
from moodwire.sources import archive, editions
from moodwire.sources.topics import TableTopic
from moodwire.streaming.handover import TopicScores
from tests.builders import START_TIME, make_place, make_status_json
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Create a directory containing a word list and a synthetic feed."""
    folder = tmp_path_factory.mktemp("cli")
    (folder / "words.tsv").write_text("good\t3\nsuperb\t5\nvile\t-5\nfoul\t-5")
    payloads = [
        make_status_json(1, "Texas is superb"),
        make_status_json(
            2, "vile weather in America, huh", place=make_place(full_name="Lorn, OH")
        ),
        make_status_json(3, "good, but not tracked"),
        make_status_json(4, "good texas", retweeted_status={"id": 1}),
        json.dumps({"delete": {"status": {"id_str": "1"}}}),
    ]
    deliveries = [
        json.dumps(
            {
                "delivery_id": id,
                "received_at": START_TIME.isoformat(),
                "payload": payload,
            }
        )
        for id, payload in enumerate(payloads)
    ]
    (folder / "feed").mkdir()
    (folder / "feed" / "0.json").write_text("\n".join(deliveries))
    return folder


@pytest.fixture(scope="module", autouse=True)
def streamed(spark, home):
    command(
        home,
        "stream --feed @/feed --format json --word-list @/words.tsv --checkpoint @/progress "
        "--input-topic @/in --scored-topic @/out --archive @/archive --index @/index --drain",
    )


@pytest.fixture
def run(home, capsys):
    def run_and_capture(command_line):
        capsys.readouterr()
        command(home, command_line)
        return capsys.readouterr().out

    return run_and_capture


def command(home, command_line):
    cli.main(shlex.split(command_line.replace("@", str(home))))


def test_report_ranks_archived_posts(run):
    output = run("report --batches '@/archive/*' --word-list @/words.tsv")
    assert (
        "States by sentiment\n   1.     5.000  'TX'\n   2.    -5.000  'OH'\n" in output
    )
    assert (
        "Top negative\n   1.    -5.000  '2'  'vile weather in America, huh'\n" in output
    )


def test_report_filters_by_search_query(run):
    output = run(
        "report --batches '@/archive/*' --word-list @/words.tsv --index @/other --search text:huh"
    )
    assert "'OH'" in output and "'TX'" not in output


def test_extreme_words(run):
    assert run("extreme-words --word-list @/words.tsv").split() == (
        "Harshest words -5 foul -5 vile Nicest words 5 superb".split()
    )


def test_view_feed_includes_untracked_posts(run):
    assert "not tracked" in run(
        "view-feed --feed @/feed --format json --checkpoint @/view --drain"
    )


def test_apply_deletes_removes_posts_from_search_results(run):
    assert "superb" in run("search --index @/index --search text:texas")
    run("apply-deletes --feed @/feed --format json --index @/index")
    assert "superb" not in run("search --index @/index")


def test_rescoring_input_topic_produces_same_messages(spark, home, run):
    run(
        "score-topic --input-topic @/in --scored-topic @/again --word-list @/words.tsv "
        "--checkpoint @/rescore --drain"
    )
    original_df, rescored_df = (
        TableTopic(spark, f"{home}/{name}").read() for name in ("out", "again")
    )
    assert original_df.count() == 2
    assert_rows_equal(
        rescored_df.select("msg_value"), original_df.select("msg_value").collect()
    )


def test_archive_replay_populates_new_index_and_archive(spark, home, run):
    run("replay --batches '@/archive/*' --input-topic @/replay")
    run(
        "index-topic --input-topic @/replay --index @/index2 --checkpoint @/indexing --drain"
    )
    run(
        "archive-topic --input-topic @/replay --archive @/archive2 --checkpoint @/copying --drain"
    )
    assert "vile" in run("search --index @/index2 --search state_code:OH")
    original_df = archive.read_lines(spark, f"{home}/archive/*")
    replayed_df = archive.read_lines(spark, f"{home}/archive2/*")
    assert_rows_equal(replayed_df.select("line"), original_df.select("line").collect())


@pytest.mark.parametrize(
    "job, printed",
    [
        ("live-report", "Texas is superb"),
        ("mood-shifts", "baseline_posts"),
        ("hashtag-bursts", "first_time"),
        ("keyword-windows", "america"),
        ("state-hours", "hour_start"),
        ("reply-pairs", "parent_sentiment"),
        ("first-deliveries", "not tracked"),
    ],
)
def test_monitor_jobs_run_on_feed(run, job, printed):
    inputs = "--feed @/feed --format json --word-list @/words.tsv"
    assert printed in run(
        f"monitor --job {job} {inputs} --output @/{job} --show 30 --drain"
    )


def test_archive_maintenance(spark, home, run):
    batches_arg = "--batches '@/archive/*'"
    run(f"export {batches_arg} --word-list @/words.tsv --output @/export")
    exported_df = exports.read_scored_export(spark, f"{home}/export")
    assert_rows_equal(exported_df.select("id", "sentiment"), [("1", 5), ("2", -5)])
    for name, expected_count in (("compact", 2), ("quarantine", 0)):
        run(f"{name} {batches_arg} --output @/{name}")
        assert (
            spark.read.parquet(
                editions.current_version_path(spark, f"{home}/{name}")
            ).count()
            == expected_count
        )
    update_command = (
        f"update-totals {batches_arg} --word-list @/words.tsv --output @/totals"
    )
    assert [run(update_command), run(update_command)] == [
        "Merged 1 new batches\n",
        "Merged 0 new batches\n",
    ]


def test_follow_and_backfill_topic_without_word_list_option(spark, home, run):
    run("follow-topic --input-topic @/in --output @/scores --drain")
    run("backfill-topic --input-topic @/in --output @/scores")
    scores_df = TopicScores(TableTopic(spark, f"{home}/in"), f"{home}/scores").scores()
    assert_rows_equal(
        scores_df.select("id", "route"), [("1", "backfill"), ("2", "backfill")]
    )


def test_scored_and_compacted_index_is_searchable_by_sentiment(run):
    run(
        "score-index --index @/index --word-list @/words.tsv --index-option compression=zstd"
    )
    run("compact-state --index @/index --checkpoint @/progress --keep-days 3")
    assert "vile" in run("search --index @/index --query 'sentiment < -4'")
    assert (
        run("expire --batches '@/archive/batch=*' --output @/summary --keep-days 1")
        == ""
    )


def test_query_runs_plan_on_capture(odd_capture, run):
    assert "sentiment_score" in run(
        f"query --name states_by_sentiment --capture {odd_capture}"
    )
