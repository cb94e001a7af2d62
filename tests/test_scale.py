"""Scalability tests for shuffles, column pruning, predicate pushdown and skew handling."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.operators import history, joins, ordering
from moodwire.operators.scoring import Scorer
from moodwire.plans.catalog import all_plans
from moodwire.sources import archive
from moodwire.sources.tables import KeyedTable
from tests.builders import WORD_LIST, at, make_lexicon_df, make_df, make_post, posts
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.fixture
def physical_plan(spark, odd_capture, capsys):
    def explain(name):
        all_plans()[name].run(spark, odd_capture).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and some keys are null."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END")
    return spark.range(0, 600, numPartitions=8).select(
        key.alias("key"), (-key).alias("left")
    )


@pytest.mark.parametrize(
    "name", ["score_posts", "phrase_aware_scoring", "track_filter"]
)
def test_scoring_avoids_shuffles_and_python_udfs(physical_plan, name):
    plan = physical_plan(name)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "ingest_lenient",
        "ingest_strict",
        "ingest_path_diff",
        "decode_posts",
        "retweet_reach",
    ],
)
def test_json_is_parsed_once(physical_plan, name):
    assert physical_plan(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "score_posts",
        "emotion_by_state",
        "emotion_by_track",
        "top_posts_by_state",
        "state_word_contributions",
        "lexicon_usage",
    ],
)
def test_text_is_tokenized_once(physical_plan, name):
    assert physical_plan(name).count("regexp_extract_all") == 1


def test_state_ranking_prunes_columns_and_avoids_full_sort(physical_plan):
    plan = physical_plan("states_by_sentiment")
    assert "ReadSchema: struct<text:string,state_code:string>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan
    assert plan.count("Exchange") == 1


def test_filters_are_pushed_down_to_scan(physical_plan):
    assert "Not(EqualTo(retweet,true))" in physical_plan("emotion_by_track")


@pytest.mark.parametrize(
    "name", ["top_posts_by_state", "rating_sample", "trending_hashtags"]
)
def test_window_group_limit_is_applied_before_shuffle(physical_plan, name):
    assert ", Partial\n" in physical_plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "archive_scan",
        "batch_report",
        "batch_report_indexed",
        "scored_export",
        "index_search_report",
    ],
)
def test_small_archive_files_skip_driver_side_listing(
    spark, odd_capture, monkeypatch, name
):
    monkeypatch.setattr(archive.FileListing, "_load", None)
    plan = all_plans()[name]
    assert_matches_sql(plan.run(spark, odd_capture), plan.sql, odd_capture)


def test_history_time_filter_supports_parquet_data_skipping(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), "time timestamp, n int", ["time"])
    for day in (0, 5):
        batch_df = make_df(spark, "time timestamp, n int", [(at(days=day), day)])
        table.upsert(batch_df)
    history.around(table.read(), batch_df, "time").explain("formatted")
    assert "GreaterThanOrEqual(time," in capsys.readouterr().out
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    time_stats = [
        footer.row_group(0).column(0).statistics
        for footer in footers
        if footer.num_rows
    ]
    assert sorted(stats.min for stats in time_stats) == [at(days=0), at(days=5)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, tiny_limits, how):
    lookup_df = spark.range(0, 300).select(
        F.col("id").alias("key"), F.col("id").alias("right")
    )
    expected = collect_sorted_rows(skewed.join(lookup_df, "key", how))
    assert_rows_equal(joins.salted_join(skewed, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("partitions", [1, 8])
def test_salting_distributes_duplicate_rows_across_partitions(
    spark, skewed, tiny_limits, partitions
):
    input_df = workspace.materialize(skewed.coalesce(partitions))
    joined_df = joins.salted_join(input_df, spark.range(1).toDF("key"), ["key"])
    assert (
        len(
            {
                partition_id
                for (partition_id,) in joined_df.select(
                    F.spark_partition_id()
                ).collect()
            }
        )
        > 1
    )


def test_pooled_scoring_distributes_hot_id_without_extra_aggregation(
    spark, tiny_limits, monkeypatch
):
    posts_df = posts(
        spark, [make_post(1, "good")] * 40 + [make_post(2, "bad"), make_post(2, None)]
    )
    posts_df = workspace.materialize(posts_df.coalesce(1))
    scorer = Scorer(make_lexicon_df(spark, WORD_LIST))
    grouping_keys = []
    original_group_by = type(posts_df).groupBy
    monkeypatch.setattr(
        type(posts_df),
        "groupBy",
        lambda *args: grouping_keys.append(args[1:]) or original_group_by(*args),
    )
    pooled_df = scorer.pooled(posts_df).select(
        "id", "sentiment", "pool_size", F.spark_partition_id()
    )
    assert list(filter(None, grouping_keys)) == [("word",), ("id",)]
    distinct_rows = set(pooled_df.collect())
    assert {row[:3] for row in distinct_rows} == {("1", 120, 40), ("2", -3, 2)} and len(
        distinct_rows
    ) > 2


def test_pooled_scoring_scans_posts_and_materialized_totals_once_each(physical_plan):
    plan = physical_plan("score_sentiment_join")
    assert plan.count("FileScan") == 2 and "Aggregate" not in plan


def test_two_sided_salted_join_matches_unsalted_join(skewed, tiny_limits):
    right_df = skewed.withColumnRenamed("left", "right")
    expected = collect_sorted_rows(skewed.join(right_df, "key"))
    assert_rows_equal(joins.two_sided_salted_join(skewed, right_df, ["key"]), expected)


def test_row_numbers_are_contiguous_across_partitions(spark, tiny_limits):
    input_df = spark.range(500).withColumn("half", F.col("id") >= 100)
    numbered_df = ordering.add_row_numbers(
        input_df, [F.desc("id")], "number", groups=["half"]
    )
    expected = [
        (row_id, (500 if row_id >= 100 else 100) - row_id) for row_id in range(500)
    ]
    assert_rows_equal(numbered_df.select("id", "number"), expected)
