"""Test estimates and samples against exact counts."""

from collections import Counter, defaultdict

import pytest

from moodwire.operators import lexicon_review
from moodwire.plans import shared_sql as sql
from moodwire.plans.lexicon import rating_sample
from tests.builders import make_post, posts, read_table
from tests.comparison import collect_sorted_rows, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_sample_draws_up_to_ten_distinct_candidates_per_group(spark, any_capture):
    statement = f"""
        SELECT DISTINCT ON (id) state_code, {sql.mood('sentiment')}, id, text
        FROM {sql.SCORED_POSTS} WHERE text IS NOT NULL AND NOT retweet
        ORDER BY batch_time, text, state_code"""
    candidates = defaultdict(set)
    samples = defaultdict(list)
    for state, mood, id, text in collect_sorted_rows(run_sql(statement, any_capture)):
        candidates[state, mood].add((id, text))
    for row in rating_sample(spark, any_capture).collect():
        samples[row.state_code, row.mood].append(row)
    assert samples.keys() == candidates.keys()
    for group, rows in samples.items():
        expected_size = min(10, len(candidates[group]))
        assert sorted(row.draw_no for row in rows) == list(range(1, expected_size + 1))
        assert (
            len({(row.id, row.text) for row in rows} & candidates[group])
            == expected_size
        )
        assert {row.candidates for row in rows} == {len(candidates[group])}


def test_sample_is_uniform_and_depends_on_seed_not_row_order(spark, scorer):
    rows = [
        make_post(f"{id // 20}-{id % 20:02d}", state_code=str(id // 20))
        for id in range(4000)
    ]

    def sample_ids(rows, seed):
        sample_df = lexicon_review.rating_sample(posts(spark, rows), scorer, seed=seed)
        return {row.id for row in sample_df.collect()}

    sample = sample_ids(rows, seed=1)
    assert sample == sample_ids(rows[::-1], seed=1) != sample_ids(rows, seed=2)
    assert all(
        70 <= count <= 130 for count in Counter(id[-2:] for id in sample).values()
    )
