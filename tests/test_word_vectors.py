"""Tests that word vectors and nearest neighbours are independent of block and tile sizes."""

from random import Random

import numpy as np
import pytest

from moodwire.learning import suggestions, word_vectors
from moodwire.operators import ordering
from tests.builders import make_df, make_post, posts
from tests.comparison import assert_rows_equal


def test_vectors_are_independent_of_block_size(spark, monkeypatch):
    rng = Random(4)
    # Synthetic posts from two disjoint vocabularies, including single-word and empty posts.
    texts = [
        " ".join(rng.sample(("abcdefg", "tuvwxyz")[n % 2], n % 5)) for n in range(200)
    ]
    posts_df = posts(
        spark, [make_post(id, text) for id, text in enumerate([*texts, None])]
    )
    baseline_rows = sorted(
        word_vectors.train_word_vectors(posts_df, dimensions=4).collect()
    )
    monkeypatch.setattr(word_vectors, "WORDS_PER_BLOCK", 20)
    small_block_rows = sorted(
        word_vectors.train_word_vectors(posts_df, dimensions=4).collect()
    )
    assert len(baseline_rows) == 14 and any(row.strength for row in baseline_rows)
    for expected, actual in zip(baseline_rows, small_block_rows, strict=True):
        assert (
            expected.posts
            == actual.posts
            == len({frozenset(text) for text in texts if expected.word in text})
        )
        assert expected.vector == pytest.approx(actual.vector)


def test_skewed_buckets_yield_bounded_pairs_independent_of_tile_size(
    spark, monkeypatch
):
    points = 0.5 + np.random.default_rng(0).normal(0, 0.001, (20, 4))
    seeds = [(f"seed{i}", point) for i, point in enumerate(points.tolist())]
    candidates = [(f"{i:04d}", [0.5 - i % 100 / 1000] * 4) for i in range(2_000)]
    vectors_df = make_df(spark, "word string, vector array<double>", seeds + candidates)
    known_words_df = make_df(
        spark, "source string, word string", [("list", word) for word, _ in seeds]
    )
    expected = [(word, n + 1, f"{n * 100:04d}") for word, _ in seeds for n in range(5)]
    pair_counts, original = [], ordering.top_per_group
    monkeypatch.setattr(
        ordering,
        "top_per_group",
        lambda *args: pair_counts.append(args[0].count()) or original(*args),
    )

    def get_suggestions():
        return suggestions.suggest_words(vectors_df, known_words_df).select(
            "word", "rank_no", "suggestion"
        )

    assert_rows_equal(get_suggestions(), expected)
    assert pair_counts == [len(expected)]
    monkeypatch.setattr(suggestions, "WORDS_PER_TILE", 300)
    assert_rows_equal(get_suggestions(), expected)
