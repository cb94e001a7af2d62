"""Test exact top-k search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest

from moodwire.llm import queries, vector_search
from moodwire.llm.vector_search import SegmentPyramid
from tests.comparison import assert_rows_equal
from tests.llm.corpora import assert_equals_sql, make_df, add_extra_columns

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_search(query_rows, rows, k, metric="inner_product"):
    for query_id, query in query_rows:
        scored = [
            (
                sum(
                    a * b if metric == "inner_product" else -((a - b) ** 2)
                    for a, b in pairs
                ),
                vec_id,
            )
            for vec_id, pairs in (
                (i, zip(query, vector)) for i, vector in rows if i != query_id
            )
        ]
        top_k = sorted(scored, key=lambda entry: (-entry[0], entry[1]))[:k]
        for rank, (similarity, vec_id) in enumerate(top_k, 1):
            yield query_id, rank, vec_id, (
                similarity if metric == "inner_product" else -similarity
            )


def test_nearest_embeddings_query_matches_sql(spark, corpus):
    result = queries.nearest_embeddings(spark, corpus)
    assert_equals_sql(result, queries.NEAREST_EMBEDDINGS_SQL, corpus, "embeddings")


def test_skips_invalid_vectors_and_pads_short_vectors(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    vectors_df = add_extra_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<float>"), "score"
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.nearest_embeddings(spark, str(tmp_path))
    assert_rows_equal(result, [(0, 1, 1, 32768), (0, 2, 2, 0), (0, 3, 3, -256)])


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("number", ["bigint", "double"])
def test_multi_block_search_handles_ties_and_skew(spark, metric, number):
    scale = 0.5 if number == "double" else 1
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 7)) * scale
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (5, vectors[5].tolist())]
    schema = f"vec_id bigint, embedding array<{number}>"
    queries_df = make_df(spark, rows[:60] + rows[:2], schema)
    vectors_df = add_extra_columns(
        make_df(spark, rows, schema), "cell", "query", "rank"
    )
    result = vector_search.search(queries_df, vectors_df, 4, metric, block_bytes=3_000)
    assert_rows_equal(result, brute_force_search(rows[:60], rows, 4, metric))


def test_scores_stay_exact_for_large_components(spark):
    rows = [(0, [1, 1]), *((n, [2**61, -n]) for n in range(1, 30))]
    vectors_df = make_df(spark, rows, INTEGER_VECTOR_SCHEMA)
    result = vector_search.search(vectors_df.filter("vec_id < 2"), vectors_df, 1)
    assert_rows_equal(result, [(0, 1, 1, 2**61 - 1), (1, 1, 29, 2**63 - 1)])


def test_empty_queries_or_vectors_return_no_rows(spark):
    single_row_df = make_df(spark, [(0, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = make_df(spark, [], INTEGER_VECTOR_SCHEMA)
    assert vector_search.search(single_row_df, empty_df, 5).isEmpty()
    assert vector_search.search(empty_df, single_row_df, 5).isEmpty()
    assert_rows_equal(
        vector_search.search(single_row_df, single_row_df, 5, skip_own_id=False),
        [(0, 1, 0, 1)],
    )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_bounds_prune_most_smooth_vectors_and_keep_top_k(metric):
    walks = np.random.default_rng(1).integers(-5, 6, (2_000, 100)).cumsum(axis=1)
    block = SegmentPyramid(walks, metric)
    query_block = SegmentPyramid(walks[:20], metric, True)
    similarities = block.merits(
        query_block, np.divmod(np.arange(40_000), 2_000)
    ).reshape(20, 2_000)
    thresholds = np.sort(similarities)[:, -5].astype(float)
    candidates = set(
        zip(*block.survivors(slice(0, 2_000), query_block, slice(0, 20), thresholds))
    )
    assert set(zip(*np.nonzero(similarities >= thresholds[:, None]))) <= candidates
    assert max(Counter(query for query, _ in candidates).values()) < 20


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("scale", [1, 10**6])
def test_multi_tile_block_matches_brute_force(spark, metric, scale):
    walks = np.random.default_rng(2).integers(-5, 6, (1_500, 9)).cumsum(axis=1) * scale
    rows = list(enumerate(walks.tolist()))
    queries_df = make_df(spark, rows[::10], INTEGER_VECTOR_SCHEMA)
    vectors_df = make_df(spark, rows, INTEGER_VECTOR_SCHEMA)
    result = vector_search.search(queries_df, vectors_df, 40, metric)
    assert_rows_equal(result, brute_force_search(rows[::10], rows, 40, metric))


def test_duplicate_self_matches_do_not_count_towards_top_k(spark):
    rows = [(0, [3, 4])] * 5 + [(n, [3, 4]) for n in range(1, 9)]
    vectors_df = make_df(spark, rows, INTEGER_VECTOR_SCHEMA)
    result = vector_search.search(vectors_df.filter("vec_id = 0"), vectors_df, 3)
    assert_rows_equal(result, [(0, 1, 1, 25), (0, 2, 2, 25), (0, 3, 3, 25)])
