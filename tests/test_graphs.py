"""Test graph algorithms against brute-force results and graphs with known structure."""

from collections import Counter
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest

from moodwire.operators import communities, graphs, tag_network
from moodwire.plans.hashtags import hashtag_centrality
from moodwire.sources.capture import Capture
from tests.builders import make_df, make_post, posts, read_table
from tests.comparison import assert_rows_equal


def read_hashtag_sets(capture):
    rows = read_table(capture, "posts")
    return [{tag.lower() for tag in row["hashtags"] or [] if tag} for row in rows]


def assert_page_rank(result, weights):
    nodes = sorted({node for node, _ in weights})
    node_index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[src], node_index[dst]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )
    names, degrees, ranks = zip(*sorted(result.collect()))
    assert list(names) == nodes
    assert list(degrees) == np.count_nonzero(adjacency, axis=0).tolist()
    assert ranks == pytest.approx(expected_ranks, rel=0.001)


def test_centrality_matches_exact_solution(spark, any_capture):
    weights = Counter(
        pair
        for tags in read_hashtag_sets(any_capture)
        for pair in permutations(tags, 2)
    )
    assert_page_rank(hashtag_centrality(spark, any_capture), weights)


def test_page_rank_converges_on_star_and_chain_without_broadcasts(spark, tiny_limits):
    edges = [(0, leaf, leaf**3) for leaf in range(1, 30)]
    edges += [(src, dst, 1) for src, dst in pairwise(range(30, 50))]
    weights = {pair: weight for a, b, weight in edges for pair in ((a, b), (b, a))}
    assert_page_rank(
        graphs.page_rank(make_df(spark, "a int, b int, w bigint", edges)), weights
    )


def test_connected_components_of_long_shuffled_chain_ring_and_star(spark):
    nodes = Random(3).sample(range(400), 400)
    chain = nodes[:300]
    ring = nodes[300:340]
    star = nodes[340:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], n) for n in star[1:]),
    ]
    assert_rows_equal(
        graphs.connected_components(make_df(spark, "a int, b int", edges)),
        [
            (node, min(component))
            for component in (chain, ring, star)
            for node in component
        ],
    )


def test_connected_components_without_broadcasts(spark, tiny_limits):
    edges_df = make_df(
        spark, "a int, b int", [(9, leaf) for leaf in range(2, 9)] + [(0, 1)]
    )
    expected = [(0, 0), (1, 0), *((node, 2) for node in range(2, 10))]
    assert_rows_equal(graphs.connected_components(edges_df), expected)


def test_roots_resolves_deep_chain_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    cyclic = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 503)]
    roots_df = graphs.roots(make_df(spark, "node int, parent int", chain + cyclic))
    assert_rows_equal(roots_df, [(node, 0, node) for node in range(1, 301)])


def test_long_tag_lists_produce_all_pairs(spark):
    tags = [f"t{number:03d}" for number in range(2 * tag_network.TAGS_PER_BLOCK + 5)]
    posts_df = posts(
        spark,
        [make_post(1, hashtags=tags), make_post(2, hashtags=[*reversed(tags), "rare"])],
    )
    pairs_df = tag_network.find_frequent_pairs(posts_df, min_posts=2).select(
        "tag_a", "tag_b", "posts"
    )
    assert_rows_equal(pairs_df, [(*pair, 2) for pair in combinations(tags, 2)])


def test_community_detection_separates_cliques_bridged_by_single_post(
    spark, scorer, any_limits
):
    sport, food = (
        [f"{theme}{number}" for number in range(5)] for theme in ("sport", "food")
    )
    rows = [
        make_post(1, "good", hashtags=list(pair)) for pair in combinations(sport, 2)
    ]
    rows += [
        make_post(2, "grim", hashtags=list(pair)) for pair in combinations(food, 2)
    ]
    rows += [
        make_post(3, None, hashtags=["SPORT1", "food2", None]),
        make_post(4, hashtags=["alone", ""]),
    ]
    result = tag_network.community_emotion(
        scorer.per_post(posts(spark, rows)), top_tags=2
    )
    assert_rows_equal(
        result.select("community_tag", "tags", "top_tags", "posts", "sentiment"),
        [
            ("sport1", 5, ["sport1", "sport0"], 11, 30),
            ("food2", 5, ["food2", "food0"], 11, -20),
        ],
    )


def test_sample_modularity_stays_high_with_unrelated_tags(spark, sample_capture):
    unrelated_df = posts(
        spark, [make_post(n, hashtags=[f"one {n}", f"other {n}"]) for n in range(5_000)]
    )
    tag_sets_df = tag_network.aggregate_tag_sets(
        Capture(spark, sample_capture).table("posts").union(unrelated_df)
    )
    community_by_tag = dict(tag_network.assign_communities(tag_sets_df).collect())
    assert (
        community_by_tag["one 7"]
        == community_by_tag["other 7"]
        != community_by_tag["one 8"]
    )
    internal_weight, volumes = 0.0, Counter()
    for tags in read_hashtag_sets(sample_capture):
        for src, dst in permutations(tags, 2):
            volumes[community_by_tag[src]] += 1 / (len(tags) - 1)
            internal_weight += (community_by_tag[src] == community_by_tag[dst]) / (
                len(tags) - 1
            )
    total_weight = volumes.total()
    assert (
        internal_weight / total_weight
        - sum((volume / total_weight) ** 2 for volume in volumes.values())
        > 0.5
    )


@pytest.mark.parametrize("resolution, count", [(0.1, 1), (10, 6)])
def test_resolution_controls_community_size(spark, resolution, count):
    pairs = [*combinations(range(3), 2), *combinations(range(3, 6), 2), (2, 3)]
    edges_df = make_df(
        spark, "a int, b int, weight bigint", [(*pair, 1_000) for pair in pairs]
    )
    assert (
        communities.detect_communities(edges_df, resolution)
        .select("community")
        .distinct()
        .count()
        == count
    )
