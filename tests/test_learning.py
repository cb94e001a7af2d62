"""Test trained models against exact solutions, held-out data and synthetic ground truth."""

from collections import Counter, defaultdict
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.jobs import training
from moodwire.learning import kmeans, ridge, suggestions, topics, word_vectors
from moodwire.learning.ratings import MoodModel, RatingModel
from moodwire.operators import lexicon
from moodwire.plans import learning
from moodwire.plans import shared_sql as sql
from moodwire.plans.regions import city_mood_clusters
from moodwire.sources import word_lists
from moodwire.sources.capture import Capture
from tests.builders import (
    make_df,
    add_row_ids,
    make_post,
    posts,
    read_table,
    split_words,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql

TOPIC_WORDS = {
    "good": "goal match coach league striker strikaaar".split(),
    "grim": "storm flood thunder forecast hail frost".split(),
    "meh": "oven recipe flour butter dough spice".split(),
}


@pytest.fixture(scope="module")
def themed_posts(spark):
    """Return synthetic posts that each mix one topic's words with filler, plus a few with no words."""
    rng = Random(5)
    filler_words = "the and with some very today really about".split()
    texts = [
        " ".join([sentiment_word, *rng.sample(words, 3), *rng.sample(filler_words, 3)])
        for sentiment_word, words in TOPIC_WORDS.items()
        for _ in range(150)
    ]
    return posts(
        spark,
        [
            make_post(post_id, text)
            for post_id, text in enumerate([*texts, None, "", "@someone"])
        ],
    )


def make_ratings_df(spark, rows):
    return make_df(spark, schemas.RATED_POST, add_row_ids(rows))


def assert_nearly_optimal_ridge(weights_df, rated):
    samples = [
        (split_words(text), rating)
        for text, rating in rated
        if None not in (text, rating)
    ]
    doc_freqs = Counter(word for words, _ in samples for word in {"", *words})
    vocabulary = sorted(
        word for word, count in doc_freqs.items() if count >= 5 or not word
    )
    assert_rows_equal(
        weights_df.select("word", "ratings"),
        [(word, doc_freqs[word]) for word in vocabulary],
    )

    term_counts = [Counter(["", *words]) for words, _ in samples]
    design_matrix = np.array(
        [[counts[word] for word in vocabulary] for counts in term_counts], dtype=float
    )
    target = np.array([rating for _, rating in samples])
    penalty = np.diag([float(bool(word)) for word in vocabulary])

    def compute_loss(weights):
        return (
            (design_matrix @ weights - target) ** 2
        ).sum() + weights @ penalty @ weights

    optimal_weights = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ target
    )
    fitted_weights = np.array([row.weight for row in sorted(weights_df.collect())])
    assert compute_loss(fitted_weights) <= 1.02 * compute_loss(optimal_weights) + 1e-12


def clustering_cost(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_learned_word_scores_are_nearly_optimal(spark, any_capture):
    rated = [
        (row["text"], row["rating"]) for row in read_table(any_capture, "rated_posts")
    ]
    assert_nearly_optimal_ridge(learning.learn_word_scores(spark, any_capture), rated)


@pytest.mark.parametrize(
    "rated",
    [
        [("only", 4)],
        [("same words", 2)] * 6,
        [("a", 1), ("b", -3), ("", 5), (None, 1), ("c", None)],
        [("up up", 5)] * 40 + [("down", -5)] * 40,
    ],
    ids=["one row", "one rating", "no vocabulary", "perfect fit"],
)
def test_ridge_handles_degenerate_input(spark, rated):
    assert_nearly_optimal_ridge(
        RatingModel.fit(make_ratings_df(spark, rated)).weights, rated
    )


def test_ridge_handles_vocabulary_too_large_to_broadcast(spark, tiny_limits):
    rng = Random(2)
    texts = [" ".join(rng.choices(["up", "down", "so"], k=i % 6)) for i in range(60)]
    rated = [
        (text, text.count("up") - text.count("down") + rng.randrange(2))
        for text in texts
    ]
    rated.append(("rare", 3))
    assert_nearly_optimal_ridge(
        RatingModel.fit(make_ratings_df(spark, rated)).weights, rated
    )


def test_ridge_recovers_when_mllib_fails_to_converge_on_long_text(spark, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_DIRECTLY_SOLVED_WORDS", 0)
    monkeypatch.setattr(ridge, "MAX_MLLIB_ITERATIONS", 2)
    rated = [("up", 3), ("down so", -2), ("so", 0)] * 6 + [("up down so " * 5000, 1)]
    assert_nearly_optimal_ridge(
        RatingModel.fit(make_ratings_df(spark, rated)).weights, rated
    )


def test_ridge_handles_vocabulary_too_large_for_mllib(spark, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_MLLIB_WORDS", 10)
    monkeypatch.setattr(ridge.word_counts, "_WORDS_PER_SLICE", 8)
    monkeypatch.setattr(ridge, "LinearRegression", None)
    calls = []
    original_with_response = ridge._with_response
    monkeypatch.setattr(
        ridge,
        "_with_response",
        lambda *args: calls.append(1) or original_with_response(*args),
    )
    rng = Random(3)
    token_lists = [[rng.randrange(30) for _ in range(i % 7)] for i in range(300)]
    rated = [
        (" ".join(map(str, tokens)), sum(token % 3 - 1 for token in tokens))
        for tokens in token_lists
    ]
    rated += [("rare", 3), (None, 1), ("1 2", None)]
    assert_nearly_optimal_ridge(
        RatingModel.fit(make_ratings_df(spark, rated)).weights, rated
    )
    assert len(calls) == 1


def test_learned_word_list_has_integer_scores_within_rating_range(spark, tmp_path):
    rated = [("superb", 5)] * 50 + [("", -5)] * 50 + [("okay", -3)] * 50
    training.learn_word_list(make_ratings_df(spark, rated), str(tmp_path))
    lexicon_df = word_lists.read(spark, str(tmp_path))
    assert_rows_equal(lexicon_df.select("word", "score"), [("okay", 2), ("superb", 5)])


def test_classifier_beats_majority_class_baseline_on_held_out_ratings(
    spark, sample_capture, capsys
):
    predictions = learning.learn_mood_classifier(spark, sample_capture).collect()
    valid_rows = [
        row
        for row in read_table(sample_capture, "rated_posts")
        if None not in row.values()
    ]
    assert sorted(row[:2] for row in predictions) == sorted(
        (row["rating_id"], row["rating_id"] % 5 == 0) for row in valid_rows
    )
    majority_class = Counter(
        row.rated_mood for row in predictions if not row.held_out
    ).most_common(1)[0][0]
    held_out = [row for row in predictions if row.held_out]
    accuracy = fmean(row.predicted_mood == row.rated_mood for row in held_out)
    assert (
        accuracy >= fmean(row.rated_mood == majority_class for row in held_out) + 0.15
    )
    assert f"{accuracy:.1%}" in capsys.readouterr().out


def test_classifier_ignores_case_and_held_out_ratings_and_can_be_reloaded(
    spark, tmp_path
):
    rated = [(1, "yay", 3), (2, "YAY", 4), (3, "boo", -3), (4, "boo", -1)]
    rated += [(rating_id, "Yay", -5) for rating_id in range(5, 100, 5)]
    evaluation_df = training.train_mood_classifier(
        make_df(spark, schemas.RATED_POST, rated), str(tmp_path)
    )
    assert {
        row.predicted_mood for row in evaluation_df.filter("held_out").collect()
    } == {"positive"}
    predictions_df = MoodModel.load(spark, str(tmp_path)).predict(
        posts(spark, [make_post(1, "BOO!")])
    )
    assert predictions_df.first().predicted_mood == "negative"


def test_models_predict_neutral_without_valid_training_rows(spark):
    invalid_ratings_df = make_ratings_df(spark, [(None, 1), ("text", None)])
    posts_df = posts(spark, [make_post(1, None)])
    assert (
        MoodModel.fit(invalid_ratings_df).predict(posts_df).first().predicted_mood
        == "neutral"
    )
    assert (
        RatingModel.fit(invalid_ratings_df).predict(posts_df).first().predicted_rating
        == 0
    )


def test_streaming_predictions_match_sign_of_strong_sentiments(spark, sample_capture):
    scored_df = learning.stream_learned_scoring(spark, sample_capture)
    expected = run_sql(f"SELECT id, sentiment FROM {sql.SCORED_POSTS}", sample_capture)
    assert_rows_equal(
        scored_df.select("id", "sentiment"), collect_sorted_rows(expected)
    )
    rows = scored_df.collect()
    assert all(-5 <= row.predicted_rating <= 5 for row in rows)
    strong_sentiment_rows = [row for row in rows if abs(row.sentiment) >= 3]
    assert (
        fmean(row.sentiment * row.predicted_rating > 0 for row in strong_sentiment_rows)
        >= 0.8
    )


def test_propagation_matches_brute_force(spark, any_capture):
    entries = sorted(
        read_table(any_capture, "lexicon"), key=lambda entry: entry["line_no"]
    )
    seed_scores = {entry["word"]: entry["score"] for entry in entries}
    word_sets = [
        set(split_words(row["text"])) for row in read_table(any_capture, "posts")
    ]
    scores = dict(seed_scores)
    for _ in range(10):
        post_means_by_word = defaultdict(list)
        for words in filter(None, word_sets):
            post_mean = fmean(scores.get(word, 0) for word in words)
            for word in words - seed_scores.keys():
                post_means_by_word[word].append(post_mean)
        scores = seed_scores | {
            word: fmean(means) for word, means in post_means_by_word.items()
        }
    assert_rows_equal(
        learning.word_score_propagation(spark, any_capture),
        [
            (word, len(means), scores[word])
            for word, means in post_means_by_word.items()
            if len(means) >= 5
        ],
    )


def test_city_clustering_cost_is_close_to_reference_kmeans(spark, any_capture):
    query = f"""
        SELECT state_code, city, count(*), avg((sentiment < 0)::INT), avg((sentiment > 0)::INT)
        FROM {sql.SCORED_POSTS} WHERE '' NOT IN (state_code, city)
        GROUP BY ALL HAVING count(*) >= 3"""
    cities_df = city_mood_clusters(spark, any_capture)
    assert_rows_equal(
        cities_df.drop("cluster_no"), collect_sorted_rows(run_sql(query, any_capture))
    )
    rows = cities_df.select("negative_share", "positive_share", "cluster_no").collect()
    points = np.array(rows)[:, :2]
    labels = np.array(rows)[:, 2]
    assert set(labels) == set(range(5))
    assert len(set(rows)) == len({row[:2] for row in rows})

    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(20):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [
                    points[assignments == label].mean(axis=0)
                    for label in set(assignments)
                ]
            )
        costs.append(clustering_cost(points, assignments))
    assert clustering_cost(points, labels) <= 1.1 * min(costs)


@pytest.mark.parametrize(
    "values", [[0.5], [0, 1], [0, 1e-6, 1e-4, 1e-2, 1], [0, 1, 2, 4, 8, 9.5]]
)
def test_clustering_is_optimal_for_few_distinct_points(spark, values):
    points_df = make_df(
        spark, "point array<double>, weight double", [([x], 1.0) for x in values] * 3
    )
    clustered_rows = kmeans.assign_clusters(points_df, 5).collect()
    labels = np.array([row.cluster_no for row in clustered_rows])
    assert set(labels) == set(range(min(5, len(values))))
    assignments = product(range(5), repeat=len(values))
    min_cost = 3 * min(
        clustering_cost(np.array(values), np.array(assignment))
        for assignment in assignments
    )
    points = np.array([row.point for row in clustered_rows])
    assert clustering_cost(points, labels) == pytest.approx(min_cost, abs=1e-20)


def test_topic_model_recovers_synthetic_topics(themed_posts, scorer):
    topics_df = topics.summarize_topic_emotion(
        scorer.per_post(themed_posts), count=3, words=7
    )
    assert_rows_equal(
        topics_df.select(F.sort_array("top_words"), "posts", "sentiment_score"),
        [
            (sorted(["good", *TOPIC_WORDS["good"]]), 150, 3.0),
            (sorted(["grim", *TOPIC_WORDS["grim"]]), 150, -2.0),
            (sorted(["meh", *TOPIC_WORDS["meh"]]), 150, 0.0),
            ([], 3, 0.0),
        ],
    )


def test_topic_totals_include_every_post(spark, any_capture):
    totals_df = (
        learning.post_topic_emotion(spark, any_capture)
        .groupBy()
        .sum("posts", "sentiment")
    )
    query = f"SELECT count(*), sum(sentiment) FROM {sql.SCORED_POSTS}"
    assert_rows_equal(totals_df, collect_sorted_rows(run_sql(query, any_capture)))


def test_suggestions_are_nearest_neighbors_from_same_topic(spark, themed_posts):
    topic_by_seed = {"striker": "good", "storm": "grim", "oven": "meh"}
    seeds_df = make_df(
        spark,
        "source string, word string",
        product(["list"], [*topic_by_seed, "unseen"]),
    )
    vectors_df = word_vectors.train_word_vectors(themed_posts)
    vectors = {row.word: np.array(row.vector) for row in vectors_df.collect()}
    actual = defaultdict(list)
    for row in (
        suggestions.suggest_words(vectors_df, seeds_df, count=3)
        .orderBy("rank_no")
        .collect()
    ):
        actual[row.word, row.kind].append(row.suggestion)

    assert actual.pop(("striker", "spelling")) == ["strikaaar"]
    assert set(actual) == {(seed, "usage") for seed in topic_by_seed}
    for seed, topic in topic_by_seed.items():
        neighbors = sorted(
            vectors.keys() - topic_by_seed,
            key=lambda word: -vectors[word] @ vectors[seed],
        )
        assert actual[seed, "usage"] == neighbors[:3]
        assert set(neighbors[:3]) <= {topic, *TOPIC_WORDS[topic]}


def test_short_and_rare_words_get_spelling_suggestions_unless_context_differs(
    spark, themed_posts
):
    rng = Random(1)
    topic_by_word = {"texas": "good", "texs": "good", "texan": "meh"}
    texts = [
        " ".join([word, *rng.sample(TOPIC_WORDS[topic], 3), f"filler{i}"])
        for word, topic in topic_by_word.items()
        for i in range(40)
    ]
    posts_df = posts(
        spark,
        [make_post(0, text) for text in [*texts, "texaaas", "unseeen", "x" * 50_000]],
    )
    seeds_df = make_df(
        spark, "source string, word string", [("keyword", "texas"), ("list", "unseen")]
    )
    suggestions_df = suggestions.suggest_words(
        word_vectors.train_word_vectors(themed_posts.union(posts_df)), seeds_df
    )
    assert_rows_equal(
        suggestions_df.filter("kind = 'spelling'").select("word", "suggestion"),
        [("texas", "texaaas"), ("texas", "texs"), ("unseen", "unseeen")],
    )


def test_bucketed_neighbor_search_has_high_recall_on_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24)).repeat(100, axis=0) + rng.normal(
        0, 0.5, (4_000, 24)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = make_df(spark, "word string, vector array<double>", rows)
    seeds = range(0, 4_000, 50)
    seeds_df = make_df(
        spark, "source string, word string", [("list", str(seed)) for seed in seeds]
    )
    actual = (
        suggestions.suggest_words(vectors_df, seeds_df)
        .filter("kind = 'usage'")
        .collect()
    )
    similarities = vectors @ vectors.T
    similarities[:, seeds] = -1
    exact_neighbors = {
        (seed, neighbor)
        for seed in seeds
        for neighbor in np.argsort(similarities[seed])[-5:]
    }
    assert (
        fmean((int(row.word), int(row.suggestion)) in exact_neighbors for row in actual)
        >= 0.9
    )
    assert len(actual) == len(exact_neighbors)


def test_suggests_only_new_words_for_known_words(spark, sample_capture):
    known_words = {entry["word"] for entry in read_table(sample_capture, "lexicon")}
    known_words |= {
        (term["keyword"] or "").lower()
        for term in read_table(sample_capture, "track_terms")
    }
    rows = learning.similar_word_suggestions(spark, sample_capture).collect()
    assert {row.source for row in rows} == {"keyword", "word_list"}
    assert all(
        row.word in known_words and row.suggestion not in known_words for row in rows
    )


def test_held_out_lexicon_words_are_suggested_for_seeds_with_same_sign(
    spark, sample_capture
):
    capture = Capture(spark, sample_capture)
    lexicon_df = lexicon.resolve_entries(capture.table("lexicon"))
    scores = dict(lexicon_df.select("word", "score").collect())
    seeds_df = lexicon_df.filter("xxhash64(word) > 0").withColumn(
        "source", F.lit("list")
    )
    rows = suggestions.suggest_words(
        word_vectors.train_word_vectors(capture.table("posts"), seeds_df), seeds_df
    ).collect()
    held_out = [
        row for row in rows if row.kind == "usage" and scores.get(row.suggestion)
    ]
    assert len(held_out) >= 20
    assert (
        fmean(scores[row.word] * scores[row.suggestion] > 0 for row in held_out) >= 0.8
    )
