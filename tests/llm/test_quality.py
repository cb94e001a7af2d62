"""Tests for text statistics, boosted trees and the rule ensemble."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.llm import (
    lasso,
    quality_classifier,
    quality_rules,
    queries,
    text_statistics,
    trees,
)
from moodwire.llm.text_statistics import FEATURES
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    add_extra_columns,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABEL_SCHEMA = "doc_id bigint, quality int"
WORD = re.compile(r"[^ \t-\r]+")


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_base_metrics(doc_id, text):
    counts = plain_counts(text or "")
    return doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0]


def generate_labelled_features(num_rows, seed):
    """Return random features, rule-based ground truth and labels with 3% noise."""
    rng = np.random.default_rng(seed)
    x = rng.random((num_rows, len(FEATURES)))
    is_good = ~((x[:, 1] > 0.6) & (x[:, 4] < 0.4) | (x[:, 7] > 0.9))
    return x, is_good, (is_good ^ (rng.random(num_rows) < 0.03)).astype(float)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aab#é😀  \n\n\t\r\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5
    )
)
@example(["a b", "c a b", "c", "a b c"])
@example(["a a a a", "", "a a a"])
@example(["a b c " * 70, "a " * 101])
def test_batch_counts_match_per_text_brute_force(batch):
    counts = text_statistics.count(pa.array(batch))
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == list(
        map(plain_counts, batch)
    )
    word_frequencies = [Counter(WORD.findall(text)).values() for text in batch]
    distinct_window_words = [
        {(i // 100, word) for i, word in enumerate(WORD.findall(text))}
        for text in batch
    ]
    assert counts["n_fresh_words"].tolist() == list(map(len, distinct_window_words))
    assert counts["n_top_word"].tolist() == [
        max(freqs, default=0) for freqs in word_frequencies
    ]


def test_flat_trees_generalise_and_match_reference_traversal():
    x, _, labels = generate_labelled_features(4_000, 0)
    forest = trees.fit(x, labels, [0] * x.shape[1])
    x_test, is_good, _ = generate_labelled_features(2_000, 1)
    assert np.mean((forest.probability(x_test) > 0.5) == is_good) > 0.98

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            goes_left = row[forest.feature[node]] <= forest.threshold[node]
            node = (forest.left if goes_left else forest.right)[node]
        return forest.value[node]

    leaf_sums = np.array(
        [sum(get_leaf_value(row, root) for root in forest.roots) for row in x_test[:50]]
    )
    assert forest.probability(x_test[:50]) == pytest.approx(
        trees.sigmoid(forest.intercept + leaf_sums)
    )


@pytest.mark.parametrize("direction", [-1, 0, 1])
def test_monotonic_constraints_hold_with_non_monotonic_labels(direction):
    x = np.random.default_rng(0).random((3_000, 3))
    labels = (np.sin(12 * x[:, 0]) + x[:, 1] > 0.5).astype(float)
    forest = trees.fit(x, labels, [direction, 0, 0])
    probabilities = [
        forest.probability(np.c_[np.full(200, v), x[:200, 1:]])
        for v in np.linspace(0, 1, 60)
    ]
    signs = set(np.sign(np.diff(probabilities, axis=0).round(12)).flat) - {0}
    assert signs == ({direction} if direction else {-1, 1})


def test_lasso_converges_to_sparse_optimum():
    x, _, labels = generate_labelled_features(3_000, 2)
    inputs = np.c_[x > 0.5, x[:, 7] > 0.9, x[:, 7] > 0.9]
    penalty = 0.01
    intercept, weights = lasso.fit(inputs, labels, penalty)
    errors = trees.sigmoid(intercept + inputs @ weights) - labels
    gradient = errors @ inputs / len(labels)
    is_nonzero = weights != 0
    assert errors.mean() == pytest.approx(0, abs=1e-3)
    assert gradient[is_nonzero] == pytest.approx(
        -penalty * np.sign(weights[is_nonzero]), rel=0.05
    )
    assert np.abs(gradient).max() < 1.05 * penalty and is_nonzero.sum() <= 5


def test_compiled_sparse_ensemble_recovers_ground_truth_rules(spark):
    x, _, labels = generate_labelled_features(4_000, 0)
    model = quality_classifier.fit(x, labels)
    assert (
        2
        <= len(quality_classifier.fit(x, labels, penalty=0.02).weights)
        < len(model.weights)
    )
    assert re.search(r"word_length > 0\.(6|59)", str(model))
    x_test, is_good, _ = generate_labelled_features(1_000, 1)
    test_df = make_df(
        spark, x_test.tolist(), ", ".join(f"{name} double" for name in FEATURES)
    )
    scores = (
        test_df.select(model.compile(F.struct(*FEATURES)))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert np.mean((scores >= 0.7) == is_good) > 0.98


def test_rules_query_matches_reference_counts_and_keeps_good_documents(
    spark, corpus, texts, quality
):
    result = queries.quality_verdicts(spark, corpus).toArrow()
    assert_rows_equal(
        result.select(range(7)), (reference_base_metrics(*row) for row in texts.items())
    )
    rows = result.to_pylist()
    assert not any(row["kept"] for row in rows if row["base_failed"])
    eval_rows = [
        row for row in rows if not row["base_failed"] and row["doc_id"] in quality
    ]
    assert np.mean([row["kept"] == quality[row["doc_id"]] for row in eval_rows]) > 0.95


def test_trees_are_accurate_on_held_out_documents(spark, corpus, quality):
    docs, labels = (
        queries.table(spark, corpus, name) for name in ("documents", "labels")
    )
    forest = quality_rules.train(docs, labels.filter("doc_id % 3 > 0"))
    held_out = quality_rules.assess(docs.filter("doc_id % 3 = 0"), forest).join(
        labels, "doc_id"
    )
    accuracy = F.avg(
        ((F.col("tree_score") >= 0.5) == (F.col("quality") == 1)).cast("int")
    )
    assert (
        min(recall for _, recall in held_out.groupBy("quality").agg(accuracy).collect())
        > 0.85
    )


def test_classifier_query_is_accurate_on_held_out_labels(spark, corpus, texts, quality):
    rows = queries.quality_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.85


def test_keeps_good_documents_regardless_of_length(spark, corpus, texts, quality):
    good_texts = list(
        dict.fromkeys(
            text for doc_id, text in texts.items() if quality.get(doc_id) == 1
        )
    )
    long_docs = documents(
        spark,
        [
            (count, "\n".join(good_texts[:count]))
            for count in (20, 100, len(good_texts))
        ],
    )
    assert (
        quality_classifier.filter_by_quality(
            long_docs, queries.train_classifier(spark, corpus)
        ).count()
        == 3
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = queries.table(spark, corpus, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        queries.table(spark, corpus, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.train_classifier(spark, str(tmp_path)) == queries.train_classifier(
        spark, corpus
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(n % 20, generate_text(n, 10 + n % 20)) for n in range(60)]
    )
    label_rows = [(n, 1) for n in range(2, 500)] + [
        (0, None),
        (1, 7),
        (None, 0),
        (2, 0),
    ]
    docs = add_extra_columns(docs, "quality", "features")
    labels = make_df(spark, label_rows, LABEL_SCHEMA)
    features, targets = text_statistics.sample_training_data(docs, labels)
    assert set(zip(features[:, 0], targets)) == {(10 + n, n > 2) for n in range(2, 20)}
    assert text_statistics.sample_training_data(docs, labels, 5)[0].shape == (
        5,
        len(FEATURES),
    )


@pytest.mark.parametrize("known", [[], [(3, 1), (4, 1)]])
def test_handles_edge_case_rows_with_empty_or_single_class_labels(spark, known):
    docs = add_extra_columns(
        documents(spark, make_edge_case_rows()), "kept", "score", "_score", "_measured"
    )
    labels = make_df(spark, known, LABEL_SCHEMA)
    empty_docs = documents(spark, [])
    forest = quality_rules.train(docs, labels)
    model = quality_classifier.train(docs, labels)

    assessed = quality_rules.assess(docs, forest)
    assert_rows_equal(
        assessed.select(
            "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "_measured"
        ),
        [
            (*metrics, not metrics[-1], "mine")
            for metrics in (
                reference_base_metrics(*row) for row in make_edge_case_rows()
            )
        ],
    )
    filtered = quality_classifier.filter_by_quality(docs, model)
    assert_rows_equal(
        filtered, [row for row in docs.collect() if WORD.search(row.text or "")]
    )
    assert quality_classifier.score(docs.filter("doc_id = 0"), model).first().score == 0
    for result in (assessed.filter("kept"), filtered):
        assert get_physical_plan(result).count(
            "ArrowEvalPython"
        ) == 1 and "Exchange" not in get_physical_plan(result)
    assert quality_classifier.score(
        quality_rules.assess(empty_docs, forest), model
    ).isEmpty()
