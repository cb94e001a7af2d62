"""Test scoring and ranking against hand-computed and brute-force results."""

import pytest

from moodwire.functions.text import extract_words
from moodwire.operators import filters, lookup, phrases, report
from moodwire.operators.scoring import Scorer
from moodwire.plans.scoring import phrase_aware_scoring
from tests import builders
from tests.builders import make_post, posts, read_table, split_words
from tests.comparison import assert_rows_equal

# (text, sentiment, passion, pooled sentiment or None if pooled mode drops the post)
SCORING_CASES = [
    ("good good good", 9, 9, 9),
    ("good bad", 0, 6, 0),
    ("#GOOD!!", 3, 3, 3),
    ("not good", 3, 3, 3),
    ("good-ish w00t", 7, 7, 7),
    ("meh", 0, 0, 0),
    ("twice", -1, 1, 4),
    ("café Loud padded good_day", 0, 0, None),
    ("!!!", 0, 0, None),
    (None, 0, 0, None),
    ("x " * 50_000 + "grim", -2, 2, -2),
]


@pytest.fixture
def examples(spark):
    return posts(
        spark,
        [make_post(post_id, case[0]) for post_id, case in enumerate(SCORING_CASES)],
    )


def test_extract_words_returns_lowercase_ascii_tokens(spark):
    words_df = posts(
        spark, [make_post(1, "It's #Ok_2 naïve \u212a\U0001f335x")]
    ).select(extract_words())
    assert words_df.first()[0] == ["it", "s", "ok_2", "na", "ve", "k", "x"]


def test_per_post_and_pooled_modes_match_expected_scores(spark, examples, any_limits):
    scorer = Scorer(builders.make_lexicon_df(spark, builders.WORD_LIST))
    assert_rows_equal(
        scorer.per_post(examples).select("text", "sentiment", "passion"),
        [case[:3] for case in SCORING_CASES],
    )
    assert_rows_equal(
        scorer.pooled(examples).select("text", "sentiment"),
        [
            (text, pooled_score)
            for text, _, _, pooled_score in SCORING_CASES
            if pooled_score is not None
        ],
    )


def test_only_pooled_mode_sums_scores_across_duplicate_ids(spark, scorer):
    duplicates_df = posts(
        spark, [make_post(1, "good"), make_post(1, "good"), make_post(1, "nothing")]
    )
    assert_rows_equal(
        scorer.per_post(duplicates_df).select("sentiment"), [(3,), (3,), (0,)]
    )
    assert_rows_equal(scorer.pooled(duplicates_df).select("sentiment"), [(6,)] * 3)


def test_extreme_scores_do_not_overflow(spark):
    scorer = Scorer(builders.make_lexicon_df(spark, [("low", -(2**31))]))
    scored_df = scorer.per_post(posts(spark, [make_post(1, "low low")]))
    assert_rows_equal(scored_df.select("sentiment", "passion"), [(-(2**32), 2**32)])


@pytest.mark.parametrize("listed", [["a" * 5000], [f"w{i}" for i in range(12_000)]])
@pytest.mark.parametrize("limit, is_inline", [(4000, False), (10**6, True)])
def test_large_lexicons_respect_inline_limit_without_truncation(
    spark, monkeypatch, listed, limit, is_inline
):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", limit)
    scorer = Scorer(builders.make_lexicon_df(spark, [(word, 1) for word in listed]))
    assert scorer.is_inline == is_inline
    scored_df = scorer.per_post(posts(spark, [make_post(1, " ".join(listed))]))
    assert scored_df.first().sentiment == len(listed)


@pytest.mark.parametrize(
    "keywords, kept",
    [
        (["Texas", "merica"], "1 3"),
        ([], "1 2 3 4 5"),
        (["#texas", "a b", "", "t.xas"], ""),
    ],
)
def test_keywords_match_whole_words(spark, keywords, kept):
    texts = ["#TEXAS!", "American", "'merica", "texas_two", None]
    posts_df = posts(
        spark, [make_post(post_id, text) for post_id, text in enumerate(texts, 1)]
    )
    assert_rows_equal(
        filters.filter_by_keywords(posts_df, keywords).select("id"), zip(kept.split())
    )


def test_report_breaks_ties_by_string_id_and_counts_unscored_posts(spark, scorer):
    rows = [
        make_post(2, "good"),
        make_post(10, "good"),
        make_post(3, "hello"),
        make_post(4, "bad", state_code=""),
    ]
    rankings_df = report.build_report(
        posts(spark, rows), scorer, "pooled", state_count=1, post_count=2
    )
    assert_rows_equal(
        rankings_df.select("section", "rank_no", "item", "score"),
        [
            ("states_by_passion", 1, "", 3.0),
            ("states_by_sentiment", 1, "TX", 2.0),
            ("top_passionate", 1, "10", 3.0),
            ("top_passionate", 2, "2", 3.0),
            ("top_positive", 1, "10", 3.0),
            ("top_positive", 2, "2", 3.0),
            ("top_negative", 1, "4", -3.0),
            ("top_negative", 2, "10", 3.0),
        ],
    )


def test_unknown_mode_is_rejected(examples, scorer):
    with pytest.raises(ValueError, match="mode"):
        report.build_report(examples, scorer, "easy")


def test_phrase_scoring_uses_longest_non_overlapping_matches(spark, any_limits):
    expected = {
        "Not good, good": (1, 5, 1),
        "not good at all": (-5, 5, 1),
        "not good at": (-2, 2, 1),
        "so so so": (-1, 1, 1),
        "LOUD not": (2, 2, 0),
        None: (0, 0, 0),
    }
    scored_df = phrases.score_with_phrases(
        posts(spark, [make_post(1, text) for text in expected]),
        builders.make_lexicon_df(spark, builders.WORD_LIST),
    )
    assert_rows_equal(
        scored_df.select("text", "sentiment", "passion", "phrases"),
        [(text, *scores) for text, scores in expected.items()],
    )


def test_phrase_scoring_matches_brute_force(spark, any_capture):
    entries = sorted(
        read_table(any_capture, "lexicon"), key=lambda entry: entry["line_no"]
    )
    scores = {tuple(split_words(entry["word"])): entry["score"] for entry in entries}
    max_phrase_length = max(map(len, scores))
    expected = []
    for row in read_table(any_capture, "posts"):
        remaining_words, matches = split_words(row["text"]), []
        while remaining_words:
            prefixes = (
                tuple(remaining_words[:length])
                for length in range(max_phrase_length, 0, -1)
            )
            match = next((prefix for prefix in prefixes if prefix in scores), None)
            matches += [match] if match else []
            remaining_words = remaining_words[len(match or "x") :]
        match_scores = [scores[match] for match in matches]
        phrase_count = sum(len(match) > 1 for match in matches)
        expected.append(
            (row["id"], sum(match_scores), sum(map(abs, match_scores)), phrase_count)
        )
    assert_rows_equal(phrase_aware_scoring(spark, any_capture), expected)
