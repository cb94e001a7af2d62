"""Test the per-document cost of searching the stored index."""

from itertools import product

import pytest

from moodwire.functions.text import has_any_word
from moodwire.sources.search_index import TableIndex, TermQuery, search
from tests.builders import make_df, make_post, posts, split_words
from tests.comparison import assert_rows_equal


def test_search_after_load_evaluates_predicate_once_per_document(
    spark, tmp_path, capsys
):
    index = TableIndex(spark, str(tmp_path))
    rows = [
        make_post(1, "Huh?"),
        make_post(2, "uhuh"),
        make_post(3, None),
        make_post(4, "huh", city=None),
    ]
    index.load(posts(spark, rows))
    matches_df = search(index, TermQuery("text", "huh"))
    matches_df.explain()
    plan_above_scan, _, _ = capsys.readouterr().out.partition("FileScan")
    assert plan_above_scan.count("RLIKE") == 1
    assert_rows_equal(matches_df.select("id"), [("1",)])


@pytest.mark.parametrize("keywords", [["huh"], ["h"], ["huh", "u"]])
def test_keywords_match_whole_words_in_all_short_texts(spark, keywords):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("Hu_ é😀", repeat=length)
    ]
    matches_df = make_df(spark, "text string", zip(texts)).filter(
        has_any_word("text", keywords)
    )
    assert_rows_equal(
        matches_df,
        [(text,) for text in texts if set(keywords) & set(split_words(text))],
    )
