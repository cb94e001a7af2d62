"""Tests for boilerplate removal based on per-site line frequency."""

from moodwire.llm import boilerplate, queries
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    assert_equals_sql,
    documents,
    make_edge_case_rows,
    add_extra_columns,
)


def test_query_matches_reference_sql(spark, corpus):
    result = queries.without_boilerplate(spark, corpus)
    assert_equals_sql(result, queries.WITHOUT_BOILERPLATE_SQL, corpus, "documents")
    assert not result.filter("n_dropped_lines > 0").isEmpty()


def test_line_frequency_is_computed_per_host(spark, any_limits):
    pages = [
        ("shop", "Menu\none\n\n  Menu \r\nhalf", "one\n\nhalf", 2),
        ("shop", "two\n\nMenu\nhalf", "two\n\nhalf", 1),
        ("shop", "Menu", "", 1),
        ("shop", None, None, 0),
        ("blog", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 0),
        ("blog", "", "", 0),
        ("tiny", "alone", "alone", 0),
        (None, "Footer\na\n", "a\n", 1),
        (None, "Footer\nb", "b", 1),
    ]
    docs = documents(spark, [(None, text, host) for host, text, *_ in pages])
    docs = add_extra_columns(
        docs, "site", "line", "frequent", "_site", "_verdict", "dropped"
    )
    result = boilerplate.drop_frequent_lines(
        docs, "source", 0.5, 2, count_column="dropped"
    )
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("source", "text", "n_chars", "dropped", "_site"),
        [
            (host, t, None if t is None else len(t), n, "mine")
            for host, _, t, n in pages
        ],
    )


def test_count_copies_once_counts_duplicates_as_one_page(spark):
    duplicates = [(0, "story\nFooter", "https://WWW.example.org/a")] * 6
    unique_pages = [
        (n, f"page {n}\nFooter", f"http://example.org/{n}") for n in range(1, 5)
    ]
    docs = documents(spark, duplicates + unique_pages)
    host = boilerplate.extract_host("source")
    expected_unique = [(f"page {n}",) for n in range(1, 5)]
    assert_rows_equal(
        boilerplate.drop_frequent_lines(docs, host).select("text"),
        [("",)] * 6 + expected_unique,
    )
    result = boilerplate.drop_frequent_lines(docs, host, count_copies_once=True)
    assert_rows_equal(result.select("text"), [("story",)] * 6 + expected_unique)


def test_preserves_edge_case_rows_and_cleans_page_with_many_lines(spark):
    numbers = [str(n) for n in range(100_000)]
    site_pages = [
        (99, "\nad\n".join(numbers), "x"),
        *((n, "ad", "x") for n in range(100, 105)),
    ]
    result = boilerplate.drop_frequent_lines(
        documents(spark, [*make_edge_case_rows(), *site_pages])
    )
    cleaned = [(99, "\n".join(numbers)), *((n, "") for n in range(100, 105))]
    assert_rows_equal(
        result.select("doc_id", "text"), [*make_edge_case_rows(), *cleaned]
    )
    assert boilerplate.drop_frequent_lines(documents(spark, [])).isEmpty()


def test_cleans_site_with_many_boilerplate_lines(spark):
    menu = "\n".join(map(str, range(50_000)))
    docs = documents(spark, [(n, f"{menu}\npage {n}\n{menu}") for n in range(5)])
    cleaned = boilerplate.drop_frequent_lines(docs).select("doc_id", "text")
    assert_rows_equal(cleaned, [(n, f"page {n}") for n in range(5)])
