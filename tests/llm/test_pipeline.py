"""Tests for the document-to-sequence pipeline. Injected noise and the address are synthetic."""

from collections import defaultdict

import pytest

import corpus_pipeline
from moodwire import workspace
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, add_extra_columns


def iter_stage_results(spark, docs, corpus):
    for _, stage in corpus_pipeline.STAGES:
        docs = workspace.materialize(stage(spark, docs, corpus))
        yield docs


@pytest.fixture(scope="module")
def clean(texts, quality):
    """Return high-quality, single-line texts with low word overlap and no PII."""
    good_texts = (
        " ".join(text.split())
        for doc_id, text in texts.items()
        if quality.get(doc_id) == 1
    )
    candidates = (
        text
        for text in good_texts
        if len(text) > 1_000 and not any(map(str.isdigit, text))
    )
    selected = []
    for text in candidates:
        words = set(text.split())
        if all(
            2 * len(words.intersection(other.split())) < len(words)
            for other in selected
        ):
            selected.append(text)
    return selected[:20]


def test_each_stage_changes_only_its_target_documents(spark, corpus, clean):
    cases = {n: f"{text}\nSite footer" for n, text in enumerate(clean[:18])}
    cases[20] = "### ".join(clean[0].split())
    cases[21] = f"{clean[18]} jo@example.org"
    duplicates = {
        **dict.fromkeys(range(30, 40), clean[19]),
        40: clean[19].replace(" ", "  ", 9),
    }
    expected = cases | duplicates
    docs = documents(spark, expected.items())
    filtered, without_boilerplate, deduplicated, redacted, pieces = iter_stage_results(
        spark, docs, corpus
    )

    def assert_matches_expected(result):
        assert_rows_equal(result, documents(spark, expected.items()).collect())

    del expected[20]
    assert_matches_expected(filtered)
    expected.update(enumerate(clean[:18]))
    assert_matches_expected(without_boilerplate)
    expected = {doc_id: text for doc_id, text in expected.items() if doc_id <= 30}
    assert_matches_expected(deduplicated)
    expected[21] = f"{clean[18]} <EMAIL>"
    assert_matches_expected(redacted)
    assert_rows_equal(
        pieces.filter("start = 0").select("doc_id"), [[doc_id] for doc_id in expected]
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, corpus, rows):
    docs = add_extra_columns(
        documents(spark, rows), "score", "quality", "fingerprint", "pii", "ids"
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = stage(spark, docs, corpus)
        assert result.dtypes == docs.dtypes
        assert bool(result.collect()) == bool(rows)
    assert pack(spark, docs, corpus).filter("start = 0").count() == len(rows)


def test_pipeline_packs_most_good_documents_without_duplicates(spark, corpus, quality):
    tokens_by_doc = defaultdict(bytes)
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += piece.ids
    packed_ids = set(tokens_by_doc)
    assert len(set(tokens_by_doc.values())) == len(packed_ids)
    good_ids, bad_ids = (
        {i for i, label in quality.items() if label == target} for target in (1, 0)
    )
    assert len(good_ids & packed_ids) > 0.8 * len(good_ids) and len(
        bad_ids & packed_ids
    ) < 0.1 * len(bad_ids)


def test_failed_job_resumes_after_last_completed_stage(
    spark, corpus, texts, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition):
        return lambda spark, docs, corpus: docs.filter(condition)

    even_stage = make_filter_stage("doc_id % 2 = 0")
    failing_stage = make_filter_stage("assert_true(doc_id < 0, 'stopped') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", even_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([corpus, str(tmp_path)])
    assert not (tmp_path / "second").exists()

    retry_stages = [
        ("first", failing_stage),
        ("second", make_filter_stage("doc_id % 3 = 0")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", retry_stages)
    corpus_pipeline.main([corpus, str(tmp_path)])
    first_count, second_count = (
        sum(doc_id % divisor == 0 for doc_id in texts) for divisor in (2, 6)
    )
    assert (
        capsys.readouterr().out
        == f"first: {first_count} rows\nsecond: {second_count} rows\n"
    )
