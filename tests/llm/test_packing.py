"""Tests for Hilbert curve ordering and sequence packing of documents in that order."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodwire.llm import curve, packing, queries
from tests.comparison import assert_rows_equal, sort_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)


@pytest.fixture(scope="module")
def word_tokenizer():
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


def encode_with_reference_tokenizer(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def validate_and_order_pieces(pieces, sequence_length):
    """Assert that the pieces fill their sequences contiguously and return them sorted."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (6, 2), (5, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = curve.compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_packs_every_token_exactly_once(spark, corpus, texts, word_tokenizer):
    expected = dict(
        zip(texts, encode_with_reference_tokenizer(word_tokenizer, texts.values()))
    )
    packed_counts = defaultdict(int)
    for piece in validate_and_order_pieces(
        queries.packed_pieces(spark, corpus).collect(), 2048
    ):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_can_be_reconstructed_from_pieces(spark, name):
    tokenizer_path = queries.tokenizer_file(name)
    docs = add_extra_columns(
        documents(spark, make_edge_case_rows()),
        "key",
        "ids",
        "size",
        "range",
        "encoded",
    )
    rebuilt = []
    for piece in validate_and_order_pieces(
        packing.pack_documents(docs, tokenizer_path, 1, 100).collect(), 100
    ):
        if piece.start == 0:
            rebuilt.append((piece.doc_id, []))
        rebuilt[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    doc_ids, texts = zip(*make_edge_case_rows())
    assert sort_rows(rebuilt) == sort_rows(
        zip(
            doc_ids,
            encode_with_reference_tokenizer(tokenizer_path, (t or "" for t in texts)),
        )
    )
    assert packing.pack_documents(documents(spark, []), tokenizer_path, 1).isEmpty()


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, word_tokenizer
):
    topics = ["ka lo mi", "ren tas vu", "pel dor ni", "sha ung th", "zy xo qi"]
    docs = documents(
        spark, [(n, generate_text(n, 200, topics[n % 5].split())) for n in range(300)]
    )
    pieces = validate_and_order_pieces(
        packing.pack_documents(docs, word_tokenizer, 1).collect(), 2048
    )
    topic_order = [piece.doc_id % 5 for piece in pieces if piece.start == 0]
    assert np.mean(np.diff(topic_order) == 0) > 0.8
    assert_rows_equal(
        packing.pack_documents(docs.repartition(3), word_tokenizer, 1, 2048, 9_000),
        pieces,
    )


def test_duplicate_texts_do_not_skew_partitions(spark, word_tokenizer):
    pieces = packing.pack_documents(
        documents(spark, [(n, "same") for n in range(4_000)]), word_tokenizer, 1
    )
    assert (
        max(
            count
            for _, count in pieces.groupBy(F.spark_partition_id()).count().collect()
        )
        < 900
    )


@pytest.mark.parametrize("words, lengths", [(11, [8, 4]), (12, [8, 8])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, word_tokenizer, words, lengths
):
    pieces = packing.pack_documents(
        documents(spark, [(5, "a " * words)]), word_tokenizer, 1, 8
    )
    sequences = (
        packing.assemble_sequences(pieces, 7, 8).orderBy("sequence_id").collect()
    )
    ids = [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences]
    assert list(map(len, ids)) == lengths
    [expected] = encode_with_reference_tokenizer(word_tokenizer, ["a " * words])
    assert sum(ids, []) == expected + [7] * (sum(lengths) - len(expected))
    assert sequences[1][2:] == (words - 7, [5], [words - 7])


def test_range_partitions_balance_tokens_when_long_documents_are_adjacent(spark):
    sizes = spark.range(20_000).selectExpr(
        "id AS key", "if(id < 500, 4000L, 10L) AS size"
    )
    _, token_counts = packing.compute_range_partitions(sizes, tokens_per_range=200_000)
    assert token_counts.sum() == 500 * 4_000 + 19_500 * 10
    assert token_counts.max() < 300_000
