"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
import sys
import unicodedata
from functools import cache
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import queries, word_cache
from moodwire.llm.byte_bpe import SPLIT_PATTERN, BytePairTokenizer
from moodwire.llm.prefix_table import PrefixTable, Vocabulary
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    add_extra_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *"  \n\t\r.,'!aeSt1éèàß中😀\xa0\x85 　\x1c",
    "'s",
    "'ll",
    "the",
    "ing",
]


@cache
def vocabulary():
    return Vocabulary.read(queries.tokenizer_file(queries.BYTE_VOCABULARY))


@cache
def library(own, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in own.tokens.items()}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer(spark, vocabulary())


text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@settings(deadline=None)
@given(text_strategy | st.text() | st.text("a.- ", max_size=150), st.integers(0, 60))
def test_prefix_table_encodes_every_prefix_after_append(text, split_offset):
    table = PrefixTable(vocabulary(), text.encode()[:split_offset])
    table.append(text.encode()[split_offset:])
    for end in range(len(text) + 1):
        assert table.ids(len(text[:end].encode())) == library(vocabulary(), "(?s).+")(
            text[:end]
        )


def test_prefix_table_replace_is_incremental_and_matches_rebuild():
    rng = random.Random(0)
    data = bytearray(generate_text(0, 400).replace(" ", "").encode() + b"a" * 100)
    table = PrefixTable(vocabulary(), data)
    for _ in range(100):
        start = rng.randint(0, len(data))
        end = min(len(data), start + rng.randint(0, 5))
        replacement = rng.choice([b"", b"a", b"ther\xff"])
        data[start:end] = replacement
        assert table.replace(start, end, replacement) < 200
        assert table.ids() == PrefixTable(vocabulary(), data).ids()


def test_vocabulary_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary({**SINGLE_BYTES, b"abc": 256})
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize("capacity", [0, 2_000, word_cache.CAPACITY_BYTES])
def test_word_cache_preserves_pretoken_boundaries_at_any_capacity(
    monkeypatch, capacity
):
    def get_match_lengths(texts):
        return [list(map(len, regex.findall(SPLIT_PATTERN, text))) for text in texts]

    monkeypatch.setattr(word_cache, "CAPACITY_BYTES", capacity)
    rng = random.Random(0)
    cached_encoder = word_cache.WordCache(get_match_lengths)
    for _ in range(300):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3)
        ]
        assert cached_encoder.encode(pa.array(texts)).to_pylist() == get_match_lengths(
            texts
        )


def test_query_digests_match_tiktoken_ids_and_original_bytes(spark, corpus, texts):
    def make_expected_row(doc_id, text):
        ids = library(vocabulary())(text)
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text)

    assert_rows_equal(
        queries.token_round_trip(spark, corpus),
        (make_expected_row(*row) for row in texts.items()),
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    docs = add_extra_columns(documents(spark, make_edge_case_rows()), "ids")
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    expected = [
        (i, library(vocabulary())(t or ""), (t or "").encode())
        for i, t in make_edge_case_rows()
    ]
    assert_rows_equal(
        encoded.select("doc_id", "ids", tokenizer.decode("ids")), expected
    )
    round_tripped = docs.withColumn("trip", tokenizer.round_trip("text"))
    assert_rows_equal(round_tripped.select("doc_id", "trip.*"), expected)
    assert documents(spark, []).select(tokenizer.encode("text")).isEmpty()


def test_new_unicode_letters_and_numbers_match_tiktoken(spark, tokenizer):
    unassigned = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Cn"
    )
    new_chars = regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    # Here "'s" is only split as a contraction if the preceding character is a letter or number.
    texts = ["'s ".join(batch) + "'s" for batch in batched(new_chars, 500)]
    encoded = documents(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode("text")
    )
    assert_rows_equal(encoded, enumerate(map(library(vocabulary()), texts)))


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [0], [0, None], [-1], [10**6]]
    encoded = make_df(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = encoded.select("n", tokenizer.decode("ids"))
    assert_rows_equal(
        decoded, enumerate([b"", b"", vocabulary().tokens[0], None, None, None])
    )


def test_reencode_matches_full_encode(spark, tokenizer):
    rng = random.Random(1)
    encode = library(vocabulary())
    rows = [
        (None, "new"),
        ([10**6], "new"),
        (encode("😀")[:1], "😀"),
        (encode("old"), None),
    ]
    for _ in range(500):
        prefix, old, new, suffix = (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(4)
        )
        rows.append((encode(prefix + old + suffix), prefix + new + suffix))
    edited_docs = make_df(spark, rows, "ids array<int>, text string")
    result = edited_docs.select("text", tokenizer.reencode("ids", "text"))
    assert_rows_equal(result, [(text, encode(text or "")) for _, text in rows])
