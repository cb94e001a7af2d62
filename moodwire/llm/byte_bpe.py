"""Byte-level BPE column functions for encoding, decoding and incremental re-encoding."""

from collections.abc import Iterable
from functools import cached_property
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import workers
from moodwire.llm.prefix_table import PrefixTable, Vocabulary
from moodwire.llm.texts import sizes_to_offsets, sanitize_text
from moodwire.llm.word_cache import WordCache

# Pre-tokenization pattern: contractions, then runs of letters, numbers or other characters with an
# optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16. tiktoken, the reference implementation for rank
# files, still classifies them as neither letters nor numbers.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: rf"\U{match[1]:0>8}", _NEWER_UNICODE_RANGES)
)


class BytePairTokenizer:
    """BPE tokenizer that encodes each match of ``pattern`` separately, with no special tokens.

    The vocabulary is broadcast once. Rows are processed independently, so there is no shuffle, and
    duplicate rows, empty DataFrames and extra columns need no special handling. Runtime is linear
    in text length, even if the text is a single long word.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._encoder = spark.sparkContext.broadcast(_Encoder(vocabulary, pattern))
        tokens_by_id = [
            vocabulary.tokens.get(rank) for rank in range(max(vocabulary.tokens) + 1)
        ]
        self._tokens = spark.sparkContext.broadcast(pa.array(tokens_by_id, pa.binary()))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array."""
        encoder = self._encoder
        return workers.apply_arrow_udf(
            lambda texts: encoder.value.cache.encode(texts),
            sanitize_text(text),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not end on a character boundary.

        A null array is treated as empty. An array containing a null or unknown id yields null.
        """
        tokens = self._tokens
        return workers.apply_arrow_udf(
            lambda id_lists: _decode(id_lists, tokens.value),
            _to_id_array(ids),
            "binary",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and the bytes ``decoded`` from them.

        Equivalent to :meth:`encode` followed by :meth:`decode`, but uses one Python worker per
        task instead of two.
        """
        encoder, tokens = self._encoder, self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.cache.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(ids, tokens.value)], ["ids", "decoded"]
            )

        return workers.apply_arrow_udf(
            encode_and_decode, sanitize_text(text), "ids array<int>, decoded binary"
        )

    def reencode(self, old_ids: Column | str, text: Column | str) -> Column:
        """Compute ``encode(text)`` incrementally from the token ids of an earlier version.

        Only the pattern matches from the first change to the last are re-encoded, so appending to
        a long text or editing one word reuses the remaining ids. Unknown ids are not reused.
        """
        encoder = self._encoder

        def reencode_batch(rows: pa.Array) -> pa.Array:
            new_ids = (encoder.value.reencode(**row) for row in rows.to_pylist())
            return pa.array(new_ids, pa.list_(pa.int32()))

        udf_input = F.struct(
            _to_id_array(old_ids).alias("old_ids"), sanitize_text(text).alias("text")
        )
        return workers.apply_arrow_udf(reencode_batch, udf_input, "array<int>")


class _Encoder:
    """Encoder held by each Python worker, with a cache that is reused across tasks."""

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        self._vocabulary = vocabulary
        self._pattern = regex.compile(pattern)
        restricted_pattern = regex.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--{_NEWER_UNICODE_CLASS}]",
            pattern,
        )
        self._unicode_16_pattern = regex.compile(restricted_pattern, regex.VERSION1)

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(
            self._encode_texts, by_words=self._pattern.pattern == SPLIT_PATTERN
        )

    def reencode(self, old_ids: list[int], text: str) -> list[int]:
        matches = self._split(text)
        try:
            old_tokens = [self._vocabulary.tokens[token_id] for token_id in old_ids]
            old_matches = self._split(b"".join(old_tokens).decode())
        except (KeyError, UnicodeDecodeError):
            return self._encode_matches(matches)
        prefix_len, prefix_bytes = _common_prefix_size(matches, old_matches)
        suffix_len, suffix_bytes = _common_prefix_size(
            reversed(matches[prefix_len:]), reversed(old_matches[prefix_len:])
        )
        offsets = sizes_to_offsets(list(map(len, old_tokens)))
        start, end = np.searchsorted(
            offsets, [prefix_bytes, offsets[-1] - suffix_bytes]
        )
        changed_ids = self._encode_matches(
            matches[prefix_len : len(matches) - suffix_len]
        )
        return old_ids[:start] + changed_ids + old_ids[end:]

    def _split(self, text: str) -> list[str]:
        return (self._pattern if text.isascii() else self._unicode_16_pattern).findall(
            text
        )

    def _encode_texts(self, texts: Iterable[str]) -> Iterable[list[int]]:
        return map(self._encode_matches, map(self._split, texts))

    def _encode_matches(self, matches: list[str]) -> list[int]:
        ids = []
        for match in matches:
            ids += PrefixTable(self._vocabulary, match.encode()).ids()
        return ids


def _to_id_array(ids: Column | str) -> Column:
    return F.coalesce(ids, F.array()).cast("array<int>")


def _common_prefix_size(left: Iterable[str], right: Iterable[str]) -> tuple[int, int]:
    """Return the length of the common prefix, in matches and in bytes."""
    prefix = [
        match
        for match, _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right))
    ]
    return len(prefix), len("".join(prefix).encode())


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
