"""Batch tokenization with a word-level cache, so that only distinct words are encoded."""

from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.texts import as_bytes, sizes_to_offsets

CAPACITY_BYTES = 64 * 1024 * 1024

_WORDS_PER_CALL = 4096
_IDS = pa.list_(pa.int32())

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_SPACE_ENDINGS = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


class WordCache:
    """Splits texts into words and caches their token ids, calling ``encode`` on cache misses.

    Texts are split where ASCII whitespace follows non-whitespace, and between an ASCII letter and a
    period or comma. The tokenizer must never merge across these boundaries. If it does, set
    ``by_words=False`` to encode whole texts. Eviction keeps the oldest entries, which tend to be
    the most frequent words. Caching affects only performance, never the token ids.
    """

    def __init__(
        self,
        encode: Callable[[Sequence[str]], Iterable[Sequence[int]]],
        by_words: bool = True,
    ) -> None:
        self._encode, self._by_words = encode, by_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        text_bytes = as_bytes(texts)
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, text_bytes)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets, token_ids.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > CAPACITY_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # It is cheaper to hash the few requested words and probe with the many cached ones.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        new_ids = [pa.array(list(self._encode(words)), _IDS) for words in batches]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ``data[1:]`` that follow a word boundary. Relies on uint8 wraparound."""
    before, after = data[:-1], data[1:]
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_boundary = is_space[1:] & ~is_space[:-1]
    non_ascii_indices = np.flatnonzero(is_boundary & (before >= 0x80))
    suffixes = (
        data[non_ascii_indices - 1].astype(np.int64) << 8 | data[non_ascii_indices]
    )
    is_boundary[non_ascii_indices[np.isin(suffixes, _SPACE_ENDINGS)]] = False
    follows_letter = (before | 0x20) - ord("a") < 26
    return is_boundary | (follows_letter & ((after == ord(".")) | (after == ord(","))))
