"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the valid BPE encoding if and only if every adjacent pair, encoded on its own,
yields the same two tokens. So exactly one of the tokens that end a prefix is compatible with the
encoding of the preceding bytes. A table of these last tokens is enough to reconstruct the encoding
of every prefix.
"""

import base64
import math
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick

_START = -1
_PAIR_CACHE_SIZE = 2**18


class Vocabulary:
    """A byte-level BPE vocabulary in which a token's rank is both its ID and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                pair = self._last_merge(token, ranks)
                self._halves[rank], self._merged[pair] = pair, rank

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each process rebuilds them."""
        return {
            k: v for k, v in vars(self).items() if k not in ("matcher", "can_follow")
        }

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Automaton matching the (rank, size) of tokens ending at each position of Latin-1 text."""
        automaton = ahocorasick.Automaton()
        for rank, token in self.tokens.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def can_follow(self) -> Callable[[int, int], bool]:
        """Memoized check of whether the second token can follow the first in a valid encoding."""
        return lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the boundary in reverse order, checking no merge across it comes first."""
        merge_pairs, rank_limit = self._halves, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            prefix = token[:split_index]
            suffix = token[split_index:]
            left, right = ranks.get(prefix), ranks.get(suffix)
            if (
                (len(prefix) == 1 or left in self._halves)
                and (len(suffix) == 1 or right in self._halves)
                and self._stay_apart(left, right)
            ):
                return left, right
        raise ValueError(
            f"The token {token!r} is not a merge of two tokens of lower rank"
        )


class PrefixTable:
    """Stores the last token of each prefix's encoding for a mutable byte sequence."""

    __slots__ = ("_data", "_last", "_vocabulary")

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self._vocabulary = vocabulary
        self._data = bytearray()
        self._last = [_START]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append ``data`` in time linear in its length, leaving existing entries unchanged."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        can_follow = vocabulary.can_follow
        start = max(0, len(self._data) - vocabulary.longest)
        next_index = len(self._data) - start
        self._data += data
        for end, (token, size) in vocabulary.matcher.iter(
            self._data[start:].decode("latin-1")
        ):
            if end == next_index and can_follow(last_tokens[-size], token):
                last_tokens.append(token)
                next_index += 1

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace a byte range with ``replacement`` and return the number of entries recomputed.

        An entry depends only on a preceding window the size of the longest token. Once a full
        window after the edit matches its old values, all remaining entries are reused.
        """
        suffix = self._data[end:]
        old_entries = self._last[end + 1 :]
        del self._data[start:], self._last[start + 1 :]
        self.append(replacement)
        window_size = self._vocabulary.longest
        for offset in range(window_size, len(suffix) + window_size, window_size):
            self.append(suffix[offset - window_size : offset])
            if (
                offset < len(suffix)
                and self._last[-window_size:]
                == old_entries[offset - window_size : offset]
            ):
                self._data += suffix[offset:]
                self._last += old_entries[offset:]
                return len(replacement) + offset
        return len(replacement) + len(suffix)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token IDs for the first ``length`` bytes, or for all bytes by default."""
        tokens = self._vocabulary.tokens
        last_tokens = self._last
        end = len(self._data) if length is None else length
        ids = []
        while end:
            ids.append(token := last_tokens[end])
            end -= len(tokens[token])
        return ids[::-1]
