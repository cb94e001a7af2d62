"""Document-level text statistics and the language-neutral quality features derived from them."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm import workers
from moodwire.llm.texts import WHITE_SPACE, as_bytes, sizes_to_offsets, sanitize_text

MAX_TRAINING_ROWS = 20_000
# Window size for lexical diversity, which would decrease with length if measured over a whole text.
WINDOW_WORDS = 100

_SHORT_WORD_BYTES = 3
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Byte values included in each character count. A code point is counted by its leading byte.
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - {*_CONTINUATION_BYTES, *WHITE_SPACE.encode()},
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_pauses": b".,",
}
_CLASS_TABLE = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)

COUNTS = (
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_words",
    "n_short_words",
    "n_fresh_words",
    "n_top_word",
    "n_repeat_words",
)

# Feature name -> (numerator, denominator). A denominator of None means a raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "fresh_word_share": ("n_fresh_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}

Counts = dict[str, np.ndarray]


def count(texts: pa.Array) -> Counts:
    """Compute the ``COUNTS`` statistics for each text.

    Lines are split on ``\\n`` and blank lines are ignored; a duplicate equals an earlier line.
    ``n_repeat_words`` counts the words in any trigram that occurs more than once, and
    ``n_fresh_words`` sums the distinct words in each window of ``WINDOW_WORDS`` words.
    """
    text_bytes = as_bytes(texts)
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in text_bytes
    ]
    char_counts = np.array(histograms) @ _CLASS_TABLE
    line_counts = np.array([_count_lines(text) for text in text_bytes])
    return dict(
        zip(COUNTS, [*char_counts.T, *line_counts.T, *_count_words(texts)], strict=True)
    )


def build_feature_matrix(counts: Counts) -> np.ndarray:
    """Build a matrix with a row per text and a column per ``FEATURES`` entry, treating 0/0 as 0."""
    return np.column_stack(
        [
            counts[numerator]
            / (np.maximum(counts[denominator], 1) if denominator else 1)
            for numerator, denominator in FEATURES.values()
        ]
    )


def extract_features(text: Column | str = "text") -> Column:
    """Return a struct column of ``FEATURES``, treating null text as empty."""

    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(build_feature_matrix(count(texts)).T), list(FEATURES)
        )

    return workers.apply_arrow_udf(
        compute_features,
        sanitize_text(text),
        ", ".join(f"{f} double" for f in FEATURES),
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and binary ``quality`` labels for at most ``max_rows`` labelled documents.

    Documents are sampled by id hash, so the sample does not depend on partitioning, and features
    are computed only for sampled rows. Null labels and labels other than 0 or 1 are ignored. If a
    document has several labels, the minimum is used.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("double").alias("quality"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    features = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id").alias("draw"),
            extract_features().alias("features"),
            "quality",
        )
    )
    # The second limit enforces max_rows even if the documents contain duplicate ids.
    sample = (
        features.orderBy("draw", "features")
        .limit(max_rows)
        .select("features.*", "quality")
    )
    matrix = np.column_stack([column.to_numpy() for column in sample.toArrow().columns])
    return matrix[:, :-1], matrix[:, -1]


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    """Return word counts per text: total, short, distinct per window, top word and repeated."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    byte_lengths = pc.binary_length(words).to_numpy()
    is_word = byte_lengths > 0
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )[is_word]
    word_ids = _factorize(words)[is_word]

    # N-gram ids are scoped to their text, and each is derived from the (n-1)-gram ids.
    radix = len(words) + 1
    unigrams = _factorize(text_indices * radix + word_ids)
    bigrams = _factorize(unigrams[:-1] * radix + unigrams[1:])
    trigrams = _factorize(bigrams[:-1] * radix + unigrams[2:])
    repeated_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(text_indices), bool)
    for shift in range(3):
        is_repeated[repeated_starts + shift] = True

    unigram_counts = np.bincount(unigrams)
    unigram_text_indices = np.empty(len(unigram_counts), np.int64)
    unigram_text_indices[unigrams] = text_indices
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, unigram_text_indices, unigram_counts)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    totals = count_per_text(text_indices)
    positions = np.arange(len(text_indices))
    window_starts = (
        positions
        - (positions - np.repeat(sizes_to_offsets(totals)[:-1], totals)) % WINDOW_WORDS
    )
    # Sorting by window and word id keeps every word within its window.
    is_first_in_window = (
        np.diff(np.sort(window_starts * radix + word_ids), prepend=-1) > 0
    )
    is_short = byte_lengths[is_word] <= _SHORT_WORD_BYTES
    short, distinct, repeated = (
        count_per_text(text_indices[mask])
        for mask in (is_short, is_first_in_window, is_repeated)
    )
    return [totals, short, distinct, top_word_counts, repeated]


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
