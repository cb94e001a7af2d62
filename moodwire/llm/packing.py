"""Pack documents into training sequences, placing similar documents next to each other.

Documents are tokenized once, range-partitioned and sorted by their :mod:`moodwire.llm.curve` key,
and concatenated. Each partition's global token offset is computed up front, so partitions are split
into sequences in parallel and only the final sequence can be short.
"""

import math
import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodwire import workspace
from moodwire.llm import bisection, curve, workers
from moodwire.llm.texts import as_bytes, sizes_to_offsets, sanitize_text
from moodwire.llm.word_cache import WordCache

SEQUENCE_LENGTH = 2048
TOKENS_PER_RANGE = 64 * 1024 * 1024

_ID_DTYPE = np.dtype("<u4")
_SAMPLES_PER_RANGE = 256
_TIEBREAK_BITS = 63 - curve.DIMENSIONS * curve.BITS_PER_DIMENSION
_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
# Covers every boundary the word cache splits on, to check whether splitting changes the token IDs.
_PROBE_TEXT = "It's one, e.g. two,three.\n\nFour!\r\n\tfünf  6 7\x0bü\xa0 .\x0c(x) "


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_range: int = TOKENS_PER_RANGE,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split them at sequence boundaries.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; the tokenizer adds no special tokens. Returns
    one row per piece: ``doc_id``, ``start`` within the document, ``length``, the document's total
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian
    uint32. Every token belongs to exactly one piece, and the result is independent of partitioning.

    Null or empty text encodes to just ``eos_id``. Duplicate rows and rows with a null ``doc_id``
    are packed normally. Curve key ties are broken by a hash of ``doc_id``, so a large group of
    duplicates can span many partitions. Other columns are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    encoder = _DocumentEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), eos_id)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    encoded = workers.apply_arrow_udf(
        lambda texts: broadcast_encoder.value.encode(texts),
        sanitize_text(),
        "key long, size long, ids binary",
    )
    tiebreaker = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _TIEBREAK_BITS))
    tokenized_docs = workspace.materialize(
        docs.select(F.col("doc_id").cast("bigint"), encoded.alias("encoded"))
        .select("doc_id", "encoded.*")
        .withColumn("key", F.shiftleft("key", _TIEBREAK_BITS) + tiebreaker)
    )

    range_id, token_counts = compute_range_partitions(
        tokenized_docs.select("key", "size"), tokens_per_range
    )
    split_range = partial(
        _split_range_into_pieces,
        sizes_to_offsets(token_counts),
        encoder.stored_type,
        sequence_length,
    )
    return (
        tokenized_docs.withColumn("range", range_id)
        .repartitionById(len(token_counts), "range")
        .sortWithinPartitions("key", "doc_id", "ids")
        .mapInArrow(
            split_range,
            ", ".join([*(f"{name} bigint" for name in _PIECE_COLUMNS), "ids binary"]),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``ids``, ``n_tokens``, ``doc_ids`` and ``lengths``.

    A short sequence is padded with ``pad_id`` unless its length is a power of two, in which case
    it can go into a batch of shorter sequences without padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, _ID_DTYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def compute_range_partitions(
    doc_sizes: DataFrame, tokens_per_range: int
) -> tuple[Column, np.ndarray]:
    """Split (``key``, ``size``) rows into key ranges with roughly equal token counts.

    Returns an expression for each row's range ID and the exact token count of each range.
    Boundaries come from a sample weighted by document size, so key regions with long documents
    are partitioned more finely than those with short ones.
    """
    total_tokens = doc_sizes.agg(F.sum("size")).first()[0]
    if not total_tokens:
        return F.lit(0), np.zeros(1, np.int64)
    shuffle_partitions = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = max(shuffle_partitions, math.ceil(total_tokens / tokens_per_range))
    jitter = F.xxhash64("key") / 2.0**64 + 0.5
    num_samples = (
        F.col("size") * (num_ranges * _SAMPLES_PER_RANGE / total_tokens) + jitter
    ).cast("int")
    boundaries = (
        doc_sizes.select(F.explode(F.array_repeat("key", num_samples)).alias("key"))
        .repartitionByRange(num_ranges, "key")
        .groupBy(F.spark_partition_id())
        .min("key")
    )
    lower_bounds = sorted(key for _, key in boundaries.collect()) or [0]
    bounds_array = F.from_json(F.lit(str(lower_bounds)), "array<bigint>")
    range_id = bisection.floor_index(bounds_array, F.col("key"))
    token_counts = dict(
        doc_sizes.groupBy(range_id.alias("range")).sum("size").collect()
    )
    return range_id, np.array([token_counts[i] for i in range(len(lower_bounds))])


class _DocumentEncoder:
    """Encodes texts into curve keys and token IDs, using the smallest dtype that fits every ID."""

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = eos_id
        max_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.stored_type = np.min_scalar_type(max_id).newbyteorder("<")

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._cache.encode(texts)
        sizes = ids.value_lengths().to_numpy().astype(np.int64)
        flat_ids = ids.flatten().to_numpy().astype(self.stored_type)
        ids_with_eos = _as_binary(
            np.insert(flat_ids, np.cumsum(sizes), self._end_id), sizes + 1
        )
        columns = [curve.compute_curve_keys(ids), sizes + 1, ids_with_eos]
        return pa.StructArray.from_arrays(columns, ["key", "size", "ids"])

    @cached_property
    def _cache(self) -> WordCache:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: Sequence[str]) -> list[list[int]]:
            encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        can_split_words = WordCache(encode).encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() == encode([_PROBE_TEXT])
        return WordCache(encode, can_split_words)


def _split_range_into_pieces(
    first_places: np.ndarray,
    stored_type: np.dtype,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split one sorted range partition at document and sequence boundaries."""
    doc_offsets = None
    for batch in (
        chunk for input_batch in batches for chunk in workers.iter_slices(input_batch)
    ):
        batch_offset = (
            first_places[batch["range"][0].as_py()]
            if doc_offsets is None
            else doc_offsets[-1]
        )
        sizes = batch["size"].to_numpy()
        doc_offsets = batch_offset + sizes_to_offsets(sizes)
        next_sequence_start = doc_offsets[0] + -doc_offsets[0] % length
        split_points = np.union1d(
            doc_offsets, np.arange(next_sequence_start, doc_offsets[-1], length)
        )
        piece_offsets = split_points[:-1]
        lengths = np.diff(split_points)
        doc_indices = np.searchsorted(doc_offsets, piece_offsets, side="right") - 1
        ids = np.frombuffer(b"".join(as_bytes(batch["ids"])), stored_type).astype(
            _ID_DTYPE
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_offsets - doc_offsets[doc_indices],
            lengths,
            sizes[doc_indices],
        ]
        columns += [*np.divmod(piece_offsets, length), _as_binary(ids, lengths)]
        yield pa.record_batch(columns, [*_PIECE_COLUMNS, "ids"])


def _as_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive slices of the given sizes and return each as raw bytes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
