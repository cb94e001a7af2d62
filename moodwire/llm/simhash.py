"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Each hash table keys a fingerprint by the bits selected by a mask. The masks follow Pagh, "Locality-
sensitive Hashing without False Negatives" (2016): any ``max_distance`` bit positions are all
excluded by at least one mask, so there are no false negatives. Fingerprints are deduplicated first,
and oversized buckets are split recursively on the bits in which their members may still differ.
"""

from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.llm import workers
from moodwire.llm.texts import (
    as_bytes,
    sizes_to_offsets,
    unique_column_name,
    sanitize_text,
)
from moodwire.operators import graphs, joins

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle. Null or
    blank text returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.lower().split(), shingle_words)
            for text in as_bytes(texts)
        )
        return pa.array(fingerprints, pa.int64())

    return workers.apply_arrow_udf(fingerprint_batch, sanitize_text(text), "bigint")


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Blank texts match like any other,
    and duplicate rows are preserved. ``component_id`` is null only if every id in the component is
    null. Empty input returns an empty result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = joins.salted_join(
        fingerprints, _find_representatives(fingerprints, max_distance), ["fingerprint"]
    )
    return grouped.select(
        "row.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_duplicate_groups`.

    The row with the minimum id is kept once, even if it is duplicated or its id is null or not
    unique. Texts are shuffled once. The retained rows are shuffled again only if a row has enough
    duplicates to require salting, and only after each task has deduplicated locally.
    """
    id_hash_col, text_hash_col, row_number_col = (
        unique_column_name(docs, prefix) for prefix in ("_name", "_content", "_copy")
    )
    join_keys = [id_hash_col, text_hash_col]

    def select_join_keys(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(
            F.xxhash64(f"{struct_col}.doc_id"), f"{struct_col}.content"
        ).toDF(*join_keys)

    fingerprints = _materialize_fingerprints(docs, shingle_words)
    duplicate_counts = workspace.materialize(
        select_join_keys(fingerprints, "row")
        .groupBy(join_keys)
        .count()
        .filter("count > 1")
    )
    representative_keys = select_join_keys(
        _find_representatives(fingerprints, max_distance).filter("first = keeper"),
        "keeper",
    )
    keyed_docs = docs.withColumns(
        {id_hash_col: F.xxhash64("doc_id"), text_hash_col: F.xxhash64("text")}
    )
    retained_docs = joins.salted_join(
        keyed_docs, representative_keys, join_keys, "left_semi", counts=duplicate_counts
    )
    if duplicate_counts.isEmpty():
        return retained_docs.drop(*join_keys)
    dedup_window = Window.partitionBy(join_keys).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    ranked_docs = retained_docs.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return ranked_docs.filter(F.col(row_number_col) == 1).drop(
        *join_keys, row_number_col
    )


def find_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges that span the near-duplicate components of distinct ``fingerprint`` values.

    Only buckets of up to ``bucket_size`` members are aggregated, and each emits fewer edges than it
    has members. Larger buckets are split until they fit, which preserves connectivity.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("A bucket must have room for 2 ** max_distance fingerprints")
    bucket_keys = ["mask", "key"]
    masks = [0]
    members_to_split = fingerprints.select("fingerprint", F.lit(0).alias("mask"))
    buckets = []
    while masks:
        members = _expand_to_covering_tables(members_to_split, masks, max_distance)
        sizes = members.groupBy(*bucket_keys).count()
        oversized = workspace.materialize(
            sizes.filter(F.col("count") > bucket_size).select(*bucket_keys)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            join = joins.choose_join(oversized)
            members_to_split = join(members, oversized, bucket_keys, "left_semi")
            members = join(members, oversized, bucket_keys, "left_anti")
        buckets.append(
            members.groupBy(*bucket_keys).agg(
                F.collect_list("fingerprint").alias("member")
            )
        )

    candidate_buckets = reduce(DataFrame.union, buckets).filter(F.size("member") > 1)
    # Sort so that edges are deterministic across task retries, regardless of collect_list order.
    candidate_buckets = candidate_buckets.select(F.sort_array("member").alias("member"))
    roots = workers.apply_arrow_udf(
        partial(_find_bucket_components, max_distance), F.col("member"), "array<bigint>"
    )
    edges = candidate_buckets.withColumn("leader", roots).select(
        F.inline(F.arrays_zip("member", "leader"))
    )
    return edges.filter("member != leader").distinct()


def build_covering_masks(base_mask: int, max_distance: int) -> list[int]:
    """Extend ``base_mask`` so that any ``max_distance`` free bits are all excluded by some mask.

    Each free bit is assigned a binary vector of length ``max_distance + 1``, and each non-zero
    vector v defines the mask of bits whose vector has an odd dot product with v. ``max_distance``
    vectors cannot span the space, so some v is orthogonal to all of them.
    """
    # Unit vectors come first, so that every mask grows even when few bits are free.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    return [
        base_mask
        | sum(
            (bit_vector & v).bit_count() % 2 << bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
        )
        for v in vectors
    ]


def _row_key() -> Column:
    """Build a key that identifies rows and sorts them by id, even with null or duplicate ids."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("content")
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return workspace.materialize(docs.select(_row_key().alias("row"), fingerprint_col))


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum row key of each fingerprint (``first``) and its component (``keeper``)."""
    nodes = workspace.materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    distinct_fingerprints = workspace.spread(nodes.select("fingerprint"))
    with workspace.temporary_table(
        find_duplicate_edges(distinct_fingerprints, max_distance)
    ) as edges:
        components = graphs.connected_components(edges, joins.salted_join)
    labelled = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = workspace.materialize(labelled)
    singletons = labelled.filter("component IS NULL").withColumn(
        "keeper", F.col("first")
    )
    connected = labelled.filter("component IS NOT NULL")
    representatives = connected.groupBy("component").agg(F.min("first").alias("keeper"))
    return singletons.unionByName(
        joins.salted_join(connected, representatives, ["component"])
    ).drop("component")


def _expand_to_covering_tables(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Emit one row per member and hash table refining its mask, which must be in ``masks``."""
    refined_masks = (
        F.when(
            F.col("mask") == mask,
            _to_long_array(build_covering_masks(mask % 2**_BITS, max_distance)),
        )
        for mask in masks
    )
    entries = members.select(
        "fingerprint", F.explode(F.coalesce(*refined_masks)).alias("mask")
    )
    return entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _to_long_array(patterns: list[int]) -> Column:
    """Convert bit patterns to an array column of signed 64-bit literals."""
    signed = np.array(patterns, np.uint64).view(np.int64).tolist()
    return F.from_json(F.lit(str(signed)), "array<bigint>")


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _find_bucket_components(max_distance: int, buckets: pa.ListArray) -> pa.ListArray:
    """Map each member to the first member of its connected component within the bucket.

    Vectorized across buckets: each pass compares every member with the one ``gap`` positions later
    and merges matches immediately with union-find, so pairs are never stored.
    """
    sizes = buckets.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    bucket_ends = np.repeat(offsets[1:], sizes)
    members = buckets.flatten().to_numpy()
    bits = members.view(np.uint64)
    parents = np.arange(len(members))
    indices = parents.copy()
    for gap in range(1, sizes.max()):
        indices = indices[indices + gap < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + gap]) <= max_distance
        ]
        _union_components(parents, matches, matches + gap)
    roots = members[_find_roots(parents, np.arange(len(members)))]
    return pa.ListArray.from_arrays(offsets, roots)


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    while (parents[indices] != indices).any():
        parents[indices] = parents[parents[indices]]
        indices = parents[indices]
    return indices
