"""Suggest new keywords and lexicon entries by semantic and spelling similarity."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.learning.word_vectors import dot
from moodwire.operators import joins, ordering

WORDS_PER_BUCKET = 64
HASH_TABLES = 16
# Approximate number of seeds, and of candidates, that a task holds in memory at once.
WORDS_PER_TILE = 20_000

_SEEDS_PER_PRODUCT = 64
# Most words shorter than this are one edit away from some unrelated word.
_DISTINCTIVE_LENGTH = 7
_MIN_SHORT_WORD_COSINE = 0.6
# Maximum gap between a spelling variant's similarity and that of two identically used words.
_MAX_SHORTFALL = 0.4


def suggest_words(
    vectors: DataFrame,
    known_words: DataFrame,
    count: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Suggest up to ``count`` unknown words of each ``kind`` for every known word.

    ``vectors`` comes from ``word_vectors.train_word_vectors``; ``known_words`` has the columns
    ``source`` and ``word``. Kind ``usage`` holds the most semantically similar words. Kind
    ``spelling`` holds close spelling variants, however rare, unless their usage is too dissimilar.
    """
    sources = known_words.select("source", "word").distinct()
    vectors = vectors.select(
        "word", "vector", F.sqrt(dot("vector", "vector")).alias("length")
    )
    seeds = workspace.checkpoint(
        sources.select("word").distinct().join(vectors, "word", "left")
    )
    unknown_words = vectors.join(sources, "word", "left_anti")
    candidates = workspace.checkpoint(
        unknown_words.toDF("suggestion", "other", "other_length")
    )
    neighbours = _find_semantic_matches(seeds, candidates, count, min_similarity)
    usage_df = neighbours.withColumn("kind", F.lit("usage"))
    spelling_df = _find_spelling_variants(seeds, candidates).withColumn(
        "kind", F.lit("spelling")
    )
    matches = usage_df.union(spelling_df).distinct()
    order_by = [F.desc("similarity"), "suggestion"]
    top_matches = ordering.top_per_group(matches, ["word", "kind"], order_by, count)
    return top_matches.join(sources, "word").select(
        "source", "word", "kind", "rank_no", "suggestion", "similarity"
    )


def _find_semantic_matches(
    seeds: DataFrame, candidates: DataFrame, count: int, min_similarity: float
) -> DataFrame:
    """Find similar word pairs with random-hyperplane locality-sensitive hashing (LSH).

    A larger vocabulary gets more hyperplanes, but words on the same topic still skew the buckets.
    Both sides are therefore tiled, and only a seed's top ``count`` matches per bucket are emitted.
    """
    # Similarity is bounded by the norm of either vector, so low-norm vectors can be pruned.
    seeds = seeds.filter(F.col("length") >= min_similarity)
    candidates = candidates.filter(F.col("other_length") >= min_similarity)
    num_candidates, dimensions = candidates.agg(
        F.count("*"), F.max(F.size("other"))
    ).first()
    num_bits = math.ceil(math.log2(max(num_candidates / WORDS_PER_BUCKET, 1)))
    shape = (HASH_TABLES if num_bits else 1, num_bits, dimensions or 0)
    search_tile = _make_tile_search(np.random.default_rng(0).normal(size=shape), count)
    slices = {"word": seeds.count(), "suggestion": num_candidates}
    slices = {side: 1 + size // WORDS_PER_TILE for side, size in slices.items()}
    tile_keys = [f"{side}_slice" for side in slices]
    num_partitions = math.prod(slices.values())

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        sliced_df = df.withColumn(
            f"{side}_slice", F.pmod(F.hash(side), F.lit(slices[side]))
        )
        other_slice_ids = F.explode(F.sequence(F.lit(0), F.lit(slices[other_side] - 1)))
        tiled_df = sliced_df.withColumn(f"{other_side}_slice", other_slice_ids)
        return tiled_df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    return (
        group_by_tile(seeds.select("word", "vector"), "word", "suggestion")
        .cogroup(
            group_by_tile(
                candidates.select("suggestion", "other"), "suggestion", "word"
            )
        )
        .applyInArrow(search_tile, "word string, suggestion string, similarity double")
        .filter(F.col("similarity") >= min_similarity)
    )


def _make_tile_search(
    hash_tables: np.ndarray, count: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that finds each seed's ``count`` nearest candidates per LSH bucket."""

    def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)

    def hash_to_buckets(
        vectors: np.ndarray, planes: np.ndarray
    ) -> dict[int, np.ndarray]:
        hashes = (vectors @ planes.T > 0) @ (1 << np.arange(len(planes)))
        order = np.argsort(hashes, kind="stable")
        keys, offsets = np.unique(hashes[order], return_index=True)
        return dict(zip(keys.tolist(), np.split(order, offsets[1:])))

    def find_top_pairs(
        seed_vecs: np.ndarray, candidate_vecs: np.ndarray
    ) -> Iterator[np.ndarray]:
        for planes in hash_tables:
            seed_buckets = hash_to_buckets(seed_vecs, planes)
            candidate_buckets = hash_to_buckets(candidate_vecs, planes)
            for key in seed_buckets.keys() & candidate_buckets.keys():
                columns = candidate_buckets[key]
                bucket_vecs = candidate_vecs[columns].T
                for offset in range(0, len(seed_buckets[key]), _SEEDS_PER_PRODUCT):
                    rows = seed_buckets[key][offset : offset + _SEEDS_PER_PRODUCT]
                    # Round so that identical vectors tie and argmax selects the first.
                    products = (seed_vecs[rows] @ bucket_vecs).round(12)
                    for _ in range(min(count, len(columns))):
                        top_indices = products.argmax(axis=1)
                        products[np.arange(len(rows)), top_indices] = -np.inf
                        yield rows * len(candidate_vecs) + columns[top_indices]

    def search_tile(seeds: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("suggestion")
        rows = columns = np.zeros(0, np.int64)
        similarity = np.zeros(0)
        if len(seeds) and len(candidates):
            seed_vecs = to_matrix(seeds["vector"])
            candidate_vecs = to_matrix(candidates["other"])
            pairs = np.unique(
                np.concatenate([rows, *find_top_pairs(seed_vecs, candidate_vecs)])
            )
            rows, columns = np.divmod(pairs, len(candidate_vecs))
            similarity = sum(
                x[rows] * y[columns] for x, y in zip(seed_vecs.T, candidate_vecs.T)
            )
        arrays = [
            seeds["word"].take(rows),
            candidates["suggestion"].take(columns),
            similarity,
        ]
        return pa.table(arrays, ["word", "suggestion", "similarity"])

    return search_tile


def _find_spelling_variants(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find pairs that match after collapsing repeated characters and at most one deletion each.

    Variants of long words, and simple elongations, are accepted unless their usage clearly differs.
    Other variants of short words must also be semantically similar.
    """
    (max_length,) = seeds.agg(F.max(F.length("word"))).first()
    candidate_keys_df = candidates.filter(
        F.length(_collapse_repeated_chars("suggestion")) - 1 <= max_length
    )
    candidate_keys_df = candidate_keys_df.withColumn(
        "key", _spelling_keys("suggestion")
    )
    seed_keys_df = seeds.withColumn("key", _spelling_keys("word"))
    similarity = F.zeroifnull(dot("vector", "other"))
    max_similarity = F.zeroifnull(F.col("length") * F.col("other_length"))
    has_long_run = F.col("suggestion").rlike(r"(.)\1\1")
    is_elongated = has_long_run & (
        _collapse_repeated_chars("word") == _collapse_repeated_chars("suggestion")
    )
    is_distinctive = is_elongated | (F.length("word") >= _DISTINCTIVE_LENGTH)
    return (
        joins.lookup_join(candidate_keys_df, seed_keys_df, ["key"])
        .filter(max_similarity - similarity <= _MAX_SHORTFALL)
        .filter(is_distinctive | (similarity > _MIN_SHORT_WORD_COSINE * max_similarity))
        .select("word", "suggestion", similarity.alias("similarity"))
    )


def _collapse_repeated_chars(word: str) -> Column:
    return F.regexp_replace(word, r"(.)\1++", "$1")


def _spelling_keys(word: str) -> Column:
    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(
            F.overlay(_collapse_repeated_chars(word), F.lit(""), position, 1)
        )

    # The position past the end deletes nothing, which yields the collapsed word itself.
    positions = F.sequence(F.lit(1), F.length(_collapse_repeated_chars(word)) + 1)
    return F.explode(F.transform(positions, hash_without_char))
