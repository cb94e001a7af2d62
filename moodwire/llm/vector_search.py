"""Exact top-k search that prunes with segment means and standard deviations.

Split two vectors into segments of length n. On each segment, their squared distance is at least
n * ((mean - mean')^2 + (std - std')^2); see Hwang, Han and Ahn, "A Fast Nearest Neighbor Search
Algorithm by Nonlinear Embedding" (2012). Shorter segments give a tighter bound at a higher cost, so
candidates are pruned from coarse to fine and only the remaining ones are scored exactly.
Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this also gives an upper bound on the inner product.
"""

import math
from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from moodwire import workspace
from moodwire.llm import workers
from moodwire.operators import ordering

Metric = Literal["inner_product", "squared_distance"]
Pairs = tuple[np.ndarray, np.ndarray]

BLOCK_BYTES = 32 * 1024 * 1024

_MIN_BLOCK_ROWS = 2_048
_TILE_QUERIES = 128
_TILE_ROWS = 1_024
_FIRST_TILE_ROWS = 32
_SPARSE_THRESHOLD = 0.03
_MAX_GATHER_VALUES = 65_536
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has only finite components."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null unless :func:`is_finite`."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), scaled)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each input is hash
    partitioned by id into blocks of about ``block_bytes``, and a task holds one block of each, so
    neither input has to fit in memory and duplicate vectors do not cause skew. Integer vectors get
    exact integer scores, which saturate at 64 bits.

    Ties go to the smaller id. Rows with a null id or a vector that fails :func:`is_finite` are
    dropped, and shorter vectors are zero-padded. Duplicate candidates are ranked separately;
    queries are deduplicated by id, keeping the lexicographically smallest vector. If either input
    is empty, the result is empty.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(f"Cannot search for {k} results by {metric}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    unique_queries = (
        _filter_valid_vectors(queries, numeric_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries, candidates = workspace.materialize(unique_queries), _filter_valid_vectors(
        candidates, numeric_type
    )

    spark = candidates.sparkSession
    _, n_query_blocks = _count_rows_and_blocks(queries, block_bytes)
    n_candidates, n_candidate_blocks = _count_rows_and_blocks(candidates, block_bytes)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_parallel_blocks = min(
        math.ceil(shuffle_partitions / n_query_blocks), n_candidates // _MIN_BLOCK_ROWS
    )
    n_candidate_blocks = max(n_candidate_blocks, min_parallel_blocks)

    def assign_partitions(
        df: DataFrame, side: str, n_blocks: int, other_side: str, n_other_blocks: int
    ) -> DataFrame:
        df = df.withColumn(side, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
        df = df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        partition_id = F.col("query") * n_candidate_blocks + F.col("candidate")
        is_query = F.lit(side == "query").alias("is_query")
        return df.select(
            partition_id.cast("int").alias("cell"), is_query, "vec_id", "embedding"
        )

    def search_partition(partition: pa.Table) -> pa.Table:
        return _search_block_top_k(partition, k, metric, skip_own_id)

    workers.ship_package(spark)
    local_top_k = (
        assign_partitions(
            queries, "query", n_query_blocks, "candidate", n_candidate_blocks
        )
        .union(
            assign_partitions(
                candidates, "candidate", n_candidate_blocks, "query", n_query_blocks
            )
        )
        .repartitionById(n_query_blocks * n_candidate_blocks, "cell")
        .groupBy("cell")
        .applyInArrow(
            search_partition, f"query_id bigint, vec_id bigint, score {numeric_type}"
        )
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    ranked = ordering.top_per_group(
        local_top_k, ["query_id"], [score_order, "vec_id"], k
    )
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


class SegmentPyramid:
    """A block of vectors with their segment statistics at every resolution.

    Similarity (``merit``) is the inner product or the negated squared distance, so higher is always
    better. Each row of a level ends in two norm terms, so that the dot product of a query row and a
    candidate row is an upper bound on their similarity.
    """

    def __init__(
        self, vectors: np.ndarray, metric: Metric, are_queries: bool = False
    ) -> None:
        self.vectors = vectors
        self._by_distance = metric == "squared_distance"
        points = vectors.astype(np.float64)
        norm_term = np.einsum("ij,ij->i", points, points) * (
            _ROUNDING_TOLERANCE - self._by_distance
        )
        ones = np.ones(len(points))
        norm_columns = [norm_term, ones] if are_queries else [ones, norm_term]
        weight = 2 if are_queries and self._by_distance else 1
        self._levels = [
            np.column_stack(
                [weight * _segment_statistics(points, length), *norm_columns]
            )
            for length in _segment_lengths(points.shape[1])
        ]

    def survivors(
        self,
        row_slice: slice,
        queries: "SegmentPyramid",
        query_slice: slice,
        thresholds: np.ndarray,
    ) -> Pairs:
        """Return the (query, row) index pairs whose upper bound meets the query's threshold."""
        levels = zip(queries._levels, self._levels)
        mask = True
        # While many pairs remain, a dense matrix product is cheaper than gathering them.
        for query_level, candidate_level in levels:
            mask &= (
                query_level[query_slice] @ candidate_level[row_slice].T
                >= thresholds[query_slice, None]
            )
            if np.count_nonzero(mask) < _SPARSE_THRESHOLD * mask.size:
                break
        query_idx, row_idx = np.divmod(np.flatnonzero(mask), mask.shape[1])
        query_idx = query_idx + query_slice.start
        row_idx = row_idx + row_slice.start
        for query_level, candidate_level in levels:
            meets_threshold = (
                _score_pairs(
                    _inner_products, query_level, candidate_level, (query_idx, row_idx)
                )
                >= thresholds[query_idx]
            )
            query_idx = query_idx[meets_threshold]
            row_idx = row_idx[meets_threshold]
        return query_idx, row_idx

    def merits(self, queries: "SegmentPyramid", pairs: Pairs) -> np.ndarray:
        """Compute the exact similarities of ``pairs``."""
        score_fn = _negative_squared_distances if self._by_distance else _inner_products
        return _score_pairs(score_fn, queries.vectors, self.vectors, pairs)


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    return df.filter(F.col("vec_id").isNotNull() & is_finite("embedding")).select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )


def _count_rows_and_blocks(df: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the row and block counts, assuming all vectors are padded to the maximum dimension."""
    n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return n_rows, max(1, math.ceil(n_rows * 8 * ((max_dim or 0) + 1) / block_bytes))


def _search_block_top_k(
    partition: pa.Table, k: int, metric: Metric, skip_own_id: bool
) -> pa.Table:
    """Find each query's top ``k`` in one block, pruning against the running k-th best score."""
    partition = partition.sort_by("vec_id")
    ids = partition["vec_id"].to_numpy()
    is_query = partition["is_query"].to_numpy()
    vectors = _to_padded_matrix(partition["embedding"])
    candidates = np.flatnonzero(~is_query)
    # Identical vectors tie, so only their smallest ids can rank. Keep one extra for a self-match.
    candidates = candidates[
        _limit_duplicate_vectors(vectors[candidates], ids[candidates], k + 1)
    ]
    vectors = vectors.astype(_select_exact_dtype(vectors), copy=False)
    queries = SegmentPyramid(vectors[is_query], metric, are_queries=True)
    query_ids = ids[is_query]
    block = SegmentPyramid(vectors[candidates], metric)
    block_ids = ids[candidates]

    empty = _Scored(np.empty(0, int), np.empty(0, int), np.empty(0, vectors.dtype))
    thresholds = np.full(len(query_ids), -math.inf)
    results = [empty]
    for start in range(0, len(query_ids), _TILE_QUERIES):
        query_slice = slice(start, start + _TILE_QUERIES)
        top_k = empty
        for row_slice in _growing_slices(len(block_ids)):
            query_idx, row_idx = block.survivors(
                row_slice, queries, query_slice, thresholds
            )
            similarity = block.merits(queries, (query_idx, row_idx))
            is_allowed = (query_ids[query_idx] != block_ids[row_idx]) | (
                not skip_own_id
            )
            is_eligible = is_allowed & (
                similarity.astype(np.float64) >= thresholds[query_idx]
            )
            top_k, ranks = _Scored.joined(
                [top_k, _Scored(query_idx, row_idx, similarity).at(is_eligible)]
            ).top(k)
            kth_best = top_k.at(ranks == k)
            thresholds[kth_best.query] = kth_best.merit
        results.append(top_k)

    query_idx, row_idx, similarity = _Scored.joined(results)
    scores = similarity if metric == "inner_product" else -similarity
    if scores.dtype == object:
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
    scores = pa.array(scores, partition["embedding"].type.value_type)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": block_ids[row_idx],
            "score": scores,
        }
    )


class _Scored(NamedTuple):
    """Block-local (query, row) index pairs and their similarities."""

    query: np.ndarray
    row: np.ndarray
    merit: np.ndarray

    @staticmethod
    def joined(parts: list["_Scored"]) -> "_Scored":
        return _Scored(*map(np.concatenate, zip(*parts)))

    def at(self, indices: np.ndarray) -> "_Scored":
        return _Scored(*(column[indices] for column in self))

    def top(self, k: int) -> tuple["_Scored", np.ndarray]:
        """Return each query's top ``k`` pairs and their ranks, breaking ties by lower row index."""
        ordered = self.at(np.lexsort((self.row, -self.merit, self.query)))
        ranks = (
            np.arange(len(self.query))
            - np.searchsorted(ordered.query, ordered.query)
            + 1
        )
        return ordered.at(ranks <= k), ranks[ranks <= k]


def _growing_slices(n_rows: int) -> Iterator[slice]:
    """Yield slices that double up to ``_TILE_ROWS``, limiting work while thresholds are low."""
    start = 0
    while start < n_rows:
        stop = start + min(max(start, _FIRST_TILE_ROWS), _TILE_ROWS)
        yield slice(start, stop)
        start = stop


def _limit_duplicate_vectors(
    vectors: np.ndarray, ascending_ids: np.ndarray, limit: int
) -> np.ndarray:
    """Return sorted indices of the rows with the ``limit`` smallest distinct ids per vector."""
    vector_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    groups = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.argsort(groups, kind="stable")
    groups, ids = groups[order], ascending_ids[order]
    id_changes = np.cumsum(ids != np.roll(ids, 1))
    return np.sort(
        order[id_changes - id_changes[np.searchsorted(groups, groups)] < limit]
    )


def _score_pairs(
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ones: np.ndarray,
    others: np.ndarray,
    pairs: Pairs,
) -> np.ndarray:
    """Apply ``score_fn`` to paired rows, gathering them in batches that fit the CPU cache."""
    batch_size = max(1, _MAX_GATHER_VALUES // ones.shape[1])
    scores = np.empty(len(pairs[0]), ones.dtype)
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = score_fn(
            ones.take(pairs[0][batch], 0), others.take(pairs[1][batch], 0)
        )
    return scores


def _inner_products(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", ones, others)


def _negative_squared_distances(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = ones - others
    return -_inner_products(differences, differences)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix of zero-padded rows."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    max_dim = max(1, int(sizes.max()))
    matrix = np.zeros((len(sizes), max_dim), values.dtype)
    matrix[np.arange(max_dim) < sizes[:, None]] = values
    return matrix


def _select_exact_dtype(vectors: np.ndarray) -> type:
    """Return the narrowest dtype that holds every score, falling back to Python integers."""
    if vectors.dtype.kind != "i":
        return np.float64
    max_abs = max(int(vectors.max()), -int(vectors.min()))
    max_score = vectors.shape[1] * (2 * max_abs) ** 2
    return next(
        (dtype for dtype in (np.int32, np.int64) if max_score <= np.iinfo(dtype).max),
        object,
    )


def _segment_lengths(dim: int) -> list[int]:
    """Return segment lengths from ``dim`` down to 2, dividing by 4 at each level."""
    lengths = [dim]
    while lengths[-1] > 2:
        lengths.append(max(2, math.ceil(lengths[-1] / 4)))
    return lengths


def _segment_statistics(points: np.ndarray, length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled to preserve each vector's norm."""
    starts = np.arange(0, points.shape[1], length)
    sizes = np.diff(starts, append=points.shape[1])
    means = np.add.reduceat(points, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (points - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])
