"""Document-term matrix, cached on the executors for repeated matrix-vector products."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

_WORDS_PER_SLICE = 50_000


@contextmanager
def repeated_products(
    examples: DataFrame, vocabulary: pa.Array
) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
    """Yield a function that multiplies by ``X'X``, where ``X`` counts each example's ``words``.

    A vector has one element per word in ``vocabulary``. Partial products are reduced on the
    executors, so the driver collects one vector regardless of the number of examples and tasks.
    """
    sc = examples.sparkSession.sparkContext
    vocab_size = len(vocabulary)
    vocab_bc = sc.broadcast(vocabulary)
    num_slices = 1 + vocab_size // _WORDS_PER_SLICE

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = pc.index_in(pc.list_flatten(batch["words"]), vocab_bc.value)
            rows = pc.list_parent_indices(batch["words"]).filter(columns.is_valid())
            coo_indices = np.array(
                [rows.to_numpy(), columns.drop_null().to_numpy()], np.int32
            )
            yield pa.record_batch({"cells": [coo_indices.tobytes()]})

    def multiply(vector: np.ndarray) -> np.ndarray:
        def multiply_partition(
            partition: Iterable[Row],
        ) -> Iterator[tuple[int, np.ndarray]]:
            total = np.zeros(vocab_size)
            for block in partition:
                rows, columns = np.frombuffer(block.cells, np.int32).reshape(2, -1)
                total += np.bincount(
                    columns,
                    np.bincount(rows, vector_bc.value[columns])[rows],
                    vocab_size,
                )
            return enumerate(np.array_split(total, num_slices))

        vector_bc = sc.broadcast(vector)
        slices = (
            blocks_rdd.mapPartitions(multiply_partition)
            .reduceByKey(add, num_slices)
            .collectAsMap()
        )
        vector_bc.destroy()
        return np.concatenate([slices[i] for i in range(num_slices)])

    blocks_rdd = examples.select("words").mapInArrow(encode, "cells binary").rdd.cache()
    try:
        yield multiply
    finally:
        blocks_rdd.unpersist()
        vocab_bc.destroy()
