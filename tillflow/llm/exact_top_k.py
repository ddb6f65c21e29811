"""Exact largest inner products by branch and bound over columns.

Vectors lie column by column. Products are summed a few dimensions at a time;
what the other dimensions can still add is at most the product of the remaining
lengths of the two vectors. Candidates that can't reach the best few any more
are dropped, and the rest is compacted before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.vector_blocks import best_of_all, first_ones, query_rows, usable

STEP = 16


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Length of what follows each step of dimensions, one row per step."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), STEP), axis=0)
    after = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([after[1:], np.zeros_like(after[:1])]))


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of one block for each query; rows of the query's own id take no part.

    Whole numbers whose products stay under 2**53 give exact scores; larger ones
    are summed again as 64-bit integers.
    """
    energy = (queries**2).sum(0) * (vectors**2).sum(0)
    order = np.argsort(-energy, kind="stable")  # dimensions that matter most come first
    columns, asked = np.ascontiguousarray(vectors.T[order]), np.ascontiguousarray(queries[:, order])
    rest, own_rest = _remaining(columns), _remaining(np.ascontiguousarray(asked.T))
    first = asked[:, :STEP] @ columns[:STEP]
    found: list[list[np.ndarray]] = [[], [], []]
    for at, query in enumerate(asked):
        alive = np.flatnonzero(ids != query_ids[at])
        partial = first[at, alive]
        for step in range(len(rest)):
            if step:
                here = slice(step * STEP, (step + 1) * STEP)
                partial = partial + query[here] @ columns[here][:, alive]
            if len(alive) > k:
                spread = own_rest[step, at] * rest[step, alive] * (1 + 1e-9)
                sure = np.partition(partial - spread, len(alive) - k)[len(alive) - k]
                stays = partial + spread >= sure - 1e-9 * abs(sure)
                alive, partial = alive[stays], partial[stays]
        if np.abs(partial).max(initial=0) >= 2**53 or np.abs(query).max() * np.abs(vectors).max() >= 2**46:
            partial = (queries[at].astype(np.int64) * vectors[alive].astype(np.int64)).sum(1)
        best = first_ones(partial, ids[alive], k)
        for column, values in zip(found, (np.full(len(best), query_ids[at]), ids[alive][best], partial[best]), strict=True):
            column.append(values.astype(np.int64))
    return tuple(np.concatenate(column) for column in found)


def exact_top_k(spark: SparkSession, table: DataFrame, every: int, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query, with components x as floor(scale * x).

    Queries are the rows whose vec_id is divisible by ``every``. Vectors that are
    null, empty or hold anything but finite numbers take no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = usable(table).select("vec_id", whole.alias("vector"))

    def search(asked: dict, rows: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_block(asked["vector"], asked["vec_id"], rows["vector"], rows["vec_id"], k)

    return best_of_all(spark, query_rows(vectors, every), vectors, search, k, "long")
