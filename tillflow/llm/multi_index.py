"""Approximate nearest neighbours by an inverted multi-index.

The two halves of the vectors are quantised separately, so a few centroids a
half give their square in cells. For a query, pairs of centroids are taken from
a heap in the order of their summed nearness until the cells hold a set share of
all vectors; the vectors of those cells are ranked by their true inner product.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import add_columns, drawn, stored
from tillflow.llm.vector_blocks import best_of_all, first_ones, query_rows, usable


def centroids(vectors: np.ndarray, k: int, turns: int = 12, seed: int = 0) -> np.ndarray:
    """``k`` means (fewer, if there are fewer vectors)."""
    found = vectors[np.random.default_rng(seed).permutation(len(vectors))[:k]].copy()
    for _ in range(turns):
        nearest = closest(vectors, found)
        for own in np.unique(nearest):
            found[own] = vectors[nearest == own].mean(0)
    return found


def closest(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    return ((means**2).sum(1) - 2 * vectors @ means.T).argmin(1)


class MultiIndex:
    """Centroids of both halves and, once counted, the vectors in each cell."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.means = [centroids(part, k) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.width = len(self.means[1])
        self.sizes = np.zeros(len(self.means[0]) * self.width, np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = closest(vectors[:, : self.half], self.means[0]), closest(vectors[:, self.half :], self.means[1])
        return first * self.width + second

    def visit(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Marks the nearest cells that hold ``wanted`` vectors together."""
        near = [self.means[0] @ query[: self.half], self.means[1] @ query[self.half :]]
        orders = [np.argsort(-own, kind="stable") for own in near]
        first, second = (own[order].tolist() for own, order in zip(near, orders, strict=True))
        heap, held, visited = [(-first[0] - second[0], 0, 0)], 0, np.zeros(len(self.sizes), bool)
        while heap and held < wanted:
            _, i, j = heappop(heap)
            cell = orders[0][i] * self.width + orders[1][j]
            visited[cell] = True
            held += self.sizes[cell]
            # Each pair has one predecessor, so it enters the heap once.
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
        return visited


def search_cells(
    queries: np.ndarray, query_ids: np.ndarray, visited: np.ndarray, vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query among the vectors of its visited cells."""
    wanted = visited.any(0)[cells]
    vectors, ids, cells = vectors[wanted], ids[wanted], cells[wanted]
    rough = queries @ vectors.T
    rough[~visited[:, cells] | (query_ids[:, None] == ids)] = -np.inf
    found: list[list[np.ndarray]] = [[], [], []]
    for at, own in enumerate(rough):
        least = np.partition(own, len(own) - k)[len(own) - k] if len(own) > k else -np.inf
        # Sums may differ in their last digits by place; equal vectors must tie.
        near = np.flatnonzero((own >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True) & (own > -np.inf))
        scores = (vectors[near] * queries[at]).sum(1)
        best = first_ones(scores, ids[near], k)
        for column, values in zip(found, (np.full(len(best), query_ids[at]), ids[near][best], scores[best]), strict=True):
            column.append(values)
    return tuple(np.concatenate(column) for column in found)


def nearest_neighbours(
    spark: SparkSession,
    table: DataFrame,
    every: int,
    k: int = 20,
    means: int = 32,
    share: float = 0.6,
    max_sample: int = 20_000,
) -> DataFrame:
    """About the ``k`` largest inner products of each query: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``. The centroids
    come from at most ``max_sample`` vectors, drawn by a hash; every vector is
    indexed. ``share`` of all vectors are ranked for each query: more raises the
    recall, and vectors with clearer clusters need less. Null, zero and
    non-finite vectors take no part.
    """
    vectors = stored(spark, usable(table).where(F.exists("vector", lambda x: x != 0)), "vectors")
    sample = drawn(vectors, F.xxhash64("vec_id", "vector"), max_sample).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex(np.stack(sample), means)

    def with_cells():
        return lambda rows: [pa.array(index.cells(np.array(rows)), pa.int64())]

    indexed = stored(spark, add_columns(vectors, ["vector"], [T.StructField("cell", T.LongType())], with_cells), "cells")
    for cell, n in indexed.groupBy("cell").count().collect():  # at most the square of ``means`` rows
        index.sizes[cell] = n
    wanted = int(np.ceil(share * index.sizes.sum())) + k

    def with_visits():
        return lambda rows: [pa.array([index.visit(np.array(row), wanted).astype(np.int8).tolist() for row in rows], kind)]

    kind = pa.list_(pa.int8())
    visits = [T.StructField("visited", T.ArrayType(T.ByteType()))]
    queries = add_columns(query_rows(vectors, every), ["vector"], visits, with_visits)

    def search(asked: dict, rows: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        visited = asked["visited"].astype(bool)
        return search_cells(asked["vector"], asked["vec_id"], visited, rows["vector"], rows["vec_id"], rows["cell"], k)

    return best_of_all(spark, queries, indexed, search, k, "double")
