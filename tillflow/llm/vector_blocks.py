"""A query set against all vectors, block by block.

Vectors are dealt into blocks of bounded size. The task of a block holds its vectors,
lets all queries pass by, a few at a time, and returns the best few of each query;
these are merged. Vectors are shuffled once, queries once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VECTOR_ROWS, LEAST_ROWS, QUERY_ROWS = 65_536, 8_192, 128


def usable(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and vector (doubles) of the rows whose vectors hold only finite numbers.

    Only vectors of the most frequent length take part; of equally frequent lengths the largest counts.
    """
    own = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = own.where(F.col("vec_id").isNotNull() & finite & (F.size("vector") > 0))
    sizes = own.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return own.where(F.size("vector") == (most["size"] if most else 0))


def query_rows(vectors: DataFrame, every: int) -> DataFrame:
    """The rows whose vec_id is divisible by ``every``; of rows with one id the smallest vector."""
    return vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def numbers(batches: list[pa.RecordBatch], names: list[str]) -> dict[str, np.ndarray]:
    """The named columns as arrays, one row per record; columns of lists have a second dimension."""
    whole = pa.Table.from_batches(batches).combine_chunks()
    found = {}
    for name in names:
        column = whole[name].combine_chunks()
        listed = pa.types.is_list(column.type)
        values = (column.flatten() if listed else column).to_numpy(zero_copy_only=False)
        found[name] = values.reshape(len(column), -1) if listed else values
    return found


def best_of_all(
    spark: SparkSession,
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    score: str,
) -> DataFrame:
    """query_id, rank, vec_id, score of the ``k`` best of each query; ties go to the smaller vec_id.

    ``search`` gets the columns of some queries and of a block of vectors, and
    returns query ids, vector ids and scores.
    """
    total = vectors.count()
    # Small tables are dealt to all cores, large ones into blocks of a fixed size.
    blocks = max(-(-total // VECTOR_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // LEAST_ROWS)), 1)
    own, names = queries.columns, vectors.columns
    rows = vectors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "asked": F.lit(False)})
    asked = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asked": F.lit(True)})
    dealt = rows.unionByName(asked, allowMissingColumns=True).repartitionById(blocks, F.col("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, held = [], None
        for batch in batches:
            start = batch.num_rows - batch["asked"].true_count  # the block's vectors come before the queries
            if start:
                read.append(batch.slice(0, start))
            if start < batch.num_rows and read:
                held, read = numbers(read, names), []
            for at in range(start, batch.num_rows if held else start, QUERY_ROWS):
                found = search(numbers([batch.slice(at, min(QUERY_ROWS, batch.num_rows - at))], own), held)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["query_id", "vec_id", "score"])

    found = dealt.sortWithinPartitions("asked").mapInArrow(run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def first_ones(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
