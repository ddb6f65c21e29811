"""Whole-column steps shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from inspect import signature

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillflow.session import work_dir

BATCH_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, or one row if that is longer."""
    for batch in batches:
        step = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
    # The worker goes on to other tasks, which need the memory.
    pa.default_memory_pool().release_unused()


def own_names(*names: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Let a step name columns freely: those of its ``docs`` that are named alike come back as they were."""

    def wrap(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(*args, **kwargs) -> DataFrame:
            call = signature(step).bind(*args, **kwargs)
            docs = call.arguments["docs"]
            aside = {name: f"_{at}_aside" for at, name in enumerate(docs.columns) if name.lower() in names}
            call.arguments["docs"] = docs.withColumnsRenamed(aside)
            return step(*call.args, **call.kwargs).withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return wrap


def add_columns(
    df: DataFrame, sources: list[str], fields: list[StructField], prepare: Callable[[], Callable[..., list[pa.Array]]]
) -> DataFrame:
    """``df`` with new columns computed from the values of some of its columns.

    ``prepare`` runs once per task and returns the function from lists of
    values to arrays. A column of ``df`` that has a new column's name gives way to it.
    """
    new = {field.name.lower() for field in fields}
    kept = [name for name in df.columns if name.lower() not in new]
    schema = StructType([*df.select(*[f"`{name}`" for name in kept]).schema, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in slices(batches):
            arrays = [*[batch.column(name) for name in kept], *compute(*[batch.column(name).to_pylist() for name in sources])]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs no more than its own tasks.
    """
    path = f"{work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, key: Column, most: int) -> DataFrame:
    """The ``most`` rows of the smallest keys, which are 64-bit hashes.

    Only rows under a bound that the count gives are sorted, so a task sends its
    share of the result and not ``most`` rows of its own.
    """
    share = min(1.0, (most + 6 * most**0.5 + 10) / max(df.count(), 1))
    bound = min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    return df.where(key <= bound).orderBy(key).limit(most)
