"""Upsert tables kept as an append-only changelog of batches.

Each batch is stored under its batch number. The current table is, per key,
the row of the greatest batch number, so delivering a batch again adds rows
equal to those it already holds and leaves the current table as it was.
``max_by`` aggregates partially before its shuffle, so a key that changes in
every batch costs one partial row per task.

A long changelog is compacted: a snapshot holds the current rows up to one batch,
and readers take the latest snapshot and only the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.streaming.runner import AFTER_STREAM, BATCH_COLUMN, committed_attempts, read_batches, write_batch

SNAPSHOTS = "-snapshots"


def write_changelog(changes: DataFrame, target: str, batch_col: str = BATCH_COLUMN) -> None:
    """Append many batches at once, one folder per batch number."""
    changes.write.mode("append").partitionBy(batch_col).parquet(target)


def latest_rows(changelog: DataFrame, keys: list[str], order_col: str = BATCH_COLUMN) -> DataFrame:
    """One row per key, with the greatest ``order_col`` it changed in."""
    values = [c for c in changelog.columns if c not in keys and c != order_col]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(order_col)).alias("_latest"), F.max(order_col).alias(order_col)
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values], order_col)


def current_rows(changelog: DataFrame, keys: list[str], order_col: str = BATCH_COLUMN) -> DataFrame:
    """One row per key: the values from its change with the greatest ``order_col``."""
    return latest_rows(changelog, keys, order_col).drop(order_col)


def keyed_records(rows: DataFrame, keys: list[str], timestamp: str | None = None) -> DataFrame:
    """(key, value, timestamp) records for a compacted topic: the key is the JSON of the key
    columns, the value the JSON of the whole row, so the topic keeps one current row per key."""
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return rows.select(
        F.encode(F.to_json(F.struct(*keys)), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*rows.columns)), "UTF-8").alias("value"),
        ts.alias("timestamp"),
    )


def read_current(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current upsert table stored under ``target``."""
    return current_rows(spark.read.parquet(target), keys)


def read_changes(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """What is needed of a batch table: its latest snapshot and the batches after it, with their numbers."""
    numbered = T.StructType([*schema, T.StructField(BATCH_COLUMN, T.IntegerType())])
    snapshot = max(committed_attempts(spark, f"{target}{SNAPSHOTS}"), default=-1)
    changes = read_batches(spark, target, numbered, keep_batch=True, chosen=lambda batch: batch > snapshot)
    if snapshot < 0:
        return changes
    held = T.StructType([*schema, T.StructField("changed_in", T.IntegerType())])
    rows = read_batches(spark, f"{target}{SNAPSHOTS}", held, chosen=lambda batch: batch == snapshot)
    return rows.withColumnRenamed("changed_in", BATCH_COLUMN).unionByName(changes)


def compact(spark: SparkSession, target: str, schema: T.StructType, keys: list[str], after: int = 20) -> None:
    """Write a snapshot of a batch table once it has ``after`` batches since the last one.

    Old batches stay where they are, so one that is delivered again is still known.
    """
    stream = [batch for batch in committed_attempts(spark, target) if batch < AFTER_STREAM]
    snapshot = max(committed_attempts(spark, f"{target}{SNAPSHOTS}"), default=-1)
    if sum(batch > snapshot for batch in stream) < after:
        return
    changes = read_changes(spark, target, schema).where(F.col(BATCH_COLUMN) < AFTER_STREAM)
    rows = latest_rows(changes, keys).withColumnRenamed(BATCH_COLUMN, "changed_in")
    write_batch(rows, f"{target}{SNAPSHOTS}", max(stream))
