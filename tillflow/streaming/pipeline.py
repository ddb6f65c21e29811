"""Windowed roll-ups of a stored stream of completed sales.

The join and the windows are separate queries, joined by a staged table of
committed batches. Each roll-up reads it with its own event time and watermark,
which a single query with a join followed by a window cannot do.

A watermark never closes the last windows of a bounded input. They stay in the
roll-up's state for later input to complete; :func:`open_windows` computes them
from the sales that no closed window holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.epochs import event_time
from tillflow.sinks.upsert import compact, current_rows, read_changes
from tillflow.streaming.runner import (
    AFTER_STREAM,
    LateRows,
    batch_folder_sink,
    committed_attempts,
    read_batches,
    run_available,
    write_batch,
)


def with_event_time(stream: DataFrame, kind: str = "basket", delay: str = "0 seconds") -> DataFrame:
    """Add ``sale_ts`` or ``pay_ts`` (whole seconds of the payload epoch) and a watermark on it."""
    col, text = ("sale_ts", "sale_timestamp_epoc") if kind == "basket" else ("pay_ts", "pay_timestamp_epoc")
    return stream.withColumn(col, event_time(text)).withWatermark(col, delay)


def run_append_rollup(rollup: DataFrame, out: str, keep_all: bool = False) -> str:
    """Emit each window once, when the watermark closes it; returns the result folder."""
    run_available(rollup, f"{out}/checkpoint", batch_folder_sink(f"{out}/result"), keep_all=keep_all)
    return f"{out}/result"


def open_windows(emitted: DataFrame, rows: DataFrame, ts: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The windows that ``build`` gives for the rows after the last closed window."""
    closed = emitted.agg(F.max("window_end")).first()[0]
    return build(rows if closed is None else rows.where(F.col(ts) >= F.lit(closed)))


def counts_all(result: DataFrame, measure: str, rows: DataFrame) -> bool:
    """Whether a roll-up's counts add up to all of its rows."""
    return (result.agg(F.sum(measure)).first()[0] or 0) == rows.count()


def require_all(result: DataFrame, measure: str, rows: DataFrame) -> None:
    """Windows are emitted once, so a row that came after its window closed stays an error."""
    if not counts_all(result, measure, rows):
        raise LateRows("rows came after their window had closed; start a new run with a longer delay")


def run_upsert_rollup(
    rollup: DataFrame,
    out: str,
    keys: list[str],
    measure: str,
    rows: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    counted: DataFrame,
    also: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Emit changed rows per batch into an upsert table; returns its current rows.

    ``measure`` counts the rows of ``counted``. If some are missing, they came after their
    window had left the stream's state; those windows are computed from all ``rows`` and restated.
    """
    spark, table = rollup.sparkSession, f"{out}/table"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if also:
            also(read_batches(spark, table, rollup.schema, chosen=lambda b: b == batch_id), batch_id)

    def current() -> DataFrame:
        return current_rows(read_changes(spark, table, rollup.schema), keys).select(*rollup.columns)

    run_available(rollup, f"{out}/checkpoint", sink, output_mode="update")
    compact(spark, table, rollup.schema, keys)
    if not counts_all(current(), measure, counted):
        last = max([AFTER_STREAM, *committed_attempts(spark, table)])
        sink(build(rows).exceptAll(current()), last + 1)
    return current()
