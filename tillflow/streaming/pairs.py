"""Baskets and payments joined as they arrive, however late.

Each micro-batch stores its new baskets and payments, then joins the new baskets to
all payments so far and the new payments to the earlier baskets. So each pair is found
once, in the batch that brings its later half, in either order of arrival. No row is
ever too late, and nothing is held in memory between batches: what came before is read
from storage, in Parquet files that a time range of the join rule skips. A batch that is
run again finds its own files and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.epochs import event_time
from tillflow.operators import joins
from tillflow.streaming.runner import read_batches, run_available, write_batch


HASHED_PAYMENTS = 1_000_000  # in one partition, about 300 MB
PACKED = {"compression": "zstd"}


@dataclass(frozen=True)
class PairRule:
    """How baskets join to payments, and how far a payment's time can lie from the basket's.

    ``before`` and ``after`` are intervals; None is any distance.
    """

    join: Callable[[DataFrame, DataFrame], DataFrame]
    basket_time: str
    payment_time: str
    before: str | None
    after: str | None


RULES = {
    "within_7_days": PairRule(joins.join_within, "record_ts", "record_ts", "7 days", "7 days"),
    "paid_after": PairRule(joins.join_paid_after, "sale_ts", "pay_ts", "0 days", None),
    "paid_within_hour": PairRule(joins.join_paid_within, "sale_ts", "pay_ts", "0 days", "1 hour"),
}


def _near(rows: DataFrame, time: str, new: DataFrame, new_time: str, before: str | None, after: str | None) -> DataFrame | None:
    """The rows whose time lies within reach of the new rows' times; None without new rows."""
    first, last = new.agg(F.min(new_time), F.max(new_time)).first()
    if first is None:
        return None
    if before is not None:
        rows = rows.where(F.col(time) >= F.lit(first) - F.expr(f"interval {before}"))
    if after is not None:
        rows = rows.where(F.col(time) <= F.lit(last) + F.expr(f"interval {after}"))
    return rows


def _hashed(baskets: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides, to be joined by a hash table of the payments in each partition.

    Baskets with their lines are wide, and sorting them would spill them to disk. There are
    enough partitions for the payments of each to fit in memory.
    """
    parts = payments.count() // HASHED_PAYMENTS
    if parts > int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        baskets, payments = (side.repartition(parts, "invoice_number") for side in (baskets, payments))
    return baskets, payments.hint("shuffle_hash")


def stage_pairs(baskets: DataFrame, payments: DataFrame, rule: PairRule, out: str) -> tuple[str, object]:
    """Join two streams into batches under ``<out>/table``; returns the folder and its schema.

    The pairs have the sale time in whole seconds as ``sale_ts``.
    """
    spark, path = baskets.sparkSession, f"{out}/table"
    baskets, payments = joins.with_event_times(baskets, payments)
    schemas = {"basket": baskets.schema, "payment": payments.schema}

    def joined(basket_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
        basket_rows, payment_rows = _hashed(basket_rows, payment_rows)
        return rule.join(basket_rows, payment_rows).withColumn("sale_ts", event_time("sale_timestamp_epoc"))

    def side(stream: DataFrame, kind: str) -> DataFrame:
        own = F.struct(*stream.columns)
        return stream.select(*[(own if kind == k else F.lit(None).cast(schema)).alias(k) for k, schema in schemas.items()])

    def sink(batch: DataFrame, batch_id: int) -> None:
        def stored(kind: str, chosen: Callable[[int], bool]) -> DataFrame:
            return read_batches(batch.sparkSession, f"{out}/{kind}", schemas[kind], chosen=chosen)

        for kind in schemas:
            write_batch(batch.where(F.col(kind).isNotNull()).select(f"{kind}.*"), f"{out}/{kind}", batch_id, options=PACKED)
        new_baskets, new_payments = (stored(kind, lambda b: b == batch_id) for kind in schemas)
        near_payments = _near(
            stored("payment", lambda b: b <= batch_id), rule.payment_time, new_baskets, rule.basket_time, rule.before, rule.after
        )
        earlier = _near(
            stored("basket", lambda b: b < batch_id), rule.basket_time, new_payments, rule.payment_time, rule.after, rule.before
        )
        pairs = joined(new_baskets, stored("payment", lambda b: False) if near_payments is None else near_payments)
        if batch_id and earlier is not None:
            pairs = pairs.unionByName(joined(earlier, new_payments))
        write_batch(pairs, path, batch_id, options=PACKED)

    run_available(side(baskets, "basket").unionByName(side(payments, "payment")), f"{out}/checkpoint", sink)
    empty = {kind: spark.createDataFrame([], schema) for kind, schema in schemas.items()}
    return path, joined(empty["basket"], empty["payment"]).schema
