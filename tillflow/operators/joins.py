"""Completed sales: baskets joined to their payments on the invoice number.

All joins are inner equi-joins on the exact invoice text (a NULL invoice never
matches) and differ only in their time condition. Nothing is deduplicated, so
repeated rows on either side multiply. Each works on batch tables and, given
watermarks on the time columns, on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.epochs import event_time
from tillflow.schemas import BASKET_COLUMNS, SALE_PAYMENT_COLUMNS


def _interval(duration: str) -> Column:
    return F.expr(f"INTERVAL {duration}")


def _sale_columns(b: str = "b", p: str = "p") -> list[Column]:
    return [F.col(f"{b}.{c}") for c in BASKET_COLUMNS] + [F.col(f"{p}.{c}") for c in SALE_PAYMENT_COLUMNS]


def _key(b: str = "b", p: str = "p") -> Column:
    return F.col(f"{b}.invoice_number") == F.col(f"{p}.invoice_number")


def join_within(baskets: DataFrame, payments: DataFrame, within: str = "7 days") -> DataFrame:
    """Pairs whose record times lie within ``within`` of each other, both bounds included.

    Adds ``inv_number`` (the payment's invoice) and ``record_ts``, the later of
    the two record times. Payload epochs play no part.
    """
    b, p = baskets.alias("b"), payments.alias("p")
    cond = (
        _key()
        & (F.col("p.record_ts") >= F.col("b.record_ts") - _interval(within))
        & (F.col("p.record_ts") <= F.col("b.record_ts") + _interval(within))
    )
    return b.join(p, cond, "inner").select(
        *[F.col(f"b.{c}") for c in BASKET_COLUMNS],
        F.col("p.invoice_number").alias("inv_number"),
        *[F.col(f"p.{c}") for c in SALE_PAYMENT_COLUMNS],
        F.greatest(F.col("b.record_ts"), F.col("p.record_ts")).alias("record_ts"),
    )


def with_event_times(baskets: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``sale_ts`` and ``pay_ts``: payload epochs cut to whole seconds (NULL for bad text).

    Comparing these timestamps is comparing whole seconds, and as timestamps
    they can carry watermarks, which bounds the join state of a stream.
    """
    if "sale_ts" not in baskets.columns:
        baskets = baskets.withColumn("sale_ts", event_time("sale_timestamp_epoc"))
    if "pay_ts" not in payments.columns:
        payments = payments.withColumn("pay_ts", event_time("pay_timestamp_epoc"))
    return baskets, payments


def join_paid_after(baskets: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs paid in a later whole second than the sale, with no upper bound."""
    b, p = with_event_times(baskets, payments)
    cond = _key() & (F.col("p.pay_ts") > F.col("b.sale_ts"))
    return b.alias("b").join(p.alias("p"), cond, "inner").select(*_sale_columns())


def join_paid_within(baskets: DataFrame, payments: DataFrame, within: str = "1 hour") -> DataFrame:
    """Pairs paid in a later whole second than the sale and less than ``within`` after it."""
    b, p = with_event_times(baskets, payments)
    cond = (
        _key()
        & (F.col("p.pay_ts") > F.col("b.sale_ts"))
        & (F.col("p.pay_ts") < F.col("b.sale_ts") + _interval(within))
    )
    return b.alias("b").join(p.alias("p"), cond, "inner").select(*_sale_columns())


def merge_collections(baskets: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs with equal invoice and no time condition, from stored collections."""
    return baskets.alias("b").join(payments.alias("p"), _key(), "inner").select(*_sale_columns())
