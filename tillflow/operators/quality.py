"""Data-quality jobs over basket and payment records: replays, unpaid and orphan
invoices, pricing errors and conflicting dimension ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import cents, price_lines
from tillflow.operators.joins import _interval
from tillflow.schemas import BASKET_COLUMNS


def dedupe_replayed(baskets: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """One row per invoice: its first-received record, and how many copies arrived.

    ``min(struct(record_ts, ...))`` picks the earliest row deterministically and
    aggregates partially before the shuffle, so an invoice replayed many times
    costs one partial row per task.
    """
    cols = [c for c in BASKET_COLUMNS if c != "invoice_number"]
    first = F.min(F.struct(F.col(time_col).alias("_t"), *[F.col(c) for c in cols])).alias("_first")
    return (
        baskets.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("invoice_number", *[F.col(f"_first.{c}").alias(c) for c in cols], F.col("_first._t").alias(time_col), "copies")
    )


def unpaid(baskets: DataFrame, payments: DataFrame, within: str = "7 days") -> DataFrame:
    """Basket records that no payment completes within ``within`` of record time."""
    b = baskets.alias("b")
    p = payments.select("invoice_number", "record_ts").alias("p")
    cond = (
        (F.col("b.invoice_number") == F.col("p.invoice_number"))
        & (F.col("p.record_ts") >= F.col("b.record_ts") - _interval(within))
        & (F.col("p.record_ts") <= F.col("b.record_ts") + _interval(within))
    )
    # Baskets without an invoice match nothing; kept out of the join, they don't meet in one task.
    without = baskets.where(F.col("invoice_number").isNull())
    return b.where(F.col("b.invoice_number").isNotNull()).join(p, cond, "left_anti").unionByName(without).select(
        "invoice_number", F.col("store.id").alias("store_id"), "terminal_point", "total", "record_ts"
    )


def reconcile(baskets: DataFrame, payments: DataFrame) -> DataFrame:
    """Basket total against the sum of distinct payments, per invoice.

    Both sides are reduced to one row per invoice before the full outer join,
    so the join never meets a repeated key.
    """
    basket_side = (
        baskets.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(F.min(F.struct("record_ts", "total")).alias("_first"))
        .select("invoice_number", F.col("_first.total").alias("basket_total"), F.lit(True).alias("_has_basket"))
    )
    payment_side = (
        payments.where(F.col("invoice_number").isNotNull())
        .dropDuplicates()
        .groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.coalesce(F.sum(cents(F.col("paid"))), F.lit(0).cast("decimal(18,2)")).alias("_paid_cents"),
        )
    )
    joined = basket_side.join(payment_side, "invoice_number", "full_outer")
    paid_cents = F.coalesce(F.col("_paid_cents"), F.lit(0).cast("decimal(18,2)"))
    total_cents = cents(F.col("basket_total"))
    status = (
        F.when(F.col("_has_basket").isNull(), "orphan")
        .when(F.col("payment_count").isNull(), "unpaid")
        .when(paid_cents == total_cents, "paid")
        .when(paid_cents < total_cents, "short")
        .otherwise("over")
    )
    return joined.select(
        "invoice_number",
        "basket_total",
        F.coalesce(F.col("payment_count"), F.lit(0).cast("bigint")).alias("payment_count"),
        paid_cents.cast("double").alias("paid_sum"),
        status.alias("status"),
    )


def price_audit(baskets: DataFrame, vat_rate: float = 0.14, tolerance: float = 0.005) -> DataFrame:
    """Records whose stored nett, VAT or total differ from the recomputed amounts."""
    nett, vat, total = price_lines(F.col("basket_items"), vat_rate)
    priced = baskets.select(
        "invoice_number", "record_ts", "nett", "vat", "total",
        nett.alias("calc_nett"), vat.alias("calc_vat"), total.alias("calc_total"),
    )

    def off(stored: str, calc: str):
        return F.coalesce(F.abs(F.col(stored) - F.col(calc)) > F.lit(tolerance), F.lit(True))

    return priced.where(off("nett", "calc_nett") | off("vat", "calc_vat") | off("total", "calc_total"))


def dimension_id_conflicts(stores: DataFrame, clerks: DataFrame, products: DataFrame) -> DataFrame:
    """Ids that name more than one row of their dimension list."""
    dims = (
        stores.select(F.lit("store").alias("kind"), "id", "pos", "name")
        .unionByName(clerks.select(F.lit("clerk").alias("kind"), "id", "pos", "name"))
        .unionByName(products.select(F.lit("product").alias("kind"), "id", "pos", "name"))
    )
    return (
        dims.groupBy("kind", "id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_sort(F.collect_list("pos")).alias("positions"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("entries") > 1)
    )

