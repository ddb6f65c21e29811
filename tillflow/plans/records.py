"""Row-wise queries over stored baskets and payments: one output row per input row.

Every expression is a native Column function, so these run inside whole-stage
code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import documents, epochs, ids, money
from tillflow.operators import build, projections
from tillflow.plans.sales import STORE_UTC_OFFSET, default_store_id
from tillflow.sources import tables

DEFAULT_SEED = 42


def epoch_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment epoch text as a 64-bit integer, NULL for bad text."""
    return tables.payments(spark, tables_dir).select(
        "invoice_number", "pay_timestamp_epoc", epochs.epoch_long("pay_timestamp_epoc").alias("pay_epoc_bigint")
    )


def event_time_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale epoch text as a timestamp cut to whole seconds."""
    return tables.baskets(spark, tables_dir).select(
        "invoice_number", "sale_timestamp_epoc", epochs.event_time("sale_timestamp_epoc").alias("sale_ts")
    )


def epoch_text(spark: SparkSession, tables_dir: str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> DataFrame:
    """Sale epoch text written as UTC time text with ``pattern``."""
    return tables.baskets(spark, tables_dir).select(
        "invoice_number", "sale_timestamp_epoc", epochs.epoch_text("sale_timestamp_epoc", pattern).alias("sale_time_text")
    )


def time_strings(spark: SparkSession, tables_dir: str, offset: str = STORE_UTC_OFFSET) -> DataFrame:
    """Record time in the two wire forms: local ISO text at ``offset`` and epoch-millisecond text."""
    local_text, epoch_text_col = epochs.time_strings("record_ts", offset)
    return tables.baskets(spark, tables_dir).select(
        "invoice_number", "record_ts", local_text.alias("local_text"), epoch_text_col.alias("epoch_text")
    )


def to_fixed_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VAT of each basket's nett at 14% and 15%, rounded the way the tills round."""
    nett = F.col("nett")
    return tables.baskets(spark, tables_dir).select(
        "invoice_number",
        "nett",
        money.to_fixed(nett * F.lit(0.14)).alias("vat_14"),
        money.to_fixed(nett * F.lit(0.15)).alias("vat_15"),
    )


def row_uuid(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, salt: str = "fin") -> DataFrame:
    """A stable UUID-shaped id per distinct invoice number."""
    invoices = tables.baskets(spark, tables_dir).select("invoice_number").where(F.col("invoice_number").isNotNull()).distinct()
    return invoices.select("invoice_number", ids.row_uuid(seed, F.col("invoice_number"), salt).alias("uid"))


def epoch_as_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets with the sale epoch text replaced by a 64-bit integer."""
    return projections.epoch_as_long(tables.baskets(spark, tables_dir))


def epoch_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the epoch text replaced by UTC time text."""
    return projections.epoch_as_text(tables.payments(spark, tables_dir))


def payment_epoch_as_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the epoch text replaced by a 64-bit integer."""
    found = projections.epoch_as_long(tables.payments(spark, tables_dir), "payment")
    return found.select("invoice_number", "fin_transaction_id", "pay_datetime_ltz", "pay_epoc_bigint", "paid")


def basket_epoch_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets with the epoch text replaced by UTC time text."""
    found = projections.epoch_as_text(tables.baskets(spark, tables_dir), "basket")
    return found.select(
        "invoice_number", "sale_datetime_ltz", "sale_timestamp_str", "terminal_point", "nett", "vat", "total",
        "store", "clerk", "basket_items",
    )


def basket_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice, sale time text and store and clerk names and ids of each basket."""
    return projections.basket_headers(tables.baskets(spark, tables_dir))


def filter_store(spark: SparkSession, tables_dir: str, store_id: str | None = None) -> DataFrame:
    """Baskets of one store, matched on the nested store id (default: list position 7)."""
    store_id = store_id if store_id is not None else default_store_id(spark, tables_dir)
    return projections.filter_store(tables.baskets(spark, tables_dir), store_id)


def line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket line with sale time and line amount."""
    return projections.line_items(tables.baskets(spark, tables_dir))


def json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket as one JSON document with wire names, without null, empty or zero values."""
    return tables.baskets(spark, tables_dir).select(
        "invoice_number", documents.json_document(documents.wire_basket()).alias("document")
    )


def price_baskets(spark: SparkSession, tables_dir: str, vat_rate: float = 0.14) -> DataFrame:
    """nett, VAT and total of each basket recomputed from its lines."""
    return build.price_baskets(tables.baskets(spark, tables_dir), vat_rate)


def derive_payments(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One payment per distinct invoice, 0 to 359 seconds after the sale."""
    return build.derive_payments(tables.baskets(spark, tables_dir), seed, STORE_UTC_OFFSET)
