"""Row-wise projections and filters of baskets and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.epochs import epoch_long, epoch_text, event_time
from tillflow.functions.money import line_amount
from tillflow.schemas import BASKET_COLUMNS, PAYMENT_COLUMNS


def baskets_with_epoch(baskets: DataFrame, name: str = "sales_epoc_bigint") -> DataFrame:
    """Every column kept, plus the sale epoch as BIGINT."""
    return baskets.withColumn(name, epoch_long("sale_timestamp_epoc"))


def payments_with_epoch(payments: DataFrame, name: str = "pay_epoc_bigint") -> DataFrame:
    """Every column kept, plus the payment epoch as BIGINT."""
    return payments.withColumn(name, epoch_long("pay_timestamp_epoc"))


# The epoch column of each record kind, and what its replacements are called.
EPOCHS = {
    "basket": ("sale_timestamp_epoc", "sale_epoc_bigint", "sale_timestamp_str", BASKET_COLUMNS),
    "payment": ("pay_timestamp_epoc", "pay_epoc_bigint", "pay_timestamp_str", PAYMENT_COLUMNS),
}


def epoch_as_long(records: DataFrame, kind: str = "basket") -> DataFrame:
    """The columns of baskets or payments with the epoch text replaced by BIGINT."""
    text, name, _, columns = EPOCHS[kind]
    return records.select(*[c for c in columns if c != text], epoch_long(text).alias(name))


def epoch_as_text(records: DataFrame, kind: str = "payment", pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSS") -> DataFrame:
    """The columns of baskets or payments with the epoch text replaced by UTC time text."""
    text, _, name, columns = EPOCHS[kind]
    return records.select(*[c for c in columns if c != text], epoch_text(text, pattern).alias(name))


def basket_headers(baskets: DataFrame) -> DataFrame:
    """Invoice, UTC sale time text, and store and clerk names and ids."""
    return baskets.select(
        "invoice_number",
        epoch_text("sale_timestamp_epoc", "yyyy-MM-dd HH:mm:ss.SSS").alias("sale_time_text"),
        F.col("store.name").alias("store_name"),
        F.col("store.id").alias("store_id"),
        F.col("clerk.name").alias("clerk_name"),
        F.col("clerk.id").alias("clerk_id"),
    )


def filter_store(df: DataFrame, store_id: str) -> DataFrame:
    """Rows whose nested store id equals ``store_id`` exactly."""
    return df.where(F.col("store.id") == F.lit(store_id))


def line_items(baskets: DataFrame) -> DataFrame:
    """One row per basket line, with its 0-based position, sale time and amount.

    NULL or empty item arrays give no rows; repeated products stay separate lines.
    """
    sale_ts = F.col("sale_ts") if "sale_ts" in baskets.columns else event_time("sale_timestamp_epoc")
    lines = baskets.select(
        "invoice_number",
        F.col("store.id").alias("store_id"),
        sale_ts.alias("sale_ts"),
        F.posexplode("basket_items").alias("line_no", "item"),
    )
    return lines.select(
        "invoice_number",
        "store_id",
        F.col("line_no").cast("int").alias("line_no"),
        "sale_ts",
        F.col("item.id").alias("product_id"),
        F.col("item.name").alias("product_name"),
        F.col("item.brand").alias("brand"),
        F.col("item.category").alias("category"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
        line_amount(F.col("item.price"), F.col("item.quantity")).alias("amount"),
    )
