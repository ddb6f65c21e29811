"""Completed sales and their roll-ups over stored basket and payment tables.

Each function takes a session and a folder of Parquet tables and returns the
result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import joins, rollups
from tillflow.session import work_dir
from tillflow.sinks.collections import read_collection, write_collection
from tillflow.sources import tables

# Local time of the stores, for daily windows and local text.
STORE_UTC_OFFSET = "+02:00"


def completed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets and payments whose record times lie within seven days of each other."""
    return joins.join_within(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir), "7 days")


def sold_items(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Completed sales whose items hold only the named fields, read as such; the other fields are null."""
    baskets = tables.baskets(spark, tables_dir)
    held = F.arrays_zip(*[F.col(f"basket_items.{name}").alias(name) for name in fields])

    def item(row: Column) -> Column:
        types = baskets.schema["basket_items"].dataType.elementType
        return F.struct(*[(row[f.name] if f.name in fields else F.lit(None).cast(f.dataType)).alias(f.name) for f in types])

    narrow = baskets.withColumn("basket_items", F.transform(held, item))
    return joins.join_within(narrow, tables.payments(spark, tables_dir), "7 days")


def completed_sales_paid_within_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales paid in a later whole second than the sale and less than an hour after it."""
    return joins.join_paid_within(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir), "1 hour")


def completed_sales_paid_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales paid in a later whole second than the sale, with no upper bound."""
    return joins.join_paid_after(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir))


def merge_stored_collections(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sales from the stored basket and payment collections, with no time condition.

    The completed sales are inserted into their own collection and read back.
    """
    merged = joins.merge_collections(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir))
    target = f"{work_dir(spark, 'completed-sales-collection')}/salescompleted"
    write_collection(merged, target, fmt=fmt)
    return read_collection(spark, target, merged.schema, fmt=fmt)


def terminal_totals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total of completed sales per store and terminal per hour of sale time."""
    return rollups.terminal_totals(completed_sales(spark, tables_dir), "1 hour")


def terminal_totals_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total of completed sales per store and terminal per 5 minutes of sale time."""
    return rollups.terminal_totals(completed_sales(spark, tables_dir), "5 minutes")


def terminal_totals_hourly_paid_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly terminal totals over sales paid in a later second."""
    return rollups.terminal_totals(completed_sales_paid_after(spark, tables_dir), "1 hour")


def terminal_totals_5min_paid_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute terminal totals over sales paid in a later second."""
    return rollups.terminal_totals(completed_sales_paid_after(spark, tables_dir), "5 minutes")


def store_counts_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per store per 5 minutes of record time."""
    return rollups.store_counts(completed_sales(spark, tables_dir), "5 minutes")


def store_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per store per hour of record time."""
    return rollups.store_counts(completed_sales(spark, tables_dir), "1 hour")


def default_store_id(spark: SparkSession, tables_dir: str, pos: int = 7) -> str:
    """Id of the store at a position in the store list (the list is a small fixed table)."""
    row = tables.stores(spark, tables_dir).where(f"pos = {int(pos)}").select("id").first()
    if row is None:
        raise ValueError(f"no store at position {pos}")
    return row["id"]


def terminal_counts_5min_one_store(spark: SparkSession, tables_dir: str, store_id: str | None = None) -> DataFrame:
    """Completed sales per terminal of one store per 5 minutes of record time."""
    store_id = store_id if store_id is not None else default_store_id(spark, tables_dir)
    return rollups.terminal_counts(completed_sales(spark, tables_dir), "5 minutes", store_id=store_id)


def terminal_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per store and terminal per hour of record time."""
    return rollups.terminal_counts(completed_sales(spark, tables_dir), "1 hour")


def brand_sales_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold lines per brand per hour of sale time."""
    return rollups.brand_sales(sold_items(spark, tables_dir, "brand", "price", "quantity"), "1 hour")


def brand_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold lines per brand per local day."""
    return rollups.brand_sales(sold_items(spark, tables_dir, "brand", "price", "quantity"), "1 day", STORE_UTC_OFFSET)


def product_sales_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold lines per product per hour of sale time."""
    return rollups.product_sales(sold_items(spark, tables_dir, "id", "name", "price", "quantity"), "1 hour")


def product_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold lines per product per local day."""
    return rollups.product_sales(sold_items(spark, tables_dir, "id", "name", "price", "quantity"), "1 day", STORE_UTC_OFFSET)


def category_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold lines per product category per local day: shelf planning across stores."""
    return rollups.category_sales(sold_items(spark, tables_dir, "category", "price", "quantity"), "1 day", STORE_UTC_OFFSET)


def store_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per store by local weekday and hour, for staffing terminals."""
    return rollups.store_hour_profile(completed_sales(spark, tables_dir), STORE_UTC_OFFSET)


def clerk_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per clerk per local day, with clerks missing from the clerk list marked."""
    return rollups.clerk_sales(completed_sales(spark, tables_dir), tables.clerks(spark, tables_dir), "1 day", STORE_UTC_OFFSET)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, size and rate of the stored run of basket records."""
    return rollups.run_summary(tables.baskets(spark, tables_dir))
