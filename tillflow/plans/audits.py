"""Audits and distributions over stored baskets, payments and dimension lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.epochs import event_time
from tillflow.operators import quality, sketches
from tillflow.operators.rollups import tumble
from tillflow.operators.scans import max_before
from tillflow.session import work_dir
from tillflow.sources import tables


def dedupe_replayed_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per invoice, the first received, with the number of copies; written as a table."""
    out = f"{work_dir(spark, 'deduplicated-baskets')}/baskets"
    quality.dedupe_replayed(tables.baskets(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def unpaid_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket records no payment completes within seven days of record time."""
    return quality.unpaid(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir), "7 days")


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: basket total, distinct payments, their sum and a status."""
    return quality.reconcile(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir))


def basket_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets whose stored amounts disagree with those recomputed at 14% VAT."""
    return quality.price_audit(tables.baskets(spark, tables_dir), 0.14)


def dimension_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids naming more than one store, clerk or product."""
    return quality.dimension_id_conflicts(
        tables.stores(spark, tables_dir), tables.clerks(spark, tables_dir), tables.products(spark, tables_dir)
    )


def late_basket_records(spark: SparkSession, tables_dir: str, delay_seconds: int = 0, window: str = "5 minutes") -> DataFrame:
    """Basket records a watermark on sale time, with arrival in record-time order, would drop.

    The watermark a record meets is the greatest sale time over records
    received strictly before it, less ``delay_seconds``; the record is late
    when its window ends at or before that watermark.
    """
    rows = tables.baskets(spark, tables_dir).select(
        "invoice_number", F.col("store.id").alias("store_id"), "record_ts",
        event_time("sale_timestamp_epoc").alias("sale_ts"),
    ).where(F.col("sale_ts").isNotNull())
    marked = max_before(rows, "record_ts", "sale_ts", "_max_before")
    watermark = F.col("_max_before") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return (
        marked.withColumn("watermark", watermark)
        .where(tumble("sale_ts", window)["end"] <= F.col("watermark"))
        .select(
            "invoice_number", "store_id", "record_ts", "sale_ts", "watermark",
            (F.unix_seconds("watermark") - F.unix_seconds("sale_ts")).alias("lateness_seconds"),
        )
    )


def payment_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: distribution of payment delay after the sale."""
    return sketches.payment_lag_quantiles(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir))


def basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and local day: median and 90th percentile basket total."""
    return sketches.basket_value_quantiles(tables.baskets(spark, tables_dir), 2)


def distinct_products_per_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and local day: lines sold and approximate distinct products."""
    return sketches.distinct_products_per_store_day(tables.baskets(spark, tables_dir), 2)
