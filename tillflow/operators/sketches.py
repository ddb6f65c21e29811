"""Distributions and distinct counts per store.

Quantiles use ``percentile_approx``, which merges partial sketches from every
task, so a store with a large share of the data never lands whole on one
reducer. Distinct products are counted exactly: the (store, day, product)
keys are bounded by the dimension lists and the days covered, so two small
aggregations, the first partial before its shuffle, give the count within any
error bound, where HyperLogLog++ misses by one on small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.epochs import epoch_long

# Rank error of percentile_approx is 1/accuracy of the group's count.
QUANTILE_ACCURACY = 10_000


def local_day(ms: Column, utc_offset_hours: int = 2) -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset."""
    shifted = F.try_add(ms, F.lit(utc_offset_hours * 3_600_000))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000)).cast("int"))


def payment_lag_quantiles(baskets: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store: pairs, min and max lag, and approximate 50th, 90th, 99th percentile lag in seconds."""
    b = baskets.select(
        "invoice_number", F.col("store.id").alias("store_id"), epoch_long("sale_timestamp_epoc").alias("sale_ms")
    ).where(F.col("sale_ms").isNotNull())
    p = payments.select("invoice_number", epoch_long("pay_timestamp_epoc").alias("pay_ms")).where(
        F.col("pay_ms").isNotNull()
    )
    # A difference too large for 64 bits is taken in floating point.
    lag = F.coalesce(
        F.try_subtract("pay_ms", "sale_ms").cast("double"), F.col("pay_ms").cast("double") - F.col("sale_ms").cast("double")
    )
    pairs = b.join(p, "invoice_number").select("store_id", (lag / F.lit(1000.0)).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        pairs.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"), q.alias("_q"))
        .select(
            "store_id", "pairs", "min_lag", "max_lag",
            F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p90"), F.col("_q")[2].alias("lag_p99"),
        )
    )


def basket_value_quantiles(baskets: DataFrame, utc_offset_hours: int = 2) -> DataFrame:
    """Per store and local day: baskets, largest total, approximate median and 90th percentile total."""
    ms = epoch_long("sale_timestamp_epoc")
    rows = baskets.select(
        F.col("store.id").alias("store_id"), local_day(ms, utc_offset_hours).alias("local_day"), "total"
    ).where(F.col("local_day").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.groupBy("store_id", "local_day")
        .agg(F.count(F.lit(1)).alias("baskets"), F.max("total").alias("max_total"), q.alias("_q"))
        .select("store_id", "local_day", "baskets", "max_total", F.col("_q")[0].alias("total_p50"), F.col("_q")[1].alias("total_p90"))
    )


def distinct_products_per_store_day(baskets: DataFrame, utc_offset_hours: int = 2) -> DataFrame:
    """Per store and local day: lines sold and the number of distinct (id, name) products."""
    ms = epoch_long("sale_timestamp_epoc")
    lines = (
        baskets.select(
            F.col("store.id").alias("store_id"),
            local_day(ms, utc_offset_hours).alias("local_day"),
            F.explode("basket_items").alias("item"),
        )
        .where(F.col("local_day").isNotNull() & F.col("item.id").isNotNull())
    )
    per_product = lines.groupBy("store_id", "local_day", F.col("item.id"), F.col("item.name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_product.groupBy("store_id", "local_day").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("products_approx")
    )
