"""Tumbling-window roll-ups of completed sales and their lines.

Windows are epoch-aligned, start included and end excluded. Each roll-up is a
single ``groupBy(window, keys).agg(...)``: Spark aggregates partially before the
shuffle, so a store holding a large share of sales costs one partial row per
task, not a hot reducer. The same functions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.epochs import epoch_long, event_time, millis_to_timestamp, offset_minutes
from tillflow.functions.money import CENTS, exact_sum
from tillflow.operators.projections import line_items


def window_bounds(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` of a window struct."""
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]


def _local_day_start(utc_offset: str) -> str:
    """Window start time that makes daily windows begin at local midnight."""
    minutes = (-offset_minutes(utc_offset)) % (24 * 60)
    return f"{minutes} minutes"


def tumble(ts: Column | str, size: str, utc_offset: str | None = None) -> Column:
    """A tumbling window of ``size``; daily windows start at local midnight of ``utc_offset``."""
    if utc_offset is not None:
        return F.window(ts, size, startTime=_local_day_start(utc_offset))
    return F.window(ts, size)


def with_sale_time(sales: DataFrame) -> DataFrame:
    """Add ``sale_ts`` (whole seconds of the sale epoch) unless it is there already."""
    if "sale_ts" in sales.columns:
        return sales
    return sales.withColumn("sale_ts", event_time("sale_timestamp_epoc"))


def store_counts(sales: DataFrame, size: str, ts: str = "record_ts") -> DataFrame:
    """Completed sales per store id and window; a store id with two names is one group."""
    return (
        sales.where(F.col(ts).isNotNull())
        .groupBy(tumble(ts, size).alias("window"), F.col("store.id").alias("store_id"))
        .agg(F.count(F.lit(1)).alias("sales_per_store"))
        .select("store_id", F.col("store_id").alias("storeid"), *window_bounds(), "sales_per_store")
    )


def terminal_counts(sales: DataFrame, size: str, store_id: str | None = None, ts: str = "record_ts") -> DataFrame:
    """Completed sales per store, terminal and window; optionally for one store only."""
    if store_id is not None:
        sales = sales.where(F.col("store.id") == F.lit(store_id))
    return (
        sales.where(F.col(ts).isNotNull())
        .groupBy(tumble(ts, size).alias("window"), F.col("store.id").alias("store_id"), "terminal_point")
        .agg(F.count(F.lit(1)).alias("sales_per_terminal"))
        .select("store_id", "terminal_point", *window_bounds(), "sales_per_terminal")
    )


def terminal_totals(sales: DataFrame, size: str, ts: str = "sale_ts") -> DataFrame:
    """Count and exact total (VAT included) of completed sales per store, terminal and window."""
    sales = with_sale_time(sales) if ts == "sale_ts" else sales
    return (
        sales.where(F.col(ts).isNotNull())
        .groupBy(tumble(ts, size).alias("window"), F.col("store.id").alias("store_id"), "terminal_point")
        .agg(F.count(F.lit(1)).alias("sales_per_terminal"), exact_sum(F.col("total")).alias("total_per_terminal"))
        .select("store_id", "terminal_point", *window_bounds(), "sales_per_terminal", "total_per_terminal")
    )


def _line_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint"))).alias("units"),
        F.coalesce(F.sum(F.col("price").cast(CENTS) * F.col("quantity")), F.lit(0).cast(CENTS))
        .cast("double")
        .alias("nett_sales"),
    ]


def brand_sales(sales: DataFrame, size: str, utc_offset: str | None = None) -> DataFrame:
    """Line count, units and nett sales (before VAT) per brand and window of sale time."""
    lines = line_items(sales).where(F.col("sale_ts").isNotNull())
    return (
        lines.groupBy(tumble("sale_ts", size, utc_offset).alias("window"), "brand")
        .agg(*_line_measures())
        .select("brand", *window_bounds(), "line_count", "units", "nett_sales")
    )


def product_sales(sales: DataFrame, size: str, utc_offset: str | None = None) -> DataFrame:
    """As :func:`brand_sales`, per product id and name: one id with two names is two rows."""
    lines = line_items(sales).where(F.col("sale_ts").isNotNull())
    return (
        lines.groupBy(tumble("sale_ts", size, utc_offset).alias("window"), "product_id", "product_name")
        .agg(*_line_measures())
        .select("product_id", "product_name", *window_bounds(), "line_count", "units", "nett_sales")
    )


def category_sales(sales: DataFrame, size: str, utc_offset: str | None = None) -> DataFrame:
    """As :func:`brand_sales`, per product category."""
    lines = line_items(sales).where(F.col("sale_ts").isNotNull())
    return (
        lines.groupBy(tumble("sale_ts", size, utc_offset).alias("window"), "category")
        .agg(*_line_measures())
        .select("category", *window_bounds(), "line_count", "units", "nett_sales")
    )


def store_hour_profile(sales: DataFrame, utc_offset: str = "+02:00") -> DataFrame:
    """Completed sales per store by local weekday (1 = Monday) and local hour of sale time:
    count, exact total and average basket total."""
    sales = with_sale_time(sales).where(F.col("sale_ts").isNotNull())
    local = F.col("sale_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes(utc_offset)))
    shifted = F.to_utc_timestamp(local, F.current_timezone())
    total = F.sum(F.col("total").cast(CENTS))
    return (
        sales.groupBy(
            F.col("store.id").alias("store_id"),
            (F.weekday(shifted) + 1).alias("local_weekday"),
            F.hour(shifted).alias("local_hour"),
        )
        .agg(F.count(F.lit(1)).alias("sales"), total.alias("_total"))
        .select(
            "store_id", "local_weekday", "local_hour", "sales",
            F.col("_total").cast("double").alias("total"),
            (F.col("_total") / F.col("sales")).cast("decimal(18,2)").cast("double").alias("average_basket"),
        )
    )


def clerk_sales(sales: DataFrame, clerks: DataFrame, size: str = "1 day", utc_offset: str | None = "+02:00") -> DataFrame:
    """Completed sales and exact totals per clerk id and window of sale time; ``listed`` says
    whether the id is in the clerk list (NULL for sales without a clerk)."""
    sales = with_sale_time(sales).where(F.col("sale_ts").isNotNull())
    rolled = (
        sales.groupBy(tumble("sale_ts", size, utc_offset).alias("window"), F.col("clerk.id").alias("clerk_id"))
        .agg(F.count(F.lit(1)).alias("sales"), exact_sum(F.col("total")).alias("total"))
    )
    known = clerks.select(F.col("id").alias("clerk_id")).distinct().withColumn("_listed", F.lit(True))
    return rolled.join(known, "clerk_id", "left").select(
        "clerk_id", *window_bounds(), "sales", "total",
        F.when(F.col("clerk_id").isNotNull(), F.coalesce(F.col("_listed"), F.lit(False))).alias("listed"),
    )


def run_summary(baskets: DataFrame) -> DataFrame:
    """First and last sale time, elapsed seconds, records and records per second of a run."""
    ms = epoch_long("sale_timestamp_epoc")
    agg = baskets.agg(
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
        F.count(F.lit(1)).alias("record_count"),
    )
    elapsed = (F.col("last_ms") - F.col("first_ms")).cast("double") / F.lit(1000.0)
    return agg.select(
        millis_to_timestamp(F.col("first_ms")).alias("run_start"),
        millis_to_timestamp(F.col("last_ms")).alias("run_end"),
        elapsed.alias("elapsed_seconds"),
        F.col("record_count"),
        F.when(elapsed != 0, F.col("record_count").cast("double") / elapsed).alias("transactions_per_second"),
    )
