"""Hourly store sales that are published when the hour closes and corrected afterwards.

Tills that work offline upload baskets late, and baskets are sent again with other
content. An invoice counts once, by its latest record, so each record is a change: it
adds its sale to an hour and takes back what the record before it had added. The last
record of each invoice is the only state, kept in a table of its own. An hour's first figures are the sum of the
changes before its close, its final figures the sum of all, and neither depends on how
the input falls into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.epochs import epoch_long, millis_to_timestamp
from tillflow.functions.money import cents
from tillflow.sinks.upsert import compact, current_rows, keyed_records, read_changes
from tillflow.streaming.runner import AFTER_STREAM, BATCH_COLUMN, Run, read_batches, run_available, write_batch

HOUR_MS = 3_600_000
KEYS = ["store_id", "window_start"]
CHANGE = "store_id string, hour long, known long, sales long, cents long"
RECORD = "invoice_number string, known long, sale struct<store_id: string, hour: long, cents: long>"
FIGURES = (
    "store_id string, window_start timestamp, first_sales long, first_total decimal(38,2), "
    "final_sales long, final_total decimal(38,2)"
)


def sale_records(uploads: DataFrame) -> DataFrame:
    """When each basket record was known, and the store, hour and amount of its sale.

    ``known`` is the record's time in microseconds, ``hour`` the start of the hour in
    milliseconds. Records without an invoice or sale time are left out.
    """
    ms = epoch_long("sale_timestamp_epoc")
    sale = F.struct(
        F.col("store.id").alias("store_id"),
        F.try_subtract(ms, F.pmod(ms, F.lit(HOUR_MS))).alias("hour"),
        (cents(F.col("total")) * 100).cast("long").alias("cents"),
    )
    rows = uploads.select("invoice_number", F.unix_micros("record_ts").alias("known"), sale.alias("sale"))
    return rows.where("invoice_number is not null and known is not null and sale.hour is not null")


def in_turn(records: DataFrame, latest: DataFrame) -> DataFrame:
    """New records of each invoice with the sale ``before`` them, which is null for the first.

    ``latest`` holds the last record of earlier batches. Records that are not later than
    that one are left out, and so are copies.
    """
    rows = records.withColumn("new", F.lit(True)).unionByName(latest.withColumn("new", F.lit(False)))
    first = F.min(F.struct("new", "sale"))
    rows = rows.repartition("invoice_number").groupBy("invoice_number", "known").agg(first.alias("first"))
    rows = rows.select("invoice_number", "known", "first.*")
    invoice = Window.partitionBy("invoice_number")
    held = F.max(F.when(~F.col("new"), F.col("known"))).over(invoice)
    rows = rows.withColumn("held", held).where("held is null or known >= held").drop("held")
    return rows.withColumn("before", F.lag("sale").over(invoice.orderBy("known"))).where("new").drop("new")


def sale_changes(turns: DataFrame) -> DataFrame:
    """What each record adds to the hour of its sale, and takes back from that of the record before."""

    def change(sale: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{sale}.store_id").alias("store_id"), F.col(f"{sale}.hour").alias("hour"), F.col("known"),
            F.lit(sign).cast("long").alias("sales"), (F.col(f"{sale}.cents") * sign).alias("cents"),
        )

    both = F.array(change("sale", 1), F.when(F.col("before").isNotNull(), change("before", -1)))
    changed = turns.where(~F.col("sale").eqNullSafe(F.col("before")))
    return changed.select(F.inline(F.filter(both, lambda own: own.isNotNull())))


def closing_time(delay: str) -> Column:
    """When the hour that starts at ``window_start`` closes."""
    return F.col("window_start") + F.expr("interval 1 hour") + F.expr(f"interval {delay}")


def restated_hours(uploads: DataFrame, run: Run, out: str, delay: str = "0 seconds") -> DataFrame:
    """First and final figures of every store and hour, from the start of the run on.

    Records for a compacted topic go to ``<out>/topic``: an hour's figures when it
    closes, and again each time they are corrected.
    """
    spark, table = uploads.sparkSession, f"{out}/table"
    schema, record = (spark.createDataFrame([], columns).schema for columns in (FIGURES, RECORD))

    def figures(before: int) -> DataFrame:
        numbered = read_changes(spark, table, schema)
        return current_rows(numbered.where(F.col(BATCH_COLUMN) < before), KEYS).select(*schema.names)

    def clock(batch_id: int) -> int | None:
        held = read_batches(spark, f"{out}/clock", "known long", chosen=lambda batch: batch == batch_id)
        return held.agg(F.max("known")).first()[0]

    def publish(rows: DataFrame, batch_id: int) -> None:
        write_batch(keyed_records(rows, KEYS, "window_start"), f"{out}/topic", batch_id)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/records", batch_id)
        records = read_batches(spark, f"{out}/records", record, chosen=lambda b: b == batch_id)
        held = current_rows(read_changes(spark, f"{out}/latest", record).where(F.col(BATCH_COLUMN) < batch_id), ["invoice_number"])
        turns = in_turn(records, held.join(records, "invoice_number", "left_semi"))
        write_batch(sale_changes(turns), f"{out}/changes", batch_id)
        last = turns.groupBy("invoice_number").agg(F.max("known").alias("known"), F.max_by("sale", "known").alias("sale"))
        write_batch(last, f"{out}/latest", batch_id)
        changes = read_batches(spark, f"{out}/changes", CHANGE, chosen=lambda b: b == batch_id)
        changes = changes.withColumn("window_start", millis_to_timestamp(F.col("hour")))
        early = F.timestamp_micros("known") < closing_time(delay)
        added = changes.groupBy(*KEYS).agg(
            F.sum(F.when(early, F.col("sales")).otherwise(0)).alias("first_sales"),
            F.sum(F.when(early, F.col("cents")).otherwise(0)).alias("first_total"),
            F.sum("sales").alias("final_sales"),
            F.sum("cents").alias("final_total"),
        )
        before = figures(batch_id)
        rows = added.select(
            *KEYS, *[(F.col(c) / (1 if c.endswith("sales") else 100)).cast(schema[c].dataType).alias(c) for c in schema.names[2:]]
        )
        touched = rows.select(*KEYS)
        same = before["store_id"].eqNullSafe(touched["store_id"]) & (before["window_start"] == touched["window_start"])
        total = before.join(touched, same, "left_semi").unionByName(rows).groupBy(*KEYS).agg(
            *[F.sum(c).cast(schema[c].dataType).alias(c) for c in schema.names[2:]]
        )
        write_batch(total, table, batch_id)

        until = clock(batch_id - 1) or 0
        now = max(until, changes.agg(F.max("known")).first()[0] or 0)
        write_batch(spark.createDataFrame([(now,)], "known long"), f"{out}/clock", batch_id)
        closes, changed = F.unix_micros(closing_time(delay)), read_changes(spark, table, schema).where(F.col(BATCH_COLUMN) == batch_id)
        due = figures(batch_id + 1).where((closes > until) & (closes <= now))
        publish(due.unionByName(changed.where(closes <= until).select(*schema.names)), batch_id)

    run_available(sale_records(uploads), f"{out}/checkpoint", sink)
    compact(spark, table, schema, KEYS)
    compact(spark, f"{out}/latest", record, ["invoice_number"])
    found = figures(AFTER_STREAM).where("first_sales > 0 or final_sales > 0")
    if run.last:
        done = max(read_batches(spark, f"{out}/clock", "known long").agg(F.max("known")).first()[0] or 0, 0)
        publish(found.where(F.unix_micros(closing_time(delay)) > done), AFTER_STREAM)
    return found.select(*[F.col(c).cast("double").alias(c) if c.endswith("total") else F.col(c) for c in schema.names])
