"""Streaming jobs over the stored tables, each read as a file stream.

Completed sales are joined once per join rule and staged; the roll-ups read
the staged table back as a stream with their own event time and watermark.
A job given a ``Run`` with a folder keeps its checkpoints there: called again,
also from another session, it continues where it stopped and writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.documents import json_document, wire_basket
from tillflow.operators import rollups
from tillflow.plans.sales import default_store_id
from tillflow.session import work_dir
from tillflow.sinks.upsert import keyed_records
from tillflow.sources import tables
from tillflow.sources.avro import encode_avro
from tillflow.sources.topics import decode_topic
from tillflow.streaming import pipeline
from tillflow.streaming.pairs import RULES, stage_pairs
from tillflow.streaming.runner import (
    AFTER_STREAM,
    NEW,
    Run,
    batch_folder_sink,
    dropped_by_watermark,
    read_batches,
    run_available,
    write_batch,
)

# Watermark delays, each longer than the longest lag it must bear. A sale completes up
# to seven days after its basket, which itself may be uploaded days late. Staged files of
# one micro-batch come in any order, so record time lags by as much as one input file spans.
RECORD_TIME_DELAY = "14 days"
SALE_TIME_DELAY = "21 days"

COMPLETED_SALE_SCHEMA_ID = 44
STORE_COUNT_SCHEMA_ID = 45
TERMINAL_KEYS = ["store_id", "terminal_point", "window_start", "window_end"]

# Documents repeat their field names, so they take about a tenth of the space.
PACKED_DOCUMENTS = {"compression": "gzip"}

_STAGES: dict[tuple, str] = {}


@dataclass(frozen=True)
class Rollup:
    """Windows over the sales of one join rule: ``ts`` is their clock, ``measure`` counts what ``counted`` gives."""

    name: str
    rule: str
    ts: str
    build: Callable[[DataFrame], DataFrame]
    measure: str = "sales_per_terminal"
    counted: Callable[[DataFrame], DataFrame] = lambda sales: sales

    @property
    def delay(self) -> str:
        return RECORD_TIME_DELAY if self.ts == "record_ts" else SALE_TIME_DELAY


def _store_counts(name: str, size: str) -> Rollup:
    return Rollup(name, "within_7_days", "record_ts", lambda s: rollups.store_counts(s, size), "sales_per_store")


def _terminal_totals(name: str, size: str, rule: str = "within_7_days") -> Rollup:
    return Rollup(name, rule, "sale_ts", lambda s: rollups.terminal_totals(s, size))


STORE_COUNTS_5MIN = _store_counts("store-counts-5min", "5 minutes")
STORE_COUNTS_HOURLY = _store_counts("store-counts-hourly", "1 hour")
TOTALS_5MIN_PAID_AFTER = _terminal_totals("terminal-totals-5min-paid-after", "5 minutes", "paid_after")
TOTALS_HOURLY_PAID_AFTER = _terminal_totals("terminal-totals-hourly-paid-after", "1 hour", "paid_after")


def staged_sales(spark: SparkSession, tables_dir: str, rule: str = "within_7_days", run: Run = NEW) -> tuple[str, object]:
    """Join the basket and payment streams by ``rule`` into a staged table; returns (path, schema).

    The stage is made once per session (or run folder) and input folder, and
    brought up to date from its checkpoint on every call.
    """
    key = (spark.sparkContext.applicationId, tables_dir, rule, run.folder)
    out = _STAGES.get(key) or run.path(spark, f"stage-{rule}")
    baskets = tables.stream_table(spark, tables_dir, "pos_baskets", run.max_files)
    payments = tables.stream_table(spark, tables_dir, "pos_payments", run.max_files)
    staged = stage_pairs(baskets, payments, RULES[rule], out)
    _STAGES[key] = out
    return staged


def _completed(spark: SparkSession, tables_dir: str, rule: str, run: Run, topic: str | None = None) -> DataFrame:
    """The staged pairs of a rule, also published to a topic as framed Avro records if one is named."""
    path, schema = staged_sales(spark, tables_dir, rule, run)
    if topic:
        out = run.path(spark, topic)
        ts = F.col("record_ts") if "record_ts" in schema.fieldNames() else F.col("sale_ts")
        cols = [c for c in schema.fieldNames() if c != "sale_ts"]
        write = batch_folder_sink(f"{out}/topic")
        run_available(
            run.read(spark, schema, path), f"{out}/topic-checkpoint",
            lambda b, i: write(encode_avro(b, COMPLETED_SALE_SCHEMA_ID, timestamp=ts, columns=cols), i),
        )
    return read_batches(spark, path, schema)


def stage_completed_sales(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """The staged completed-sale table: pairs within seven days of record time, with ``sale_ts``."""
    return _completed(spark, tables_dir, "within_7_days", run)


def completed_sales_within_7_days(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Completed sales joined as streams within seven days of record time, published to a topic."""
    return _completed(spark, tables_dir, "within_7_days", run, "completed-sales-topic").drop("sale_ts")


def completed_sales_paid_after(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Completed sales paid in a later second, joined as streams and appended to a topic."""
    return _completed(spark, tables_dir, "paid_after", run, "paid-after-topic").drop("sale_ts")


def completed_sales_paid_within_hour(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Completed sales paid in a later second and within the hour, joined as streams."""
    return _completed(spark, tables_dir, "paid_within_hour", run).drop("sale_ts")


def append_rollup(
    spark: SparkSession, tables_dir: str, run: Run, rollup: Rollup, chosen: Callable[[DataFrame], DataFrame] = lambda s: s
) -> tuple[DataFrame, str]:
    """Every window, closed ones as the stream emitted them, and the folder that holds them.

    Windows that are still open are added from the sales since the last closed one. Once
    input has ended they are stored too.
    """
    path, schema = staged_sales(spark, tables_dir, rollup.rule, run)
    out = run.path(spark, rollup.name)
    rolled = rollup.build(chosen(run.read(spark, schema, path)).withWatermark(rollup.ts, rollup.delay))
    result = pipeline.run_append_rollup(rolled, out, keep_all=True)
    sales = chosen(read_batches(spark, path, schema)).where(F.col(rollup.ts).isNotNull())
    emitted = read_batches(spark, result, rolled.schema)
    whole = emitted.unionByName(pipeline.open_windows(emitted, sales, rollup.ts, rollup.build))
    if run.last:
        write_batch(pipeline.open_windows(emitted, sales, rollup.ts, rollup.build), result, AFTER_STREAM)
        whole = read_batches(spark, result, rolled.schema)
    if run.folder:
        pipeline.require_all(whole, rollup.measure, sales)
    return whole, result


def upsert_rollup(
    spark: SparkSession, tables_dir: str, run: Run, rollup: Rollup, topic: bool = False, keys: list[str] = TERMINAL_KEYS
) -> tuple[DataFrame, str]:
    """The current rows of an upsert table and its folder; changed rows also go to a compacted topic if wanted."""
    path, schema = staged_sales(spark, tables_dir, rollup.rule, run)
    out = run.path(spark, rollup.name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(keyed_records(batch, keys, "window_end"), f"{out}/upsert_topic", batch_id)

    rolled = rollup.build(run.read(spark, schema, path).withWatermark(rollup.ts, rollup.delay))
    sales = read_batches(spark, path, schema).where(F.col(rollup.ts).isNotNull())
    current = pipeline.run_upsert_rollup(
        rolled, out, keys, rollup.measure, sales, rollup.build, rollup.counted(sales), publish if topic else None
    )
    return current, f"{out}/table"


def copy_batches(run: Run, source: str, rows: DataFrame, target: str, fmt: str = "parquet", form: Callable = lambda b: b) -> None:
    """Copy the committed batches of a folder to a topic or collection as they come, each once."""
    run_available(
        run.read(rows.sparkSession, rows.schema, source), f"{target}-checkpoint",
        lambda batch, batch_id: write_batch(form(batch), target, batch_id, fmt, PACKED_DOCUMENTS if fmt == "json" else None),
    )


def terminal_totals_5min(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Upsert table of 5-minute terminal totals over the staged sales, by sale time."""
    return upsert_rollup(spark, tables_dir, run, _terminal_totals("terminal-totals-5min", "5 minutes"), topic=True)[0]


def terminal_totals_hourly(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Upsert table of hourly terminal totals over the staged sales, by sale time."""
    return upsert_rollup(spark, tables_dir, run, _terminal_totals("terminal-totals-hourly", "1 hour"), topic=True)[0]


def terminal_totals_5min_paid_after(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """5-minute terminal totals of sales paid in a later second, each window appended once."""
    return append_rollup(spark, tables_dir, run, TOTALS_5MIN_PAID_AFTER)[0]


def terminal_totals_hourly_paid_after(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Hourly terminal totals of sales paid in a later second, each window appended once."""
    return append_rollup(spark, tables_dir, run, TOTALS_HOURLY_PAID_AFTER)[0]


def _published_store_counts(spark: SparkSession, tables_dir: str, run: Run, rollup: Rollup) -> DataFrame:
    """Store counts; each window goes to the store-count topic and collection once it is final."""
    counts, result = append_rollup(spark, tables_dir, run, rollup)
    out = run.path(spark, f"{rollup.name}-sinks")
    copy_batches(run, result, counts, f"{out}/collection", "json")
    copy_batches(run, result, counts, f"{out}/topic", form=lambda b: encode_avro(b, STORE_COUNT_SCHEMA_ID, timestamp=F.col("window_end")))
    return counts


def store_counts_5min(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """5-minute store counts by record time, each window emitted once to topic and collection."""
    return _published_store_counts(spark, tables_dir, run, STORE_COUNTS_5MIN)


def store_counts_hourly(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Hourly store counts by record time, each window emitted once to topic and collection."""
    return _published_store_counts(spark, tables_dir, run, STORE_COUNTS_HOURLY)


def terminal_counts_5min_one_store(
    spark: SparkSession, tables_dir: str, store_id: str | None = None, run: Run = NEW
) -> DataFrame:
    """5-minute terminal counts of one store by record time, each window emitted once."""
    store_id = store_id if store_id is not None else default_store_id(spark, tables_dir)
    counts = Rollup(
        f"terminal-counts-{store_id}", "within_7_days", "record_ts",
        lambda s: rollups.terminal_counts(s, "5 minutes").withColumn("store_id", F.lit(store_id)),
    )
    return append_rollup(spark, tables_dir, run, counts, lambda s: s.where(F.col("store.id") == F.lit(store_id)))[0]


def _terminal_counts(name: str) -> Rollup:
    return Rollup(name, "within_7_days", "record_ts", lambda s: rollups.terminal_counts(s, "1 hour"))


def terminal_counts_hourly(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Hourly terminal counts of all stores by record time, each window emitted once."""
    return append_rollup(spark, tables_dir, run, _terminal_counts("terminal-counts-hourly"))[0]


def terminal_counts_running(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Running hourly terminal counts by record time, updated per batch in an upsert table."""
    return upsert_rollup(spark, tables_dir, run, _terminal_counts("terminal-counts-running"))[0]


def sale_event_watermark(spark: SparkSession, tables_dir: str, window: str = "5 minutes") -> DataFrame:
    """Baskets per store in windows of whole-second sale time under a zero-delay watermark.

    Rows whose window has closed when they arrive are dropped by the
    watermark; Spark counts them in ``numRowsDroppedByWatermark``.
    """
    out = work_dir(spark, "sale-watermark")
    baskets = tables.stream_table(spark, tables_dir, "pos_baskets")
    timed = pipeline.with_event_time(baskets, "basket", "0 seconds")
    counts = (
        timed.groupBy(rollups.tumble("sale_ts", window).alias("window"), F.col("store.id").alias("store_id"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .select("store_id", *rollups.window_bounds(), "baskets")
    )
    reports = run_available(counts, f"{out}/checkpoint", batch_folder_sink(f"{out}/result"))
    dropped_by_watermark(spark, reports).write.json(f"{out}/dropped")
    return read_batches(spark, f"{out}/result", counts.schema)


def echo_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that the basket stream carries, as JSON."""
    out = work_dir(spark, "echo")
    docs = tables.stream_table(spark, tables_dir, "pos_baskets").select(
        "invoice_number", json_document(wire_basket()).alias("document")
    )
    run_available(docs, f"{out}/checkpoint", batch_folder_sink(f"{out}/documents"))
    return read_batches(spark, f"{out}/documents", docs.schema)


def preview_documents(documents: DataFrame, rows: int = 20) -> None:
    """Print the first documents on the console."""
    documents.show(rows, truncate=False)


# Collections, and the topics or roll-ups that are copied into them. Terminal totals are
# those of sales paid in a later second.
TOPIC_ROUTES = {"pb_salesbaskets": ("till_baskets", "basket"), "pb_salespayments": ("till_payments", "payment")}
ROLLUP_ROUTES = {
    "avro_sales_by_store_by_5min": STORE_COUNTS_5MIN,
    "avro_sales_by_store_by_hour": STORE_COUNTS_HOURLY,
    "avro_sales_by_store_by_terminal_5min_x": TOTALS_5MIN_PAID_AFTER,
    "avro_sales_by_store_by_terminal_hour_x": TOTALS_HOURLY_PAID_AFTER,
}


def route_topics_to_collections(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Copy decoded topics, completed sales and closed windows into their own collections.

    Each route is a streaming query with its own checkpoint, so every document arrives
    once however often the job is stopped; returns (collection, documents).
    """
    out = run.path(spark, "routes")
    for name, (topic, kind) in TOPIC_ROUTES.items():
        records = tables.stream_table(spark, tables_dir, "wire_records", run.max_files).where(F.col("topic") == topic)
        decoded = decode_topic(records, kind).where("reason IS NULL").drop("reason", "topic")
        run_available(
            decoded, f"{out}/{name}-checkpoint",
            lambda batch, batch_id, to=f"{out}/{name}": write_batch(batch, to, batch_id, "json", PACKED_DOCUMENTS),
        )
    path, schema = staged_sales(spark, tables_dir, "within_7_days", run)
    copy_batches(run, path, read_batches(spark, path, schema), f"{out}/pb_salescompleted", "json")
    for name, rollup in ROLLUP_ROUTES.items():
        windows, result = append_rollup(spark, tables_dir, run, rollup)
        copy_batches(run, result, windows, f"{out}/{name}", "json")
    counts = None
    for name in [*TOPIC_ROUTES, "pb_salescompleted", *ROLLUP_ROUTES]:
        # One column is enough to count documents.
        held = read_batches(spark, f"{out}/{name}", "record_ts string", fmt="json")
        part = held.agg(F.count(F.lit(1)).alias("documents")).select(F.lit(name).alias("collection"), "documents")
        counts = part if counts is None else counts.unionByName(part)
    return counts
