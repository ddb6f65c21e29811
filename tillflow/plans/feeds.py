"""Document collections fed to topics: baskets as they are inserted, and hourly sales as they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import rollups
from tillflow.operators.projections import line_items
from tillflow.plans.streams import Rollup, copy_batches, upsert_rollup
from tillflow.schemas import BASKET_COLUMNS
from tillflow.sinks.topics import protobuf_records
from tillflow.sinks.upsert import current_rows, keyed_records
from tillflow.sources import tables
from tillflow.streaming.runner import BATCH_COLUMN, NEW, Run, batch_folder_sink, read_batches, run_available


def collection_feed_to_topic(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Stream the documents inserted into the basket collection to the basket topic."""
    out = run.path(spark, "collection-feed")
    baskets = tables.stream_table(spark, tables_dir, "pos_baskets", run.max_files).select(*BASKET_COLUMNS, "record_ts")
    run_available(baskets, f"{out}/collection-checkpoint", batch_folder_sink(f"{out}/collection"))
    copy_batches(run, f"{out}/collection", baskets, f"{out}/topic", form=lambda batch: protobuf_records(batch, "basket"))
    return read_batches(spark, f"{out}/topic", RECORD)


# The columns that name a group of sales, over all collections.
GROUPS = ["store_id", "terminal_point", "brand", "product_id", "product_name"]
DOCUMENT = (
    "collection string, store_id string, terminal_point string, brand string, product_id string, "
    "product_name string, window_start timestamp, sales long, amount double"
)
RECORD = "key binary, value binary, timestamp timestamp"


def _lines(sales: DataFrame) -> DataFrame:
    return line_items(sales).where("sale_ts is not null")


def _rollup(name: str, ts: str, build, measure: str, counted=lambda sales: sales) -> Rollup:
    return Rollup(f"hourly-{name}", "within_7_days", ts, lambda sales: build(sales, "1 hour"), measure, counted)


# Each collection with its groups and the column that sums its money, if it has one.
COLLECTIONS = {
    "store": (_rollup("store", "record_ts", rollups.store_counts, "sales_per_store"), GROUPS[:1], None),
    "terminal": (
        _rollup("terminal", "sale_ts", rollups.terminal_totals, "sales_per_terminal"), GROUPS[:2], "total_per_terminal"
    ),
    "brand": (_rollup("brand", "sale_ts", rollups.brand_sales, "line_count", _lines), GROUPS[2:3], "nett_sales"),
    "product": (_rollup("product", "sale_ts", rollups.product_sales, "line_count", _lines), GROUPS[3:], "nett_sales"),
}


def _documents(rows: DataFrame, name: str) -> DataFrame:
    """The rows of one collection with the columns of all."""
    rollup, groups, amount = COLLECTIONS[name]
    return rows.select(
        F.lit(name).alias("collection"),
        *[F.col(c) if c in groups else F.lit(None).cast("string").alias(c) for c in GROUPS],
        "window_start",
        F.col(rollup.measure).alias("sales"),
        (F.col(amount) if amount else F.lit(None).cast("double")).alias("amount"),
    )


def sales_collections_to_topics(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """Hourly sales per store, terminal, brand and product, as their topics echo them.

    Each is a collection with one document per group and hour. A document that changes
    is sent to the collection's topic once, and every record of the topic is echoed as a
    JSON document. Returns the latest document of each group and hour.
    """
    out, keys, echoes = run.path(spark, "sales-topics"), ["collection", *GROUPS, "window_start"], []
    for name, (rollup, groups, _) in COLLECTIONS.items():
        held, table = upsert_rollup(spark, tables_dir, run, rollup, keys=[*groups, "window_start", "window_end"])
        copy_batches(
            run, table, held, f"{out}/{name}",
            form=lambda rows, name=name: keyed_records(_documents(rows, name), keys, "window_start"),
        )
        records = read_batches(spark, f"{out}/{name}", RECORD)
        copy_batches(run, f"{out}/{name}", records, f"{out}/{name}-echo", "text", lambda rows: rows.select(F.decode("value", "UTF-8")))
        echoes.append(read_batches(spark, f"{out}/{name}-echo", f"value string, {BATCH_COLUMN} int", "text", keep_batch=True))
    echoed = echoes[0]
    for more in echoes[1:]:
        echoed = echoed.unionByName(more)
    found = echoed.select(F.from_json("value", DOCUMENT).alias("document"), BATCH_COLUMN).select("document.*", BATCH_COLUMN)
    return current_rows(found, keys)
