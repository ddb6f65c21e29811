"""Jobs over all records of an invoice, clerk or store: corrections, misspelt numbers, shifts, debts, one basket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import history
from tillflow.session import work_dir
from tillflow.sources import spool, tables
from tillflow.sources.topics import TOPIC_OF_KIND, decode_topic


def replay_content_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded invoices that were sent again with other content, and which columns changed."""
    return history.content_changes(tables.read_table(spark, tables_dir, "pos_uploads"))


def relink_unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that miss their basket, with the basket whose number was only written differently."""
    return history.relinked_payments(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir))


def clerk_shifts(spark: SparkSession, tables_dir: str, max_gap: str = "2 hours") -> DataFrame:
    """The shifts that clerks worked, with all stores in which their badge sold."""
    uploads = tables.read_table(spark, tables_dir, "pos_uploads")
    return history.clerk_shifts(tables.baskets(spark, tables_dir).unionByName(uploads), max_gap)


def unsettled_sales_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store was still owed at the end of every trading day, by age of the sale."""
    return history.settlement_ageing(tables.baskets(spark, tables_dir), tables.payments(spark, tables_dir))


def unify_basket_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice from topics, collections, offline uploads and spool files: its latest record.

    The table is written, and what can't be decoded is set aside next to it.
    """
    out = work_dir(spark, "unified-baskets")
    records = tables.wire_records(spark, tables_dir).where(F.col("topic") == TOPIC_OF_KIND["basket"])
    decode_topic(records, "basket").write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    bad = records.where("reason is not null").select("topic", "topic_partition", "topic_offset", "reason")
    bad.write.parquet(f"{out}/undecodable-records")

    files = tables.spool_files(spark, tables_dir)
    spool.conform_documents(spool.split_documents(files), "basket").write.parquet(f"{out}/documents")
    documents = spark.read.parquet(f"{out}/documents")
    spool.set_aside(documents).write.parquet(f"{out}/cut-documents")
    written = files.select("file_name", F.col("written_ts").alias("record_ts"))

    sources = {
        "pos_baskets": tables.baskets(spark, tables_dir),
        "pos_uploads": tables.read_table(spark, tables_dir, "pos_uploads"),
        "wire_records": records.where("reason is null"),
        "spool_files": documents.where("reason is null").join(written, "file_name"),
    }
    history.latest_of_each(sources).write.parquet(f"{out}/baskets")
    return spark.read.parquet(f"{out}/baskets")
