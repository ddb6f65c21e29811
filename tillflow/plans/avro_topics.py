"""Avro topics: payments appended as framed Avro, and the basket and payment
streams transcoded from the tills' records into Avro with their epochs as
64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.projections import baskets_with_epoch, payments_with_epoch
from tillflow.session import work_dir
from tillflow.sources import tables
from tillflow.sources.avro import avro_schema, decode_avro, encode_avro
from tillflow.streaming.runner import NEW, Run, read_batches, run_available, write_batch, write_once

# Schema ids under which this library registers its Avro writer schemas.
PAYMENT_AVRO_SCHEMA_ID = 41
BASKET_TRANSCODE_SCHEMA_ID = 42
PAYMENT_TRANSCODE_SCHEMA_ID = 43

PAYMENT_TOPIC_COLUMNS = ["invoice_number", "pay_datetime_ltz", "pay_timestamp_epoc", "paid", "fin_transaction_id", "record_ts"]


def register_schema(spark: SparkSession, registry_dir: str, schema_id: int, schema_json: str) -> None:
    """Store a writer schema under its id, as one small JSON file per id."""
    folder = f"{registry_dir}/id={int(schema_id)}"
    schema_row = spark.createDataFrame([(int(schema_id), schema_json)], "id int, schema string").coalesce(1)
    write_once(schema_row, folder, lambda d, f: d.write.mode("append").json(f))


def write_avro_topic(spark: SparkSession, tables_dir: str, schema_id: int = PAYMENT_AVRO_SCHEMA_ID) -> DataFrame:
    """Payments appended to a topic as framed Avro records, all columns in the value."""
    payments = tables.payments(spark, tables_dir).select(*PAYMENT_TOPIC_COLUMNS)
    out = work_dir(spark, "payment-avro-topic")
    register_schema(spark, f"{out}/registry", schema_id, avro_schema(payments.schema, "payment"))
    encode_avro(payments, schema_id).write.mode("append").parquet(f"{out}/topic")
    return spark.read.parquet(f"{out}/topic")


def _transcode(
    spark: SparkSession, tables_dir: str, table: str, with_epoch, schema_id: int, name: str, run: Run
) -> DataFrame:
    stream = with_epoch(tables.stream_table(spark, tables_dir, table, run.max_files))
    out = run.path(spark, f"transcode-{name}")
    register_schema(spark, f"{out}/registry", schema_id, avro_schema(stream.schema, name))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/rows", batch_id)
        rows = read_batches(batch.sparkSession, f"{out}/rows", stream.schema, chosen=lambda b: b == batch_id)
        write_batch(encode_avro(rows, schema_id), f"{out}/topic", batch_id)

    run_available(stream, f"{out}/checkpoint", sink)
    return read_batches(spark, f"{out}/rows", stream.schema)


def transcode_baskets_avro(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """The basket stream rewritten as Avro, with ``sales_epoc_bigint`` added."""
    return _transcode(spark, tables_dir, "pos_baskets", baskets_with_epoch, BASKET_TRANSCODE_SCHEMA_ID, "basket", run)


def transcode_payments_avro(spark: SparkSession, tables_dir: str, run: Run = NEW) -> DataFrame:
    """The payment stream rewritten as Avro, with ``pay_epoc_bigint`` added."""
    return _transcode(spark, tables_dir, "pos_payments", payments_with_epoch, PAYMENT_TRANSCODE_SCHEMA_ID, "payment", run)


def decode_avro_records(records: DataFrame, writer_schema, columns: list[str] | None = None) -> DataFrame:
    """Declared columns of framed Avro records plus ``record_ts``; undecodable values are dropped."""
    decoded = decode_avro(records, writer_schema, columns)
    return decoded.where(F.col("_decoded")).drop("_decoded")
