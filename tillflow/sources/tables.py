"""Stored point-of-sale tables: baskets, payments, topic records, spool files, dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POS_TABLES = (
    "pos_baskets",
    "pos_payments",
    "pos_stores",
    "pos_clerks",
    "pos_products",
    "wire_records",
    "spool_files",
    "pos_uploads",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a folder of Parquet tables named ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_baskets")


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_payments")


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_stores")


def clerks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_clerks")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_products")


def wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wire_records")


def spool_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spool_files")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream, with the schema of its files."""
    return stream_files(spark, table_path(tables_dir, name), max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream.

    A table stored as one file is streamed from its folder, filtered to that
    file's name; a table stored as a folder is streamed from the folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return reader.option("pathGlobFilter", stored.getName()).load(stored.getParent().toString())
    return reader.load(path)
