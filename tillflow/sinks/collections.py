"""Document collections: nested rows inserted in batches.

With a document-store connector on the classpath, ``fmt`` names it and
``options`` carry its settings (never logged). Offline a collection is a folder
of JSON or Parquet files; given a ``batch_size``, each file is one insert batch
of at most so many documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_collection(
    df: DataFrame,
    target: str,
    batch_size: int | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> None:
    """Append every row of ``df`` to a collection, in batches of ``batch_size`` if it is given.

    Inserts, not upserts: repeated rows stay repeated. Each task flushes its
    last partial batch like any other.
    """
    files = fmt in ("json", "parquet", "orc")
    writer = df.write.mode("append").format(fmt)
    if batch_size is not None:
        if batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        writer = writer.option("maxRecordsPerFile" if files else "maxBatchSize", str(batch_size))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if files:
        writer.save(target)
    else:
        writer.option("collection", target).save()


def read_collection(spark: SparkSession, target: str, schema=None, fmt: str = "json") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)
