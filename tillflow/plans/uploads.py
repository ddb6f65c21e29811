"""Baskets of tills that work offline and upload them hours after the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources import tables
from tillflow.streaming.restatements import restated_hours
from tillflow.streaming.runner import NEW, Run


def store_hour_restatements(spark: SparkSession, tables_dir: str, run: Run = NEW, delay: str = "0 seconds") -> DataFrame:
    """Each store's sales per UTC hour, as known when the hour closed and after all corrections.

    An hour closes ``delay`` after its end.
    """
    uploads = tables.stream_table(spark, tables_dir, "pos_uploads", run.max_files)
    return restated_hours(uploads, run, run.path(spark, "store-hour-restatements"), delay)
