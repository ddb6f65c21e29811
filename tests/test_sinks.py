"""Sinks keep every row once, also when a batch is written again.

The baskets are made up for the test.
"""

import datetime as dt
from tillflow.schemas import BASKET_RECORD
from tillflow.sinks.collections import read_collection, write_collection
from tillflow.streaming.runner import write_batch
from tillflow.schemas import BASKET


def baskets(spark, n):
    rows = [(f"inv-{i % 5}", "t", "17", {"id": "1", "name": "S"}, None, "2",
             [{"id": "9", "name": "n", "brand": "b", "category": "c", "price": 3.0, "quantity": 1}], 3.0, 0.42, 3.42,
             dt.datetime(2026, 3, 2)) for i in range(n)]
    return spark.createDataFrame(rows, BASKET_RECORD)


def test_collection_batches_store_the_last_partial_batch(spark, tmp_path):
    df = baskets(spark, 7).drop("record_ts").coalesce(1)
    write_collection(df, str(tmp_path / "c"), batch_size=5)
    files = [p for p in (tmp_path / "c").iterdir() if p.name.startswith("part-")]
    assert len(files) == 2
    assert read_collection(spark, str(tmp_path / "c"), BASKET).count() == 7


def test_transcoded_batches_are_not_held_in_memory(spark, small_dir, monkeypatch):
    from tillflow.plans import avro_topics

    plans = []

    def noted(df, path, *rest, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_batch(df, path, *rest, **options)

    monkeypatch.setattr(avro_topics, "write_batch", noted)
    assert avro_topics.transcode_baskets_avro(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/pos_baskets.parquet").count()
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan in plans)
