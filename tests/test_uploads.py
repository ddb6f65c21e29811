"""Restated hours: the same figures for any batches, with the first ones fixed at the close."""

import datetime as dt
import json

import pytest
from test_streams import in_parts

from oracle import diff
from tillflow.plans import sql, uploads
from tillflow.schemas import BASKET_RECORD
from tillflow.streaming.runner import Run, read_batches

T0 = dt.datetime(2026, 3, 2, 10)


@pytest.mark.parametrize("delay", ["0 seconds", "3 hours"])
def test_figures_do_not_depend_on_batches(spark, small_dir, tmp_path, delay):
    tables, expected = str(tmp_path / "tables"), sql.text("store_hour_restatements")
    expected = expected.replace("INTERVAL 1 HOUR", f"(INTERVAL 1 HOUR + INTERVAL {delay})")
    assert diff(uploads.store_hour_restatements(spark, small_dir, delay=delay), expected, small_dir) is None
    add = in_parts(spark, small_dir, tables, "pos_uploads", 5)
    for part in range(5):
        add()
        if part in (0, 3, 4):
            found = uploads.store_hour_restatements(spark, tables, Run(str(tmp_path / "run"), max_files=1), delay)
    assert diff(found, expected, small_dir) is None


def test_odd_uploads(spark, odd_dir):
    assert diff(uploads.store_hour_restatements(spark, odd_dir), sql.text("store_hour_restatements"), odd_dir) is None


def test_hours_are_published_at_their_close_and_when_corrected(spark, tmp_path):
    """Made-up uploads of one store."""
    tables, run = str(tmp_path / "tables"), Run(str(tmp_path / "run"))

    def basket(invoice, sold, known, total):
        epoch = str(int((T0 + dt.timedelta(minutes=sold)).replace(tzinfo=dt.UTC).timestamp() * 1000))
        return (invoice, "", epoch, ("1", "s"), None, "1", [], 1.0, 0.14, total, T0 + dt.timedelta(minutes=known))

    batches = [
        ([basket("a", 5, 5, 2.0), basket("b", 6, 7, 3.0)], []),
        ([basket("c", 70, 70, 1.0)], [(2, 5.0, 2, 5.0)]),
        ([basket("a", 5, 80, 1.5), basket("late", 59, 81, 4.0)], [(2, 5.0, 3, 8.5)]),
        ([basket("a", 5, 82, 1.5)], []),
    ]
    for number, (rows, expected) in enumerate(batches):
        spark.createDataFrame(rows, BASKET_RECORD).coalesce(1).write.mode("append").parquet(f"{tables}/pos_uploads.parquet")
        uploads.store_hour_restatements(spark, tables, run)
        topic = read_batches(spark, f"{run.folder}/store-hour-restatements/topic", chosen=lambda batch: batch == number)
        values = [json.loads(row.value) for row in topic.collect()]
        assert [(v["first_sales"], v["first_total"], v["final_sales"], v["final_total"]) for v in values] == expected
