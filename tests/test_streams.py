"""Stream behaviour: lateness under a zero-delay watermark, end of input and restarts.

The rows are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillflow.operators import joins, rollups
from tillflow.operators.rollups import tumble, window_bounds
from tillflow.plans import sales, streams
from tillflow.schemas import BASKET_RECORD, PAYMENT_RECORD
from tillflow.sinks.upsert import compact, current_rows, read_changes, write_changelog
from tillflow.streaming import pipeline
from tillflow.streaming.runner import LateRows, batch_folder_sink, read_batches, run_available, stream_batches, write_batch

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "ts timestamp, k string"


def write_file(spark, folder, seconds, name):
    rows = [(T0 + dt.timedelta(seconds=s), "a") for s in seconds]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def counts(stream):
    return (
        (stream.withWatermark("ts", "0 seconds") if stream.isStreaming else stream)
        .groupBy(tumble("ts", "5 minutes").alias("window"), "k")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("k", *window_bounds(), "n")
    )


def test_late_rows_are_dropped_and_the_last_window_waits(spark, tmp_path):
    src = str(tmp_path / "in")
    for i, batch in enumerate([[10], [700], [710], [20, 650], [5000]]):
        write_file(spark, src, batch, f"f{i}")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    result = pipeline.run_append_rollup(counts(stream), str(tmp_path / "out"))
    got = {(r.window_start - T0).seconds: r.n for r in read_batches(spark, result).collect()}
    assert got == {0: 1, 600: 3}


def test_open_windows_are_reported_and_later_completed(spark, tmp_path):
    staged, out = str(tmp_path / "staged"), str(tmp_path / "out")
    for seconds, expected in (((10, 20, 400), [(0, 2), (300, 1)]), ((450, 90_000), [(0, 2), (300, 2), (90_000, 1)])):
        rows = [(T0 + dt.timedelta(seconds=s), "a") for s in seconds]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(staged)
        result = pipeline.run_append_rollup(counts(spark.readStream.schema(SCHEMA).parquet(staged)), out)
        emitted = read_batches(spark, result, counts(spark.read.parquet(staged)).schema)
        whole = emitted.unionByName(pipeline.open_windows(emitted, spark.read.parquet(staged), "ts", counts))
        assert sorted(((r.window_start - T0).total_seconds(), r.n) for r in whole.collect()) == expected


def test_half_written_batches_are_passed_over(spark, tmp_path):
    path = str(tmp_path / "batches")
    rows = spark.range(5)
    rows.write.parquet(f"{path}/batch_id=0/attempt-lost")
    os.remove(f"{path}/batch_id=0/attempt-lost/_SUCCESS")
    for _ in range(2):
        write_batch(rows, path, 0)
    assert read_batches(spark, path).count() == 5
    run_available(stream_batches(spark, rows.schema, path), str(tmp_path / "ck"), batch_folder_sink(str(tmp_path / "copy")))
    assert read_batches(spark, str(tmp_path / "copy")).count() == 5


def test_rows_later_than_the_delay_are_an_error(spark, tmp_path):
    src = str(tmp_path / "in")
    for i, seconds in enumerate([[10], [5000], [6000], [20]]):
        write_file(spark, src, seconds, f"f{i}")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    with pytest.raises(LateRows):
        pipeline.run_append_rollup(counts(stream), str(tmp_path / "out"), keep_all=True)


def in_parts(spark, source, target, name, parts, order="record_ts"):
    """A function that adds the next of some equal parts of a stored table to another folder, in record order."""
    table = spark.read.parquet(f"{source}/{name}.parquet")
    rows = iter(range(parts))
    cut = table.orderBy(order).collect()

    def add():
        part = next(rows)
        own = cut[part * len(cut) // parts : (part + 1) * len(cut) // parts]
        spark.createDataFrame(own, table.schema).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")

    return add


def same(found, expected):
    assert sorted(map(repr, found.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_jobs_continue_in_their_run_folder_over_several_batches(spark, small_dir, tmp_path):
    """Input in five parts; the job stops after two and goes on with the rest."""
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "run")
    adds = [in_parts(spark, small_dir, tables, name, 5) for name in ("pos_baskets", "pos_payments")]
    for part in range(5):
        for add in adds:
            add()
        if part in (1, 4):
            streams._STAGES.clear()  # as in a new session
            run = streams.Run(folder, max_files=1, ended=part == 4)
            joined = sales.completed_sales(spark, tables)
            same(streams.store_counts_hourly(spark, tables, run), rollups.store_counts(joined, "1 hour"))
            same(streams.terminal_totals_hourly(spark, tables, run), rollups.terminal_totals(joined, "1 hour"))
            same(streams.completed_sales_within_7_days(spark, tables, run), joined)
    counted = rollups.store_counts(joined, "1 hour").count()
    for sink, fmt in (("topic", "parquet"), ("collection", "json")):
        assert read_batches(spark, f"{folder}/store-counts-hourly-sinks/{sink}", fmt=fmt).count() == counted


def test_routes_hold_every_document_once_after_a_restart(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    adds = [in_parts(spark, small_dir, tables, name, 2) for name in ("pos_baskets", "pos_payments")]
    adds.append(in_parts(spark, small_dir, tables, "wire_records", 2, "timestamp"))
    for ended in (False, True):
        for add in adds:
            add()
        streams._STAGES.clear()
        routed = streams.route_topics_to_collections(spark, tables, streams.Run(str(tmp_path / "run"), ended=ended))
        found = {row.collection: row.documents for row in routed.collect()}
    within, after = sales.completed_sales(spark, tables), sales.completed_sales_paid_after(spark, tables)
    assert found["pb_salescompleted"] == within.count()
    assert found["avro_sales_by_store_by_hour"] == rollups.store_counts(within, "1 hour").count()
    assert found["avro_sales_by_store_by_5min"] == rollups.store_counts(within, "5 minutes").count()
    assert found["avro_sales_by_store_by_terminal_hour_x"] == rollups.terminal_totals(after, "1 hour").count()
    assert found["avro_sales_by_store_by_terminal_5min_x"] == rollups.terminal_totals(after, "5 minutes").count()
    assert found["pb_salesbaskets"] > 0 and found["pb_salespayments"] > 0


def test_replayed_changelog_batch_leaves_one_row_per_key(spark, tmp_path):
    target = str(tmp_path / "table")
    changes = spark.createDataFrame([("s", "1", 0, 1), ("s", "1", 1, 2), ("s", "2", 1, 5)], "store_id string, terminal_point string, batch_id int, n int")
    write_changelog(changes, target)
    write_changelog(changes.where("batch_id = 1"), target)
    got = sorted(tuple(r) for r in current_rows(spark.read.parquet(target), ["store_id", "terminal_point"]).collect())
    assert got == [("s", "1", 2), ("s", "2", 5)]


T1 = dt.datetime(2026, 3, 2, 10)


def basket(invoice, sold):
    return (invoice, "", str(int(sold.replace(tzinfo=dt.UTC).timestamp() * 1000)), ("1", "s"), None, "1", [], 1.0, 0.14, 1.14, sold)


def payment(invoice, paid, seconds=60):
    epoch = str(int((paid.replace(tzinfo=dt.UTC).timestamp() + seconds) * 1000))
    return (invoice, "", epoch, 1.14, f"fin{seconds}", paid)


def test_pairs_are_found_however_late_either_half_comes(spark, tmp_path):
    """Made-up sales; some halves come weeks after newer ones, one of them after a restart."""
    day = dt.timedelta(days=1)
    batches = [
        ([basket("a", T1), basket("b", T1), basket("late payment", T1)], [payment("a", T1), payment("late basket", T1)]),
        ([basket("c", T1 + 60 * day), basket("b", T1 + 60 * day)], [payment("c", T1 + 60 * day)]),
        ([basket("late basket", T1), basket("a", T1)], [payment("late payment", T1), payment("b", T1 + 61 * day)]),
        ([], [payment("a", T1, 3599), payment("a", T1, 3600), payment(None, T1)]),
    ]
    folders = {"pos_baskets": BASKET_RECORD, "pos_payments": PAYMENT_RECORD}
    tables = str(tmp_path / "tables")
    plain = {"within_7_days": joins.join_within, "paid_after": joins.join_paid_after, "paid_within_hour": joins.join_paid_within}
    for sides in batches:
        for (name, schema), rows in zip(folders.items(), sides, strict=True):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
        stored = [spark.read.parquet(f"{tables}/{name}.parquet") for name in folders]
        for rule, join in plain.items():
            streams._STAGES.clear()
            path, schema = streams.staged_sales(spark, tables, rule, streams.Run(str(tmp_path / "run")))
            same(read_batches(spark, path, schema), join(*stored))


def test_late_sales_restate_the_upsert_table(spark, tmp_path):
    """Made-up sales of one terminal; the last comes months after its hour had left the stream's state."""
    tables, run = str(tmp_path / "tables"), streams.Run(str(tmp_path / "run"))
    for days in (0, 100, 101, 0):
        time = T1 + dt.timedelta(days=days)
        for name, schema, row in (("pos_baskets", BASKET_RECORD, basket("x", time)), ("pos_payments", PAYMENT_RECORD, payment("x", time))):
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
        streams._STAGES.clear()
        totals = streams.terminal_totals_hourly(spark, tables, run)
        same(totals, rollups.terminal_totals(sales.completed_sales(spark, tables), "1 hour"))
    with pytest.raises(LateRows):
        for _ in range(2):
            streams.store_counts_hourly(spark, tables, run)
            spark.createDataFrame([basket("y", T1)], BASKET_RECORD).coalesce(1).write.mode("append").parquet(f"{tables}/pos_baskets.parquet")
            spark.createDataFrame([payment("y", T1)], PAYMENT_RECORD).coalesce(1).write.mode("append").parquet(f"{tables}/pos_payments.parquet")
    with pytest.raises(LateRows):
        streams.store_counts_hourly(spark, tables, run)


def test_compacted_table_reads_no_old_batches(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch in range(7):
        rows = spark.createDataFrame([(batch % 3, batch), (9, batch)], "k int, n int")
        write_batch(rows, table, batch)
        compact(spark, table, rows.schema, ["k"], after=3)
    for old in range(6):
        write_batch(spark.createDataFrame([(9, -1)], rows.schema), table, old)
    changes = read_changes(spark, table, rows.schema)
    assert not any(f"batch_id={old}/" in file for file in changes.inputFiles() for old in range(5) if "snapshots" not in file)
    assert sorted(map(tuple, current_rows(changes, ["k"]).collect())) == [(0, 6), (1, 4), (2, 5), (9, 6)]


def test_documents_are_shown_whole(spark, small_dir, capsys):
    documents = streams.echo_documents(spark, small_dir)
    streams.preview_documents(documents.orderBy("invoice_number"), 3)
    shown = capsys.readouterr().out
    assert all(row.document in shown for row in documents.orderBy("invoice_number").head(3))


def test_keyed_records_key_on_the_key_columns(spark):
    import json

    from tillflow.sinks.upsert import keyed_records

    rows = spark.createDataFrame([("s", None, 3)], "store_id string, terminal_point string, n int")
    r = keyed_records(rows, ["store_id", "terminal_point"]).first()
    assert json.loads(r.key) == {"store_id": "s"} and json.loads(r.value) == {"store_id": "s", "n": 3}


def test_wide_baskets_are_joined_without_sorting_them(spark, small_dir, tmp_path, monkeypatch):
    from tillflow.streaming import pairs

    plans = []

    def noted(df, path, *rest, **options):
        if path.endswith("/table"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_batch(df, path, *rest, **options)

    monkeypatch.setattr(pairs, "write_batch", noted)
    monkeypatch.setattr(pairs, "HASHED_PAYMENTS", 10)
    sides = [spark.readStream.schema(spark.read.parquet(f"{small_dir}/{name}.parquet").schema).option("pathGlobFilter", f"{name}.parquet").parquet(small_dir)
             for name in ("pos_baskets", "pos_payments")]
    path, schema = pairs.stage_pairs(*sides, pairs.RULES["within_7_days"], str(tmp_path))
    assert plans and all("ShuffledHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)
    same(read_batches(spark, path, schema).drop("sale_ts"), sales.completed_sales(spark, small_dir).drop("sale_ts"))


def test_routed_documents_are_stored_compressed(spark, tmp_path):
    rows = spark.range(5)
    write_batch(rows, str(tmp_path / "from"), 0)
    streams.copy_batches(streams.NEW, str(tmp_path / "from"), rows, str(tmp_path / "to"), "json")
    held = read_batches(spark, str(tmp_path / "to"), rows.schema, "json")
    assert all(file.endswith(".json.gz") for file in held.inputFiles())
    same(held, rows)


def test_store_hours_need_no_state_per_invoice_in_the_stream(spark, tmp_path):
    """Made-up uploads: copies, an amended sale, one moved to another hour, and one that comes after a later record."""
    from tillflow.streaming.restatements import restated_hours

    def upload(invoice, hours, total, known):
        row = list(basket(invoice, T1 + dt.timedelta(hours=hours)))
        row[9], row[10] = total, T1 + dt.timedelta(minutes=known)
        return tuple(row)

    src, out = str(tmp_path / "uploads"), str(tmp_path / "out")
    parts = [
        [upload("a", 0, 1.0, 5), upload("a", 0, 1.0, 5), upload("a", 0, 3.0, 70), upload("b", 0, 5.0, 10)],
        [upload("b", 1, 5.0, 80), upload("a", 0, 9.0, 60), upload("c", 0, 7.0, 200), upload(None, 0, 1.0, 5)],
    ]
    for part in parts:
        spark.createDataFrame(part, BASKET_RECORD).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(BASKET_RECORD).parquet(src)
        found = restated_hours(stream, streams.Run(out), out)
    rows = {(row.window_start - T1).seconds // 3600: tuple(row)[2:] for row in found.collect()}
    assert rows == {0: (2, 6.0, 2, 10.0), 1: (1, 5.0, 1, 5.0)}
    assert not os.path.exists(f"{out}/checkpoint/state")
