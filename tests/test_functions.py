"""Hand-computed boundary cases of the scalar functions."""

import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions import epochs, money


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_to_fixed_rounds_like_the_tills(spark):
    got = one(spark, money.to_fixed(F.col("x")), [(1.005,), (-1.005,), (0.285,), (0.0,), (None,)], "x double")
    assert got == [1.0, -1.0, 0.28, 0.0, None]


def test_vat_tie_at_fifteen_percent_differs_from_round(spark):
    df = spark.createDataFrame([(1.90,)], "nett double")
    r = df.select(money.to_fixed(F.col("nett") * F.lit(0.15)).alias("a"), F.round(F.col("nett") * F.lit(0.15), 2).alias("b")).first()
    assert (r.a, r.b) == (0.28, 0.29)


def test_pricing_of_two_lines(spark):
    items = [{"id": "1", "name": "a", "brand": None, "category": "c", "price": 12.50, "quantity": 3},
             {"id": "2", "name": "b", "brand": None, "category": "c", "price": 4.99, "quantity": 2}]
    df = spark.createDataFrame([(items,)], "items array<struct<id:string,name:string,brand:string,category:string,price:double,quantity:int>>")
    nett, vat, total = money.price_lines(F.col("items"), 0.14)
    assert tuple(df.select(nett, vat, total).first()) == (47.48, 6.65, 54.13)


def test_pricing_of_null_and_empty_items(spark):
    schema = "items array<struct<id:string,name:string,brand:string,category:string,price:double,quantity:int>>"
    df = spark.createDataFrame([(None,), ([],), ([{"id": "1", "name": "a", "brand": None, "category": "c", "price": None, "quantity": 2}],)], schema)
    nett, vat, total = money.price_lines(F.col("items"))
    assert [tuple(r) for r in df.select(nett, vat, total).collect()] == [(0.0, 0.0, 0.0)] * 3


def test_epoch_long_rejects_anything_but_integer_text(spark):
    rows = [("1772433030854",), ("-5",), ("1.7e12",), ("",), (" 12",), ("12\n",), ("x",), (None,), ("99999999999999999999",)]
    assert one(spark, epochs.epoch_long("s"), rows, "s string") == [1772433030854, -5, None, None, None, None, None, None, None]


def test_event_time_floors_toward_the_past(spark):
    rows = [("1772445899999",), ("-1",), ("x",)]
    got = one(spark, epochs.event_time("s"), rows, "s string")
    assert got[0] == dt.datetime(2026, 3, 2, 10, 4, 59)
    assert got[1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[2] is None


def test_epoch_text_formats_utc(spark):
    assert one(spark, epochs.epoch_text("s"), [("1772433030854",)], "s string") == ["2026-03-02 06:30:30.854"]


def test_time_strings_convert_to_the_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 6, 30, 31, 662591),)], "ts timestamp")
    local, epoch = epochs.time_strings("ts", "+02:00")
    assert tuple(df.select(local, epoch).first()) == ("2026-03-02T08:30:31.662+02:00", "1772433031662")
