"""Round trips of the wire formats, and frame checks on hand-made records."""

import datetime as dt
from pyspark.sql import types as T
from tillflow.sources.avro import decode_avro, decode_record, encode_avro, encode_record

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)

# Made-up baskets: full, with nulls, with a repeated item and unicode text.
BASKETS = [
    ("inv-1", "2026-03-02T10:00:00.000+02:00", "1772438400000", {"id": "007", "name": "Måsa & Co"}, {"id": "20", "name": "Ana"}, "3",
     [{"id": "004", "name": "Tea", "brand": "Vik", "category": "Drinks", "price": 12.5, "quantity": 2},
      {"id": "004", "name": "Tea", "brand": "Vik", "category": "Drinks", "price": 12.5, "quantity": 2}], 50.0, 7.0, 57.0, T0),
    ("inv-2", None, "x", {"id": "008", "name": None}, None, None, None, 0.0, 0.0, 0.0, T0),
]


def records(spark, rows, topic="till_baskets"):
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                           T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
    return spark.createDataFrame([(topic, 0, i, T0, None, v) for i, v in enumerate(rows)], schema)


def test_avro_codec_round_trip():
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("a", T.ArrayType(T.StructType([T.StructField("x", T.IntegerType())])))])
    row = {"s": "ünï", "d": -0.1, "n": -(2**40), "a": [{"x": 1}, {"x": None}]}
    assert decode_record(schema, encode_record(schema, row)) == row
    assert decode_record(schema, encode_record(schema, {})) == {"s": None, "d": None, "n": None, "a": None}


def test_avro_records_keep_declared_columns(spark):
    df = spark.createDataFrame([("a", 1.5, "f", T0), (None, None, None, T0)], "invoice_number string, paid double, fin string, record_ts timestamp")
    enc = encode_avro(df, 9, columns=["invoice_number", "paid", "fin"])
    assert enc.first().value[:5] == b"\x00\x00\x00\x00\x09"
    writer = T.StructType([df.schema[c] for c in ["invoice_number", "paid", "fin"]])
    out = decode_avro(enc, writer, ["invoice_number", "paid"]).orderBy("invoice_number").collect()
    assert [(r.invoice_number, r.paid, r.record_ts, r._decoded) for r in out] == [(None, None, T0, True), ("a", 1.5, T0, True)]
