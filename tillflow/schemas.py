"""Declared schemas of the point-of-sale records.

Columns are snake_case; the wire spellings (camelCase, PascalCase, upper case)
appear only where records are encoded or decoded.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID_NAME = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

BASKET_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

BASKET_ITEMS = T.ArrayType(BASKET_ITEM)

# The ten fields a till writes for a basket, in wire order.
BASKET_FIELDS = [
    T.StructField("invoice_number", T.StringType()),
    T.StructField("sale_datetime_ltz", T.StringType()),
    T.StructField("sale_timestamp_epoc", T.StringType()),
    T.StructField("store", ID_NAME),
    T.StructField("clerk", ID_NAME),
    T.StructField("terminal_point", T.StringType()),
    T.StructField("basket_items", BASKET_ITEMS),
    T.StructField("nett", T.DoubleType()),
    T.StructField("vat", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
]
BASKET_COLUMNS = [f.name for f in BASKET_FIELDS]
BASKET = T.StructType(list(BASKET_FIELDS))
BASKET_RECORD = T.StructType(list(BASKET_FIELDS) + [T.StructField("record_ts", T.TimestampType())])

# The five fields a till writes for a payment, in wire order.
PAYMENT_FIELDS = [
    T.StructField("invoice_number", T.StringType()),
    T.StructField("pay_datetime_ltz", T.StringType()),
    T.StructField("pay_timestamp_epoc", T.StringType()),
    T.StructField("paid", T.DoubleType()),
    T.StructField("fin_transaction_id", T.StringType()),
]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_FIELDS]
PAYMENT = T.StructType(list(PAYMENT_FIELDS))
PAYMENT_RECORD = T.StructType(PAYMENT_FIELDS + [T.StructField("record_ts", T.TimestampType())])

# Payment columns a completed sale carries after the basket's ten, in output order.
SALE_PAYMENT_COLUMNS = ["fin_transaction_id", "pay_datetime_ltz", "pay_timestamp_epoc", "paid"]
COMPLETED_SALE_COLUMNS = BASKET_COLUMNS + SALE_PAYMENT_COLUMNS

# A completed sale as it is published, in wire order.
PUBLISHED_SALE = T.StructType(
    [
        T.StructField("inv_number", T.StringType()),
        *[BASKET[c] for c in ("sale_datetime_ltz", "sale_timestamp_epoc", "terminal_point", "nett", "vat", "total")],
        *[BASKET[c] for c in ("store", "clerk", "basket_items")],
        *[PAYMENT[c] for c in SALE_PAYMENT_COLUMNS],
    ]
)

STORES = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
CLERKS = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("store_id", T.StringType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# A topic record as a broker hands it out.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SPOOL_FILES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_ts", T.TimestampType()),
    ]
)
