"""Documents, topic records and spool files checked row by row against plain Python."""

import json
import math

import duckdb

from tillflow.plans import records
from tillflow.sources import tables
from pyspark.sql import functions as F


def omit_empty(v):
    """The rule of the wire documents: drop null, '', 0 and [] at every level."""
    if isinstance(v, dict):
        out = {k: omit_empty(x) for k, x in v.items()}
        return {k: x for k, x in out.items() if x is not None and x != "" and x != [] and not (isinstance(x, (int, float)) and not isinstance(x, bool) and x == 0)}
    if isinstance(v, list):
        return [omit_empty(x) for x in v]
    return v


WIRE = [("invoice_number", "invoiceNumber"), ("sale_datetime_ltz", "saleDateTime_Ltz"), ("sale_timestamp_epoc", "saleTimestamp_Epoc"),
        ("store", "store"), ("clerk", "clerk"), ("terminal_point", "terminalPoint"), ("basket_items", "basketItems"),
        ("nett", "nett"), ("vat", "vat"), ("total", "total")]


def test_json_documents_match_rows(spark, small_dir):
    rows = tables.baskets(spark, small_dir).collect()
    docs = records.json_documents(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for row, doc in zip(rows, docs):
        expected = omit_empty({w: (row[c].asDict(recursive=True) if hasattr(row[c], "asDict") else
                                   [i.asDict() for i in row[c]] if isinstance(row[c], list) else row[c]) for c, w in WIRE})
        assert json.loads(doc.document) == expected


def test_reconciliation_statuses(spark):
    from tillflow.operators.quality import reconcile

    # Made-up invoices, one per status, plus a replayed payment that counts once.
    b = spark.createDataFrame(
        [("paid", 10.0, 1), ("short", 10.0, 1), ("over", 10.0, 1), ("unpaid", 5.0, 1), ("split", 3.3, 1), ("split", 9.9, 2)],
        "invoice_number string, total double, t int").withColumn("record_ts", F.timestamp_seconds("t"))
    p = spark.createDataFrame(
        [("paid", 10.0, "a"), ("paid", 10.0, "a"), ("short", 9.99, "b"), ("over", 10.01, "c"), ("orphan", 1.0, "d"),
         ("split", 1.1, "e"), ("split", 2.2, "f"), (None, 1.0, "g")],
        "invoice_number string, paid double, fin_transaction_id string")
    got = {r.invoice_number: (r.basket_total, r.payment_count, r.paid_sum, r.status) for r in reconcile(b, p).collect()}
    assert got == {
        "paid": (10.0, 1, 10.0, "paid"), "short": (10.0, 1, 9.99, "short"), "over": (10.0, 1, 10.01, "over"),
        "unpaid": (5.0, 0, 0.0, "unpaid"), "orphan": (None, 1, 1.0, "orphan"), "split": (3.3, 2, 3.3, "paid"),
    }
    assert not math.isnan(got["split"][2])


def test_dedupe_keeps_an_earliest_row_per_invoice(spark, odd_dir):
    from tillflow.plans import audits

    def key(r):
        return (r.sale_datetime_ltz, r.sale_timestamp_epoc, repr(r.store), repr(r.clerk), r.terminal_point,
                repr(r.basket_items), r.nett, r.vat, r.total, r.record_ts)

    rows = {}
    for r in tables.baskets(spark, odd_dir).collect():
        if r.invoice_number is not None:
            rows.setdefault(r.invoice_number, []).append(r)
    got = audits.dedupe_replayed_baskets(spark, odd_dir).collect()
    assert len(got) == len(rows)
    for g in got:
        group = rows[g.invoice_number]
        earliest = min(r.record_ts for r in group)
        assert g.copies == len(group)
        assert key(g) in {key(r) for r in group if r.record_ts == earliest}
