"""Each join's rows for a sale at 10:00:00.100, record time equal to payload time.

The rows are made up for the test.
"""

import datetime as dt

import pytest

from tillflow.operators import joins
from tillflow.plans import sales
from tillflow.schemas import BASKET_RECORD, PAYMENT_RECORD

SALE = dt.datetime(2026, 3, 2, 10, 0, 0, 100000)
EPOCH = dt.datetime(1970, 1, 1)


def ms(t):
    return str(int((t - EPOCH).total_seconds() * 1000))


def basket(inv="inv-1"):
    return (inv, "", ms(SALE), {"id": "1", "name": "s"}, None, "1", [], 1.0, 0.14, 1.14, SALE)


def payment(delta, inv="inv-1"):
    t = SALE + delta
    return (inv, "", ms(t), 1.14, "fin", t)


CASES = [
    ("none", [], (0, 0, 0, 0)),
    ("null invoice", [payment(dt.timedelta(seconds=60), inv=None)], (0, 0, 0, 0)),
    ("30 s earlier", [payment(-dt.timedelta(seconds=30))], (1, 0, 0, 1)),
    ("same second", [payment(dt.timedelta(milliseconds=800))], (1, 0, 0, 1)),
    ("next second", [payment(dt.timedelta(milliseconds=900))], (1, 1, 1, 1)),
    ("one hour", [payment(dt.timedelta(hours=1))], (1, 1, 0, 1)),
    ("seven days", [payment(dt.timedelta(days=7))], (1, 1, 0, 1)),
    ("seven days and a second", [payment(dt.timedelta(days=7, seconds=1))], (0, 1, 0, 1)),
    ("two payments", [payment(dt.timedelta(minutes=1)), payment(dt.timedelta(minutes=1))], (2, 2, 2, 2)),
]


@pytest.mark.parametrize("name,pays,expected", CASES, ids=[c[0] for c in CASES])
def test_join_rules(spark, name, pays, expected):
    b = spark.createDataFrame([basket()], BASKET_RECORD)
    p = spark.createDataFrame(pays, PAYMENT_RECORD)
    got = (
        joins.join_within(b, p, "7 days").count(),
        joins.join_paid_after(b, p).count(),
        joins.join_paid_within(b, p, "1 hour").count(),
        joins.merge_collections(b, p).count(),
    )
    assert got == expected


def test_join_plans_stay_in_the_jvm(spark):
    b = spark.createDataFrame([basket()], BASKET_RECORD)
    p = spark.createDataFrame([payment(dt.timedelta(minutes=1))], PAYMENT_RECORD)
    for df in (joins.join_within(b, p), joins.join_paid_after(b, p), joins.join_paid_within(b, p)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rollup_plans_stay_in_the_jvm(spark, small_dir):
    from tillflow.plans import sales

    for job in (sales.terminal_totals_hourly, sales.store_counts_5min, sales.brand_sales_daily, sales.product_sales_hourly):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "HashAggregate" in plan


def test_flagship_reads_only_the_columns_it_needs(spark, small_dir):
    from tillflow.plans import sales

    plan = sales.terminal_totals_hourly(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [s.split("struct<", 1)[1] for s in plan.split("ReadSchema: ")[1:]]
    payments = next(s for s in schemas if "basket_items" not in s and "store" not in s)
    baskets = next(s for s in schemas if "store" in s)
    assert payments.startswith("invoice_number:string,record_ts:timestamp>")
    assert "basket_items" not in baskets and "clerk" not in baskets and "sale_datetime_ltz" not in baskets
    assert "PushedFilters: [IsNotNull(invoice_number), IsNotNull(record_ts)]" in plan


def test_brand_sales_read_only_the_item_fields_they_sum(spark, small_dir, capsys):
    sales.brand_sales_daily(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "basket_items:array<struct<brand:string,price:double,quantity:int>>" in plan
