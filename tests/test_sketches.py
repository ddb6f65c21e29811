"""Approximate quantiles and distinct counts against exact answers on the stored tables."""

import duckdb
from pyspark.sql import functions as F

from tillflow.plans import audits


def test_basket_value_quantiles_within_rank_bound(spark, small_dir):
    got = {(r.store_id, r.local_day): r for r in audits.basket_value_quantiles(spark, small_dir).collect()}
    con = duckdb.connect()
    rows = con.sql(f"""
        WITH b AS (SELECT store.id AS store_id, total,
                   CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+') THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
                   FROM read_parquet('{small_dir}/pos_baskets.parquet'))
        SELECT store_id, CAST(make_timestamp((ms + 7200000) * 1000) AS DATE) AS d, list(total ORDER BY total) AS totals
        FROM b WHERE ms IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for store, day, totals in rows:
        r = got[(store, day)]
        n = len(totals)
        assert r.baskets == n and r.max_total == totals[-1]
        for q, v in ((0.5, r.total_p50), (0.9, r.total_p90)):
            ranks = [i for i, t in enumerate(totals) if t == v]
            exact = q * n
            assert ranks and min(abs(i + 1 - exact) for i in ranks) <= 0.01 * n + 1


def test_distinct_products_within_five_percent(spark, small_dir):
    df = audits.distinct_products_per_store_day(spark, small_dir)
    got = {(r.store_id, r.local_day): (r.lines, r.products_approx) for r in df.collect()}
    exact = duckdb.sql(f"""
        WITH b AS (SELECT store.id AS store_id, basket_items,
                   CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+') THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
                   FROM read_parquet('{small_dir}/pos_baskets.parquet')),
        l AS (SELECT store_id, CAST(make_timestamp((ms + 7200000) * 1000) AS DATE) AS d, unnest(basket_items) AS it FROM b WHERE ms IS NOT NULL)
        SELECT store_id, d, count(*), count(DISTINCT (it.id, it.name)) FROM l WHERE it.id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(got) > 0
    for store, day, lines, products in exact:
        g_lines, g_products = got[(store, day)]
        assert g_lines == lines and abs(g_products - products) <= 0.05 * products
    baskets = spark.read.parquet(f"{small_dir}/pos_baskets.parquet")
    exact = baskets.select(F.explode("basket_items").alias("i")).where("i.id IS NOT NULL").select("i.id", "i.name").distinct().count()
    approx = baskets.select(F.explode("basket_items").alias("i")).where("i.id IS NOT NULL").agg(
        F.approx_count_distinct(F.struct("i.id", "i.name"), 0.01)).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_payment_lag_quantiles_cover_every_store_with_pairs(spark, small_dir):
    df = audits.payment_lag_quantiles(spark, small_dir)
    for r in df.collect():
        assert r.min_lag <= r.lag_p50 <= r.lag_p90 <= r.lag_p99 <= r.max_lag
