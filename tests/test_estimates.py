"""Queries without an exact SQL answer, checked against brute force or their error bounds."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from panier.plans import products, sales
from panier.sources.raw import RawTables, schema_of


def _orders(folder) -> pd.DataFrame:
    df = pq.read_table(os.path.join(folder, "till_orders.parquet")).to_pandas().drop_duplicates("id")
    df = df[df.state.isin(["done", "paid", "invoiced"])].copy()
    df["local"] = df.date_order.dt.tz_convert("Europe/Paris")
    df["month"] = df.local.dt.tz_localize(None).dt.to_period("M").dt.to_timestamp().dt.date
    return df


def test_basket_quantiles_rank_error(spark, mid_dir):
    got = sales.run_approx_basket_quantiles(spark, mid_dir).collect()
    orders = _orders(mid_dir)
    for r in got:
        vals = np.sort(orders[orders.month == r.month].amount_total.to_numpy())
        n = len(vals)
        assert r.orders == n and abs(r.mean - vals.mean()) < 1e-9
        for p, v in ((0.1, r.p10), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, mid_dir):
    a = {r.id for r in sales.run_sampled_order_audit(spark, mid_dir).collect()}
    b = {r.id for r in sales.run_sampled_order_audit(spark, mid_dir).collect()}
    n = len(_orders(mid_dir))
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5


@pytest.mark.parametrize("broadcast_orders", [0, 100_000])
def test_sampled_orders_have_their_lines_totals(spark, small_dir, monkeypatch, broadcast_orders):
    monkeypatch.setattr(sales, "BROADCAST_ORDERS", broadcast_orders)
    t = RawTables(spark, small_dir)
    extra = spark.createDataFrame([{"id": -n, "state": "done", "amount_total": 1.0, "lines": listed}
                                   for n, listed in enumerate(([], [-5, -5], [-6]), 1)], schema_of("till_orders"))
    orders = t.raw("till_orders").unionByName(extra)
    lines = t.raw("till_lines")
    price = {r.id: r.price_subtotal_incl for r in lines.select("id", "price_subtotal_incl").collect()}
    want = {r.id: [price[i] for i in set(r.lines) if i in price] for r in orders.collect() if r.state in sales.COUNTED_STATES}
    got = sales.sampled_order_audit(orders, lines, fraction=1.0).collect()
    assert len(got) == len(want) and {-1, -2, -3} <= set(want)
    for r in got:
        assert r.lines_found == len(want[r.id]) and r.lines_total == pytest.approx(sum(want[r.id]))


def test_daily_buyer_estimates(spark, mid_dir):
    orders = _orders(mid_dir)
    orders = orders[orders.partner_id.notna()]
    orders["day"] = orders.local.dt.date
    orders["partner"] = orders.partner_id.map(lambda p: p["id"])
    exact = orders.groupby("day").partner.nunique()
    for r in sales.run_approx_daily_buyers(spark, mid_dir).collect():
        e = exact[r.day]
        assert r.buyers_estimate == e if e < 100 else abs(r.buyers_estimate - e) <= 0.05 * e


def test_product_trend_matches_polyfit(spark, small_dir):
    got = {r.product_id: r for r in products.run_product_sales_trend(spark, small_dir).collect()}
    lines = pq.read_table(os.path.join(small_dir, "till_lines.parquet")).to_pandas().drop_duplicates("id")
    orders = _orders(small_dir)
    pairs = orders[["id", "month", "lines"]].explode("lines").dropna().rename(columns={"id": "oid", "lines": "lid"})
    pairs["lid"] = pairs.lid.astype("int64")
    sold = pairs.merge(lines, left_on="lid", right_on="id")
    sold["product"] = sold.product_id.map(lambda p: p["id"])
    months = pd.period_range("2023-01", "2025-12", freq="M").to_timestamp().date
    for pid, g in sold.groupby("product"):
        y = g.groupby("month").qty.sum().reindex(months, fill_value=0.0).to_numpy()
        slope, intercept = np.polyfit(np.arange(len(y)), y, 1)
        r = got[pid]
        assert r.months == 36 and abs(r.total_qty - y.sum()) < 1e-6
        assert abs(r.slope - slope) < 1e-6 and abs(r.intercept - intercept) < 1e-6
