"""Stock-outs, demand forecasts and look-alike products."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from panier.functions.text import normalize_name
from panier.operators import similarity
from panier.operators.similarity import similar_sets
from panier.plans import catalog, replenishment
from panier.sources.raw import RawTables, schema_of

UTC = dt.timezone.utc


def _sales(spark, sold):
    """Till orders and lines for ``sold``, rows of (product, day, quantity); each line costs 2."""
    at = lambda day: dt.datetime(day.year, day.month, day.day, 10, tzinfo=UTC)
    orders = [{"id": n, "date_order": at(day), "state": "done", "lines": [n]} for n, (_, day, _) in enumerate(sold)]
    lines = [{"id": n, "product_id": {"id": product, "name": "x"}, "qty": qty, "price_subtotal_incl": 2.0}
             for n, (product, _, qty) in enumerate(sold)]
    return (spark.createDataFrame(orders, schema_of("till_orders")), spark.createDataFrame(lines, schema_of("till_lines")))


def test_stockouts_skip_closed_days(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=n) for n in range(60) if n % 7 != 6]  # closed on each seventh day
    gap, tail = days[20:30], days[-8:]
    sold = [(1, day, 1.0) for day in days] + [(2, day, 1.0) for day in days if day not in gap and day not in tail]
    sold += [(3, days[0], 1.0), (2, gap[4], -1.0)]  # one sale says nothing, and a refund is not a sale
    rows = replenishment.suspected_stockouts(*_sales(spark, sold)).orderBy("first_day").collect()
    n = len(days)
    assert [(r.product_id, r.first_day, r.last_day, r.open_days, r.ongoing) for r in rows] == [
        (2, gap[0], gap[-1], 10, False), (2, tail[0], tail[-1], 8, True)]
    assert rows[0].chance == pytest.approx((18 / n) ** 10)
    assert rows[0].missed_revenue == pytest.approx(10 * 2.0 * (n - 18) / n)


def test_forecast_ignores_later_sales_and_beats_last_weeks(spark, mid_dir):
    t, last, horizon = RawTables(spark, mid_dir), dt.date(2025, 11, 30), 28
    orders, lines = t.raw("till_orders"), t.raw("till_lines")
    rows = replenishment.product_demand_forecast(orders, lines, last).collect()
    early = orders.where(F.col("date_order") < F.lit(dt.datetime(2025, 11, 30, 23, tzinfo=UTC)))
    known = {(r.product_id, r.day): r.forecast_qty for r in replenishment.product_demand_forecast(early, lines, last).collect()}
    assert {(r.product_id, r.day): pytest.approx(r.forecast_qty) for r in rows} == known

    sold = replenishment._sold_lines(orders, lines).where("qty > 0").groupBy(
        "product_id", F.to_date(F.from_utc_timestamp("date_order", "Europe/Paris")).alias("day")).agg(F.sum("qty").alias("qty"))
    real = {(r.product_id, r.day): r.qty for r in sold.collect()}
    qty = lambda r, back: real.get((r.product_id, r.day - dt.timedelta(days=back)), 0.0)
    error = sum((r.forecast_qty - qty(r, 0)) ** 2 for r in rows)
    assert error <= 0.8 * sum((qty(r, horizon) - qty(r, 0)) ** 2 for r in rows)
    assert len({r.day for r in rows}) == 24 and min(r.forecast_qty for r in rows) >= 0


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_equal_a_comparison_of_all_pairs(spark, threshold):
    sets = {n: sorted({(n * k * k + k) % (5 + n % 9) for k in range(1 + n % 8)}) for n in range(70)} | {99: []}
    df = spark.createDataFrame(list(sets.items()), "id long, items array<long>")
    share = lambda a, b: len(set(a) & set(b)) / max(1, len(set(a) | set(b)))
    want = {(a, b): share(sets[a], sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
            if share(sets[a], sets[b]) >= threshold}
    assert want and {(r.id_a, r.id_b): r.similarity for r in similar_sets(df, threshold).collect()} == want


def test_similar_sets_are_found_within_and_between_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SETS_PER_BLOCK", 10)
    sets = {n: [f"part {k}" for k in range(n % 7, n % 7 + 2 + n % 12)] for n in range(60)}  # most items are common to many sets
    share = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    want = {(a, b): share(sets[a], sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
            if share(sets[a], sets[b]) >= 0.6}
    df = spark.createDataFrame(list(sets.items()), "id long, items array<string>")
    found = similar_sets(df, 0.6).collect()
    assert len(found) == len(want) and {(r.id_a, r.id_b): r.similarity for r in found} == want


def test_near_duplicate_products_equal_a_comparison_of_all_names(spark, small_dir):
    extra = [(900001, "Thé  vert", True), (900002, "THE VERT ", True), (900003, "the vert", False), (900004, "é", True),
             (900005, "E", True), (900006, " ", True), (900007, None, True), (900008, "thé verte", True)]
    rows = RawTables(spark, small_dir).raw("product_catalog").select("id", "name", "active").limit(400).union(
        spark.createDataFrame(extra, "id long, name string, active boolean"))
    names = {r.id: r for r in rows.select("*", normalize_name(F.col("name")).alias("plain")).collect() if r.active and r.plain}
    parts = {i: {r.plain[k:k + 3] for k in range(max(1, len(r.plain) - 2))} for i, r in names.items()}
    want = {}
    for a, b in itertools.combinations(sorted(names), 2):
        share = len(parts[a] & parts[b]) / len(parts[a] | parts[b])
        if share >= 0.5:
            want[a, b] = (names[a].name, names[b].name, share)
    frame = spark.createDataFrame(rows.collect(), rows.schema)
    got = catalog.near_duplicate_products(frame).collect()
    assert len(got) == len(want) and (900001, 900002) in want and (900004, 900005) in want
    assert {(r.id_a, r.id_b): (r.name_a, r.name_b, r.similarity) for r in got} == want
