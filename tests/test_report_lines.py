"""Sales report rows per order and product against hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panier.sources.extracts import till_report_lines


def test_report_lines_per_order_and_product(spark):
    at = dt.datetime(2025, 3, 10, 9, 0)
    late = dt.datetime(2025, 3, 31, 22, 30)   # 1 April in Paris: outside the range
    orders = [
        (1, at, "done", (7, "DUPONT, Anne"), [10, 11, 12, 12]),
        (1, at, "done", (7, "DUPONT, Anne"), [10, 11, 12, 12]),
        (2, at, "cancel", None, [20, 21]),
        (3, at, "invoiced", None, [30]),
        (4, late, "done", None, [40]),
    ]
    lines = [
        (10, 100, 2.0, 3.0, 10.0), (11, 100, 1.0, 5.0, None), (12, 200, 1.0, 4.0, 0.0),
        (20, 300, 1.0, 2.0, None), (21, 300, -1.0, 2.0, None),
        (30, 100, 3.0, 1.5, 50.0), (40, 100, 1.0, 1.0, None),
    ]
    o = spark.createDataFrame(
        orders, "id long, date_order timestamp, state string, partner_id struct<id: long, name: string>, "
                "lines array<long>")
    li = (spark.createDataFrame(lines, "id long, pid long, qty double, price_unit double, discount double")
          .select("id", F.struct(F.col("pid").alias("id"), F.lit("p").alias("name")).alias("product_id"),
                  "qty", "price_unit", "discount"))
    got = {(r.order_id, r.product_id): r for r in till_report_lines(o, li, "2025-03-01", "2025-03-31").collect()}
    assert set(got) == {(1, 100), (1, 200), (2, 300), (3, 100)}
    r = got[(1, 100)]
    assert (r.nbr_lines, r.product_qty, r.partner_id, r.state, r.invoiced) == (2, 3.0, 7, "done", False)
    assert r.price_sub_total == pytest.approx(11.0)
    assert r.price_total == pytest.approx(6.0 * 0.9 + 5.0)
    assert r.total_discount == pytest.approx(0.6)
    assert r.average_price == pytest.approx(11.0 / 3)
    assert got[(1, 200)].nbr_lines == 1
    cancelled = got[(2, 300)]
    assert cancelled.product_qty == 0.0 and cancelled.average_price is None and cancelled.partner_id is None
    assert got[(3, 100)].invoiced is True
    assert got[(3, 100)].price_total == pytest.approx(2.25)
