"""Properties that must hold whatever the data: totals, conservation, partition independence."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from panier.plans import extracts, pareto, sales


def test_pareto_last_cumulative_share_is_100(spark, small_dir):
    rows = pareto.run_sales_pareto(spark, small_dir).orderBy("rang").collect()
    assert [r.rang for r in rows] == list(range(1, len(rows) + 1))
    assert abs(rows[-1].vente_ttc_cum_sum - 100.0) < 1e-9
    assert abs(sum(r.vente_ttc_pc for r in rows) - 100.0) < 1e-6


def test_pareto_does_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {r.product_id: (r.rang, round(r.vente_ttc_cum_sum, 9)) for r in pareto.run_sales_pareto(spark, small_dir).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {r.product_id: (r.rang, round(r.vente_ttc_cum_sum, 9)) for r in pareto.run_sales_pareto(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_date_ranges_reach_the_scan(spark, small_dir):
    plan = _plan(sales.run_daily_sales_yoy(spark, small_dir))
    assert "GreaterThanOrEqual(date_order" in plan and "LessThan(date_order" in plan
    plan = _plan(extracts.run_stock_move_line_extract(spark, small_dir))
    assert "GreaterThanOrEqual(date" in plan
