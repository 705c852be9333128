"""Shuffles follow the number of rows, and reports stay the same when they are cut finer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panier.operators import spreading
from panier.operators.cooccurrence import pair_counts
from panier.plans.baskets import frequent_product_pairs
from panier.plans.products import sales_lines
from panier.plans.replenishment import stock_flow_check, suspected_stockouts
from panier.plans.warehouse import foreign_key_audit, primary_key_audit
from panier.sources.raw import RawTables, schema_of

USUAL = 3


@pytest.fixture
def few_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", USUAL)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _till(spark, n_orders=40):
    """Orders of three lines each; every order and line is there twice, and product 1 is in all baskets."""
    day = dt.datetime(2025, 3, 3, 10)
    orders = [{"id": o, "state": "done", "date_order": day, "lines": [3 * o, 3 * o + 1, 3 * o + 2]} for o in range(n_orders)]
    lines = [{"id": 3 * o + k, "order_id": {"id": o}, "product_id": {"id": p}, "qty": 1.0, "price_subtotal_incl": 2.0}
             for o in range(n_orders) for k, p in enumerate((1, 2 + o % 2, 4))]
    row = lambda name, r: tuple(
        (r[f.name]["id"], None) if isinstance(r.get(f.name), dict) else r.get(f.name) for f in schema_of(name).fields)
    return (spark.createDataFrame([row("till_orders", r) for r in orders * 2], schema_of("till_orders")),
            spark.createDataFrame([row("till_lines", r) for r in lines * 2], schema_of("till_lines")))


def test_partitions_follow_the_rows(spark, few_rows_per_task):
    assert spreading.spread(spark.range(200), "id").rdd.getNumPartitions() == 20
    assert spreading.spread(spark.range(11), "id").rdd.getNumPartitions() == USUAL


def test_every_task_gets_one_part(spark, few_rows_per_task):
    dealt = spreading.deal(spark.range(200), "id", 200)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("part").alias("parts")).collect()
    assert {r.task: r.parts for r in tasks} == {n: 1 for n in range(20)}
    counted = dealt.groupBy("part", "id").count()
    assert counted.rdd.getNumPartitions() == 20 and counted.count() == 200


def test_sales_lines_are_joined_in_tasks_of_bounded_size(spark, few_rows_per_task):
    sold = sales_lines(*_till(spark))
    assert sold.rdd.getNumPartitions() == 24  # 240 lines with copies
    assert sold.count() == 120


def test_pairs_are_the_same_in_many_tasks(spark, few_rows_per_task):
    pairs = frequent_product_pairs(*_till(spark), "2025-03-01", "2025-03-31", min_baskets=1).collect()
    assert {(r.product_a, r.product_b): r.baskets for r in pairs} == {(1, 2): 20, (1, 3): 20, (1, 4): 40, (2, 4): 20, (3, 4): 20}


def test_pairs_of_large_groups_are_the_same_in_many_tasks(spark, few_rows_per_task):
    members = spark.createDataFrame([(g, i) for g in range(12) for i in range(6)], "g long, i long")
    found = pair_counts(members, "g", "i", small_limit=2, block_width=2, rows_per_task=20).collect()
    assert {(r.item_a, r.item_b): r.groups for r in found} == {(a, b): 12 for a in range(6) for b in range(a + 1, 6)}


def test_key_audit_counts_in_tasks_of_bounded_size(spark, few_rows_per_task, tmp_path):
    orders, lines = _till(spark)
    orders.where("id < 30").write.parquet(f"{tmp_path}/till_orders.parquet")
    lines.write.parquet(f"{tmp_path}/till_lines.parquet")
    spark.createDataFrame([], schema_of("product_catalog")).write.parquet(f"{tmp_path}/product_catalog.parquet")
    relations = (("till_lines", "order_id", "till_orders", False), ("till_orders", "lines", "till_lines", True),
                 ("till_lines", "product_id", "product_catalog", False))
    missing = foreign_key_audit(RawTables(spark, str(tmp_path)), relations)
    assert missing.rdd.getNumPartitions() >= 24
    assert {(r.relation, r.missing_id): r.child_rows for r in missing.collect()} == {
        **{("till_lines.order_id", o): 3 for o in range(30, 40)},
        **{("till_lines.product_id", p): n for p, n in ((1, 40), (2, 20), (3, 20), (4, 40))}}


def test_repeated_keys_are_counted_in_tasks_of_bounded_size(spark, few_rows_per_task, tmp_path):
    orders, lines = _till(spark)
    orders.where("id < 20").write.parquet(f"{tmp_path}/till_orders.parquet")
    lines.selectExpr("if(id < 60, null, id) id", "* except (id)").write.parquet(f"{tmp_path}/till_lines.parquet")
    found = primary_key_audit(RawTables(spark, str(tmp_path)), ("till_orders", "till_lines"))
    assert found.rdd.getNumPartitions() == 28  # 280 rows
    assert {(r.table_name, r.key_value): r.occurrences for r in found.collect()} == {
        **{("till_orders", o): 2 for o in range(20)}, **{("till_lines", n): 2 for n in range(60, 120)},
        ("till_lines", None): 120}


def test_stock_flows_are_added_up_in_tasks_of_bounded_size(spark, few_rows_per_task):
    day = dt.date(2025, 3, 3)
    periods = [(n, day, day, (1 + n, None), None, 0.0, -40.0, 0.0) for n in range(4)]
    history = spark.createDataFrame(periods, "id long, from_date date, to_date date, product_id struct<id: long, name: string>, "
                                             "location_id long, purchase_qty double, sales_qty double, loss_qty double")
    flows = stock_flow_check(history, *_till(spark), spark.createDataFrame([], schema_of("stock_move_lines")))
    assert flows.rdd.getNumPartitions() == 25  # 240 lines with copies, two ends of four periods
    assert {r.product_id: (r.sold_qty, r.sales_gap) for r in flows.collect()} == {
        1: (40.0, 0.0), 2: (20.0, -20.0), 3: (20.0, -20.0), 4: (40.0, 0.0)}


def test_stockouts_are_sought_in_tasks_of_bounded_size(spark, few_rows_per_task):
    days = [dt.datetime(2025, 3, 1, 10) + dt.timedelta(days=n) for n in range(40)]
    sold = [(p, day) for n, day in enumerate(days) for p in (1, 2) if p == 1 or not 15 <= n < 30]
    row = lambda name, r: tuple(r.get(f.name) for f in schema_of(name).fields)
    orders = [row("till_orders", {"id": n, "state": "done", "date_order": day, "lines": [n]}) for n, (_, day) in enumerate(sold)]
    lines = [row("till_lines", {"id": n, "product_id": (p, None), "qty": 1.0, "price_subtotal_incl": 2.0})
             for n, (p, _) in enumerate(sold)]
    found = suspected_stockouts(spark.createDataFrame(orders, schema_of("till_orders")),
                                spark.createDataFrame(lines, schema_of("till_lines")))
    assert found.rdd.getNumPartitions() == 7  # 65 days with sales
    assert [(r.product_id, r.open_days, r.ongoing) for r in found.collect()] == [(2, 15, False)]
