"""Pair counts within groups and the basket report against brute-force versions."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panier.operators.cooccurrence import pair_counts
from panier.plans.baskets import frequent_product_pairs


def _brute_pairs(rows, min_count):
    groups = {}
    for g, i in rows:
        if g is not None and i is not None:
            groups.setdefault(g, set()).add(i)
    c = Counter()
    for items in groups.values():
        c.update(itertools.combinations(sorted(items), 2))
    return {k: v for k, v in c.items() if v >= max(min_count, 1)}


def _rows():
    rnd = random.Random(11)
    rows = []
    for g in range(300):
        size = rnd.choice([0, 1, 2, 3, 5, 8, 13])
        rows += [(g, rnd.randint(1, 40)) for _ in range(size)]
    # One group holding most items and many rows, and a few medium groups.
    rows += [(1000, i) for i in range(1, 120)] * 3
    for g in range(1001, 1006):
        rows += [(g, rnd.randint(1, 120)) for _ in range(60)]
    # Odd rows: NULL group, NULL item, repeated memberships, negative and large ids.
    rows += [(None, 5), (7, None), (8, 3), (8, 3), (8, -4), (8, 2**40), (9, -4), (9, 2**40)]
    return rows


@pytest.mark.parametrize("small_limit,block_width,rows_per_task", [
    (1000, 1, 2_000_000),      # one item per block makes tiles dearer: every group listed
    (0, 2048, 2_000_000),      # every group through the tiled products, one block
    (32, 2048, 2_000_000),     # one block: only groups of up to 3 items listed
    (6, 16, 50),               # both paths, many blocks and chunks
    (4, 8, 7),                 # a few items per block, tiny chunks
])
@pytest.mark.parametrize("min_count", [1, 20])
def test_pair_counts_match_brute_force(spark, small_limit, block_width, rows_per_task, min_count):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, i long")
    got = {(r.item_a, r.item_b): r.groups
           for r in pair_counts(df, "g", "i", min_count, small_limit, block_width, rows_per_task).collect()}
    assert got == _brute_pairs(rows, min_count)


def test_pair_counts_of_one_huge_group_spread_over_tiles(spark):
    rows = [(1, i) for i in range(400)] + [(2, i) for i in range(0, 400, 3)] + [(3, 5), (3, 7)]
    df = spark.createDataFrame(rows, "g long, i long")
    out = pair_counts(df, "g", "i", 2, small_limit=2, block_width=50, rows_per_task=100)
    got = {(r.item_a, r.item_b): r.groups for r in out.collect()}
    assert got == _brute_pairs(rows, 2)


def test_pair_counts_without_pairs(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "g long, i long")
    assert pair_counts(df, "g", "i", 1).count() == 0


def test_frequent_product_pairs_on_hand_made_baskets(spark):
    ts = F.to_timestamp(F.lit("2025-03-10 10:00:00"))
    orders = [
        (1, "done", [11, 12, 13, 19]), (2, "paid", [21, 22]), (3, "invoiced", [31, 32, 33]),
        (4, "done", [41, 42]), (5, "cancel", [51, 52]), (6, "done", []), (6, "done", []),
        (7, "done", [71, 71, 72]),
    ]
    lines = [
        (11, 100, 1.0), (12, 200, 2.0), (13, 300, 1.0), (19, 100, 1.0),
        (21, 100, 1.0), (22, 200, 1.0),
        (31, 100, 3.0), (32, 300, 1.0), (33, 200, -1.0),
        (41, 200, 1.0), (42, 300, 0.0),
        (51, 100, 1.0), (52, 200, 1.0),
        (71, 100, 1.0), (71, 100, 1.0), (72, 200, 1.0),
    ]
    o = (spark.createDataFrame(orders, "id long, state string, lines array<long>")
         .withColumn("date_order", ts))
    li = (spark.createDataFrame(lines, "id long, pid long, qty double")
          .select("id", F.struct(F.col("pid").alias("id"), F.lit("x").alias("name")).alias("product_id"), "qty"))
    got = {(r.product_a, r.product_b): r for r in
           frequent_product_pairs(o, li, "2025-03-01", "2025-03-31", min_baskets=2).collect()}
    # Baskets with a positive line: 1 {100,200,300}, 2 {100,200}, 3 {100,300}, 4 {200}, 7 {100,200}.
    n, held = 5, {100: 4, 200: 4, 300: 2}
    want = {(100, 200): 3, (100, 300): 2}
    assert set(got) == set(want)
    for (a, b), k in want.items():
        r = got[(a, b)]
        assert r.baskets == k
        assert r.support == pytest.approx(k / n)
        assert r.confidence_ab == pytest.approx(k / held[a])
        assert r.confidence_ba == pytest.approx(k / held[b])
        assert r.lift == pytest.approx((k / n) / ((held[a] / n) * (held[b] / n)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(memberships=st.lists(st.tuples(st.integers(0, 12), st.integers(-3, 25)), max_size=120),
       small_limit=st.integers(0, 8), block_width=st.integers(1, 12), min_count=st.integers(0, 4))
def test_pair_counts_property(spark, memberships, small_limit, block_width, min_count):
    # One extra group holding every item, so the tiled path always has a large group.
    rows = memberships + [(99, i) for i in range(-3, 26)]
    df = spark.createDataFrame(rows, "g long, i long")
    got = {(r.item_a, r.item_b): r.groups
           for r in pair_counts(df, "g", "i", min_count, small_limit, block_width, rows_per_task=40).collect()}
    assert got == _brute_pairs(rows, min_count)


def test_frequent_product_pairs_do_not_depend_on_partition_count(spark, small_dir):
    from panier.plans.baskets import run_frequent_product_pairs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {(r.product_a, r.product_b): (r.baskets, round(r.lift, 9))
               for r in run_frequent_product_pairs(spark, small_dir).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {(r.product_a, r.product_b): (r.baskets, round(r.lift, 9))
                for r in run_frequent_product_pairs(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one and one == many
