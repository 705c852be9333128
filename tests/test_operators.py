"""Distributed operators against brute-force versions on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics

import numpy as np
from pyspark.sql import functions as F

from panier.operators.asof import as_of_join
from panier.operators.graph import connected_components, walk_up
from panier.operators.quantiles import group_medians, mark_median_rows, median_of_marked, uniform_from_id
from panier.plans import sales


def test_exact_median(spark):
    for values, want in (([3.0, 1.0, 2.0], 2.0), ([4.0, 1.0, 3.0, 2.0], 2.5), ([5.0, 5.0, 5.0, 1.0], 5.0)):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
        assert mark_median_rows(df, "v", "id").agg(median_of_marked("v").alias("m")).first().m == want
    empty = spark.createDataFrame([], "id long, v double")
    assert mark_median_rows(empty, "v", "id").agg(median_of_marked("v").alias("m")).first().m is None


def test_uniform_from_id_is_reproducible(spark):
    df = spark.range(20000)
    a = df.where(uniform_from_id(F.col("id"), 42) < 0.1)
    b = df.repartition(13).where(uniform_from_id(F.col("id"), 42) < 0.1)
    ids_a = {r.id for r in a.collect()}
    assert ids_a == {r.id for r in b.collect()}
    assert abs(len(ids_a) - 2000) < 4 * (20000 * 0.1 * 0.9) ** 0.5


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    hist = [(i, 1, rnd.choice([1, 1, 1, 2]), base + dt.timedelta(days=rnd.randint(0, 400)), float(i))
            for i in range(300)]
    hist.append((1000, 1, 1, hist[0][3], 999.0))  # same instant as row 0: the higher id wins
    probes = [(j, 1, rnd.choice([1, 2, 3]), base + dt.timedelta(days=rnd.randint(-10, 420), hours=3)) for j in range(300)]
    probes.append((1000, 1, 1, hist[0][3]))  # exactly at a history instant
    h = spark.createDataFrame(hist, "id long, company_id long, product_id long, datetime timestamp, cost double")
    p = spark.createDataFrame(probes, "pid long, company_id long, product_id long, at timestamp")
    got = {r.pid: r.cost for r in as_of_join(p, h, ["company_id", "product_id"], "at", "datetime", "cost", "id",
                                             default=0.0).collect()}
    for pid, c, prod, at in probes:
        cand = [x for x in hist if x[1] == c and x[2] == prod and x[3] <= at]
        want = max(cand, key=lambda x: (x[3], x[0]))[4] if cand else 0.0
        assert got[pid] == want, pid


def test_connected_components_brute_force(spark):
    rnd = random.Random(9)
    n = 120
    edges = [(i, i + 1) for i in range(0, 30)] + [(rnd.randrange(n), rnd.randrange(n)) for _ in range(40)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    e = spark.createDataFrame(edges, "src long, dst long")
    nodes = spark.range(n).select(F.col("id"))
    got = {r.id: r.label for r in connected_components(e, nodes).collect()}
    assert got == want


def test_walk_up_with_cycle_and_dangling_parent(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5)],
                                  "id long, parent_id long")
    chain, summary = walk_up(nodes)
    s = {r.id: (r.depth, r.root_id, r.cycle) for r in summary.collect()}
    assert s[1] == (0, 1, False) and s[3] == (2, 1, False)
    assert s[4] == (0, 4, False)
    assert s[5] == (2, 7, True)
    assert chain.where("id = 5").count() == 3


def test_trend_closed_form_matches_polyfit():
    y = np.array([0, 3, 0, 5, 9, 0, 2, 4.0])
    m = len(y)
    t = np.arange(m)
    slope, intercept = np.polyfit(t, y, 1)
    st, stt = m * (m - 1) / 2, (m - 1) * m * (2 * m - 1) / 6
    s_tt = stt - st * st / m
    s_ty = (t * y).sum() - st * y.sum() / m
    assert abs(s_ty / s_tt - slope) < 1e-9
    assert abs((y.sum() - s_ty / s_tt * st) / m - intercept) < 1e-9


def test_group_medians_with_one_very_large_group(spark):
    rng = random.Random(11)
    rows = [("big", rng.randrange(-500, 90_000) / 100) for _ in range(30_001)]
    rows += [(f"g{i % 40}", rng.choice([0.0, 1.5, 2.25, None])) for i in range(300)] + [(None, 4.0), (None, 7.0), ("none", None)]
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    got = {r.key: r.median for r in group_medians(spark.createDataFrame(rows, "key string, value double"), ["key"], "value").collect()}
    assert got == {key: statistics.median(values) for key, values in groups.items()}


def test_orders_in_very_many_windows(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    windows = [(at(30 * i), at(30 * i + 10), i % 2 == 0) for i in range(20_000)] + [(at(5), at(12), False), (at(-3000), at(-2900), True)]
    times = [0, 4, 10, 11, 12, 40, 41, 29, -2900, -2901, -3001, 30 * 19_999 + 9, 30 * 20_000]
    orders = spark.createDataFrame([(i, at(t), "done", 1.0) for i, t in enumerate(times)] + [(99, at(1), "cancel", 1.0)],
                                   "id long, create_date timestamp, state string, amount_total double")
    found = sales.orders_in_windows(spark, orders, windows)
    inside = {i for i, t in enumerate(times) if any(s <= at(t) and (at(t) < e or included and at(t) == e) for s, e, included in windows)}
    assert {r.id for r in found.collect()} == inside and found.count() == len(inside)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert sales.orders_in_windows(spark, orders, []).count() == 0


def test_component_labels_keep_a_true_size_over_many_rounds(spark, capsys):
    ids = list(range(1, 31))
    random.Random(1).shuffle(ids)
    path = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = connected_components(path, spark.range(1, 31))
    assert {tuple(r) for r in labels.collect()} == {(i, 1) for i in ids}
    capsys.readouterr()
    labels.explain(mode="cost")
    sizes = re.findall(r"sizeInBytes=([^,)]*)", capsys.readouterr().out)
    assert sizes and all(s.endswith((" B", " KiB")) and "E" not in s for s in sizes)
