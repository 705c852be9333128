"""Business rules on small hand-made tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panier.plans import catalog, members, pricing, products, sales, warehouse
from panier.sources.raw import schema_of

UTC = dt.timezone.utc


def _orders(spark, rows):
    full = []
    for r in rows:
        oid, date_order, create_date, partner, state, total, lines = r
        full.append((oid, f"Caisse/{oid}", date_order, create_date,
                     None if partner is None else (partner, f"Member {partner}"), state, total, 0.0, total, 0.0,
                     lines))
    return spark.createDataFrame(full, schema_of("till_orders"))


def _lines(spark, rows):
    full = [(lid, (oid, f"Caisse/{oid}"), (pid, f"P{pid}"), qty, 1.0, disc, amt, amt, dt.datetime(2025, 1, 1, tzinfo=UTC))
            for lid, oid, pid, qty, disc, amt in rows]
    return spark.createDataFrame(full, schema_of("till_lines"))


def test_evening_windows_end_inclusive_only_where_flagged(spark):
    t = dt.datetime
    rows = [
        (1, t(2023, 11, 4, 21, tzinfo=UTC), t(2023, 11, 4, 22, 0, tzinfo=UTC), 1, "done", 10.0, []),   # end excluded
        (2, t(2023, 11, 25, 21, tzinfo=UTC), t(2023, 11, 25, 22, 0, tzinfo=UTC), 1, "done", 20.0, []),  # end included
        (3, t(2023, 12, 2, 16, tzinfo=UTC), t(2023, 12, 2, 16, 0, tzinfo=UTC), None, "done", 30.0, []),
        (3, t(2023, 12, 2, 16, tzinfo=UTC), t(2023, 12, 2, 16, 0, tzinfo=UTC), None, "done", 30.0, []),  # a copy
        (4, t(2023, 12, 2, 17, tzinfo=UTC), t(2023, 12, 2, 17, 0, tzinfo=UTC), 2, "paid", 99.0, []),    # not done
        (5, t(2023, 12, 9, 15, tzinfo=UTC), t(2023, 12, 9, 15, 59, tzinfo=UTC), 2, "done", 99.0, []),   # too early
        (6, t(2023, 12, 30, 18, tzinfo=UTC), t(2023, 12, 30, 18, tzinfo=UTC), 2, "done", 45.0, []),
    ]
    out = sales.evening_sales_summary(spark, _orders(spark, rows)).first()
    assert (out.orders, out.total, out.median, out.mean) == (3, 95.0, 30.0, 31.67)
    empty = sales.evening_sales_summary(spark, _orders(spark, rows[:1])).first()
    assert empty.orders == 0 and empty.total is None and empty.median is None


def test_daily_yoy_skips_sundays_and_holidays_and_compares_364_days_back(spark):
    t = dt.datetime
    rows = [(1, t(2025, 3, 3, 9, tzinfo=UTC), t(2025, 3, 3, 9, tzinfo=UTC), 7, "done", 110.0, []),
            (2, t(2024, 3, 4, 9, tzinfo=UTC), t(2024, 3, 4, 9, tzinfo=UTC), 7, "done", 100.0, []),
            (3, t(2025, 3, 3, 10, tzinfo=UTC), t(2025, 3, 3, 10, tzinfo=UTC), None, "done", -10.0, []),
            (4, t(2025, 3, 2, 10, tzinfo=UTC), t(2025, 3, 2, 10, tzinfo=UTC), 7, "done", 5.0, [])]
    df = sales.daily_sales_yoy(spark, _orders(spark, rows), "2025-03-01", "2025-03-05", holidays=["2025-03-04"])
    got = {r.day: r for r in df.collect()}
    assert dt.date(2025, 3, 2) not in got and dt.date(2025, 3, 4) not in got   # Sunday, holiday
    d = got[dt.date(2025, 3, 3)]
    assert (d.revenue, d.orders, d.buyers, d.basket) == (100.0, 2, 1, 50.0)
    assert d.prev_day == dt.date(2024, 3, 4) and d.prev_revenue == 100.0 and d.revenue_trend == "stable"
    assert d.orders_ratio == 2.0 and d.orders_trend == "up" and d.basket_trend == "down"
    closed = got[dt.date(2025, 3, 5)]
    assert closed.orders == 0 and closed.basket is None and closed.prev_revenue is None
    assert closed.revenue_trend is None


def test_order_consistency_flags_missing_misfiled_and_totals(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    orders = _orders(spark, [(1, t, t, None, "done", 10.0, [11, 12]), (2, t, t, None, "cancel", 5.0, [21, 99]),
                             (3, t, t, None, "done", 7.0, [31]), (4, t, t, None, "done", 0.0, [])])
    lines = _lines(spark, [(11, 1, 1, 1.0, None, 4.0), (12, 1, 1, 1.0, None, 6.0), (21, 2, 1, 1.0, None, 5.0),
                           (31, 9, 1, 1.0, None, 7.0), (31, 9, 1, 1.0, None, 7.0)])
    got = {r.id: r for r in warehouse.order_consistency_check(orders, lines).collect()}
    assert set(got) == {2, 3}
    assert got[2].missing_lines == 1 and got[2].lines_total == 5.0
    assert got[3].misfiled_lines == 1 and got[3].missing_lines == 0


def test_approx_top_products_bounds_with_few_counters(spark):
    import random
    rnd = random.Random(1)
    prods = [1] * 3000 + [2] * 1500 + [rnd.randint(3, 400) for _ in range(5500)]
    rows = [(i, (i // 10, "o"), (p, "p"), 1.0, 1.0, None, 1.0, 1.0, dt.datetime(2025, 1, 1, tzinfo=UTC))
            for i, p in enumerate(prods)]
    lines = spark.createDataFrame(rows, schema_of("till_lines")).repartition(6)
    n = len(prods)
    true = {p: prods.count(p) for p in set(prods)}
    got = {r.product_id: r.lines_estimate for r in
           products.approx_top_products(lines, share=0.1, error=0.02).collect()}
    for p, c in true.items():
        if c >= 0.1 * n:
            assert p in got
        if c < (0.1 - 0.02) * n:
            assert p not in got
    for p, est in got.items():
        assert true[p] - 0.02 * n <= est <= true[p]


def test_month_refresh_is_idempotent_and_keeps_other_months(spark, small_dir):
    from panier.sources.raw import RawTables
    t = RawTables(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="panier-wh-")
    first = {(r.table_name, r.month): r.row_count for r in
             warehouse.warehouse_load(spark, t, folder, "2023-01-01", "2025-12-31").collect()}

    def files(month):
        out = {}
        for name in warehouse.FACTS:
            d = os.path.join(folder, name, f"month={month}")
            out[name] = sorted(f for f in os.listdir(d) if f.endswith(".parquet")) if os.path.isdir(d) else []
        return out

    before_other = files("2024-02-01")
    once = {(r.table_name, r.month): r.row_count for r in
            warehouse.month_refresh(spark, t, folder, "2025-06-01").collect()}
    twice = {(r.table_name, r.month): r.row_count for r in
             warehouse.month_refresh(spark, t, folder, "2025-06-01").collect()}
    assert once == twice
    assert files("2024-02-01") == before_other
    assert {k: v for k, v in first.items() if k[1] is not None} == once


def test_accents_go_from_every_script(spark):
    import unicodedata

    from panier.functions.text import strip_accents
    names = [*(chr(c) + "x" for c in range(0xC0, 0x20000, 97) if not 0xD800 <= c < 0xE000), "한글 각", "Thé", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", strip_accents(F.col("name")).alias("bare"))
    for name, bare in rows.collect():
        want = name and "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        assert bare == want, (name, bare)


def test_corrected_catalogues_keep_their_labels(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    schema = "id long, name string, categ_id struct<id:long,name:string>, print_category_id struct<id:long,name:string>, " \
             "fiscal_classification_id struct<id:long,name:string>"
    products = spark.createDataFrame([(1, "a", (5, "Fruit"), (1, "Bulk"), (1, "5.5 %")), (2, "b", (5, "Fruit"), None, (2, "20 %")),
                                      (3, "c", (6, "Other"), None, None), (4, "d", (5, "Fruit"), (2, "Fresh"), (2, "20 %"))], schema)
    messages = [(9, 2, at(1)), (9, 2, at(3)), (9, 4, at(10)), (8, 4, at(2)), (9, 1, at(2)), (9, 3, at(9))]  # made up for the test
    audit = spark.createDataFrame(messages, "author_id long, res_id long, date timestamp")
    changed = catalog.revert_fiscal_class(products, audit, 9, at(1), at(10), 1, str(tmp_path / "fiscal"))
    assert {r.id for r in changed.collect()} == {2, 3}
    fixed = {r.id: r.fiscal_classification_id for r in spark.read.parquet(str(tmp_path / "fiscal")).collect()}
    assert {i: tuple(c) for i, c in fixed.items()} == {1: (1, "5.5 %"), 2: (1, "5.5 %"), 3: (1, "5.5 %"), 4: (2, "20 %")}

    listed = spark.createDataFrame([(5,), (5,)], "category_id long")
    changed = catalog.set_print_category(products, listed, 2, str(tmp_path / "print"))
    assert {r.id for r in changed.collect()} == {1, 2}
    fixed = [(r.id, r.print_category_id and tuple(r.print_category_id)) for r in spark.read.parquet(str(tmp_path / "print")).collect()]
    assert sorted(fixed) == [(1, (2, "Fresh")), (2, (2, "Fresh")), (3, None), (4, (2, "Fresh"))]


def test_a_cost_without_value_is_passed_over_and_zero_costs_of_listed_products_go(spark):
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    costs = spark.createDataFrame([(1, at(1), 1, 7, 2.0), (2, at(2), 1, 7, None), (3, at(3), 1, 7, 0.0), (4, at(3), 1, 8, 0.0)],
                                  "id long, datetime timestamp, company_id long, product_id long, cost double")
    probes = spark.createDataFrame([(1, 1, 7, at(2)), (2, 1, 7, at(4)), (3, 2, 7, at(4))], "n long, company_id long, product_id long, at timestamp")
    assert {r.n: r.cost for r in pricing.cost_as_of(probes, costs).collect()} == {1: 2.0, 2: 0.0, 3: 0.0}
    left = pricing.purge_zero_costs(costs, spark.createDataFrame([(7,), (7,), (9,)], "product_id long"))
    assert sorted(r.id for r in left.collect()) == [1, 2, 4]


def test_equal_sums_are_stable_however_they_were_added_up(spark):
    order = lambda i, day, total: (i, dt.datetime(2025, 3, day, 9, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc),
                                   None, "done", total)
    rows = [order(1, 31, 0.1), order(2, 31, 0.2), (3, dt.datetime(2024, 4, 1, 9, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc), None, "done", 0.3)]
    orders = spark.createDataFrame(rows, "id long, date_order timestamp, create_date timestamp, partner_id struct<id:long,name:string>, state string, amount_total double")
    row = sales.daily_sales_yoy(spark, orders, "2025-03-31", "2025-03-31").first()
    assert row.revenue_trend == "stable" and row.basket_trend == "down"


def test_members_are_geocoded_only_where_a_point_and_an_address_are_missing_or_known(spark):
    rows = [(1, "1 rue A", "64100", "Bayonne", 1.0, 2.0), (2, "1 rue A", "64100", "Bayonne", None, None), (3, "1 rue A", "64100", "Bayonne", 5.0, None),
            (4, None, "64100", "Bayonne", None, None), (5, "2 rue B", None, "Anglet", None, None), (6, None, None, None, None, None)]
    members_ = spark.createDataFrame(rows, "id long, street string, zip string, city string, latitude double, longitude double")
    known = spark.createDataFrame([("1 rue A 64100 Bayonne", 43.0, -1.0), ("2 rue B Anglet", 44.0, -2.0), ("64100 Bayonne", 9.0, 9.0), ("", 0.0, 0.0)],
                                  "address string, latitude double, longitude double")  # made up for the test
    got = {r.id: (r.latitude, r.longitude, r.geocoded) for r in members.geocode_members(members_, known).collect()}
    assert got == {1: (1.0, 2.0, False), 2: (43.0, -1.0, True), 3: (43.0, -1.0, True), 4: (None, None, False), 5: (44.0, -2.0, True),
                   6: (None, None, False)}
