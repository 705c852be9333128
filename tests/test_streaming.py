"""Streaming jobs: late rows, repeated rows and restarts on small hand-made deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from panier.sources.raw import schema_of
from panier.streaming import jobs

UTC = dt.timezone.utc


def _order(oid, day, hour, partner, total, state="done", arrived=None):
    t = dt.datetime(2025, 3, day, hour, tzinfo=UTC)
    return (oid, f"Caisse/{oid}", t, arrived or t, None if partner is None else (partner, "m"), state, total, 0.0,
            total, 0.0, [])


def test_daily_stream_counts_late_and_repeated_orders_once(spark):
    base = tempfile.mkdtemp(prefix="panier-stream-")
    src, state = os.path.join(base, "src"), os.path.join(base, "state")
    first = [_order(1, 3, 9, 7, 10.0), _order(2, 3, 10, None, 5.0), _order(3, 4, 9, 8, 1.0, state="cancel")]
    late = [_order(4, 3, 11, 7, 20.0, arrived=dt.datetime(2025, 3, 20, tzinfo=UTC)), _order(1, 3, 9, 7, 10.0)]
    for delivery in (first, late):
        spark.createDataFrame(delivery, schema_of("till_orders")).write.mode("append").parquet(src)
        jobs.daily_sales_stream(spark, src, state)      # each run resumes from the checkpoint
    jobs.daily_sales_stream(spark, src, state)          # nothing new: a no-op restart
    rows = {r.day: r for r in jobs.read_daily_kpis(spark, state).collect()}
    assert set(rows) == {dt.date(2025, 3, 3)}
    d = rows[dt.date(2025, 3, 3)]
    assert (d.revenue, d.orders, d.buyers, d.basket) == (35.0, 3, 1, 35.0 / 3)


def test_stock_stream_resumes_state_after_restart(spark):
    base = tempfile.mkdtemp(prefix="panier-stream-")
    src, state = os.path.join(base, "src"), os.path.join(base, "state")
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)

    def line(i, qty, lot=None, status="done"):
        return (i, (i, "m"), t, t, t, (1, "p"), (10, "WH/Stock"), (20, "Client"),
                None if lot is None else (lot, "l"), None, qty, qty, 0.0, 1.0, status)

    # Line 2 comes again, and line 4 is done only when it comes again.
    first, second = [line(1, 2.0), line(2, 3.0, lot=5)], [line(2, 3.0, lot=5), line(3, 1.0), line(4, 9.0, status="assigned")]
    for delivery in (first, second, [line(4, 9.0, lot=6), line(4, 9.0, lot=6)], first):
        spark.createDataFrame(delivery, schema_of("stock_move_lines")).write.mode("append").parquet(src)
        jobs.stock_balance_stream(spark, src, state)
    got = {(r.location_id, r.lot_id): (r.quantity, r.moves) for r in jobs.read_latest_balances(spark, state).collect()}
    assert got == {(10, None): (-3.0, 2), (20, None): (3.0, 2), (10, 5): (-3.0, 1), (20, 5): (3.0, 1),
                   (10, 6): (-9.0, 1), (20, 6): (9.0, 1)}


def test_months_of_arriving_lines_are_found_without_a_broadcast(spark, tmp_path, capsys):
    t = dt.datetime(2025, 3, 31, 23, tzinfo=UTC)  # already April in Paris
    orders = [_order(i, 3, 9, None, 1.0)[:-1] + ([10 * i, 10 * i, 10 * i + 1],) for i in (1, 2)]
    orders.append((3, "Caisse/3", t, t, None, "done", 1.0, 0.0, 1.0, 0.0, [30]))
    spark.createDataFrame(orders, schema_of("till_orders")).write.parquet(str(tmp_path / "orders"))
    landed = spark.read.parquet(str(tmp_path / "orders"))
    months = lambda *ids: jobs.months_of_lines(spark.createDataFrame([(i,) for i in ids], "id long"), landed)
    assert [r.month for r in months(10, 21, 99).collect()] == [dt.date(2025, 3, 1)]
    assert [r.month for r in months(30).collect()] == [dt.date(2025, 4, 1)]
    assert months(99).isEmpty()
    capsys.readouterr()
    months(10).explain()
    assert "Broadcast" not in capsys.readouterr().out
