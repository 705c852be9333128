"""What to order, and where sales or stock figures look wrong.

All reports reduce till lines to totals per product and day before they order or
join anything further, so a product that holds a large share of all lines adds
one row per day and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, as_date, in_range, local_date, local_day_bounds
from panier.operators.spreading import spread
from panier.plans.stock import product_losses
from panier.plans.trade import CONFIRMED_ORDERS
from panier.session import materialize
from panier.sources.extracts import counted_orders, listed_lines, ref_id, ref_label
from panier.sources.raw import RawTables

RECEIPTS = "Réceptions"
SUNDAY = 6
FORECAST_WEEKS = 13


def _sold_lines(orders: DataFrame, lines: DataFrame, bounds=None) -> DataFrame:
    return listed_lines(
        counted_orders(orders, bounds, columns=("id", "date_order", "lines")),
        lines.select("id", ref_id("product_id").alias("product_id"), "qty", "price_subtotal_incl"))


def reorder_proposal(catalog: DataFrame, orders: DataFrame, lines: DataFrame, documents: DataFrame,
                     document_lines: DataFrame, last_day, window_days: int = 28, cover_days: int = 14,
                     tz: str = SHOP_TZ) -> DataFrame:
    """Quantity to order of every active product sold in the days up to ``last_day``.

    It covers ``cover_days`` of sales at the pace of the window, less the stock on
    hand and what confirmed purchase orders of the window have not delivered yet.
    The supplier is that of the latest confirmed order of the product.
    """
    last = as_date(last_day)
    window = local_day_bounds(last - dt.timedelta(days=window_days - 1), last, tz)
    sold = _sold_lines(orders, lines, window).groupBy("product_id").agg(F.sum("qty").alias("sold_qty"))

    placed = documents.where((F.col("type") == "order") & F.col("state").isin(*CONFIRMED_ORDERS)
                             & (F.col("date_order") < F.lit(window[1])))
    listed = placed.select("id", "date_order", ref_id("partner_id").alias("partner_id"),
                           F.explode("line_ids").alias("line_id"))
    own = document_lines.select(F.col("id").alias("line_id"), ref_id("product_id").alias("product_id"), "quantity",
                                "qty_received")
    missing = F.greatest(F.col("quantity") - F.coalesce("qty_received", F.lit(0.0)), F.lit(0.0))
    latest = F.max(F.when(F.col("partner_id").isNotNull(), F.struct("date_order", "id", "partner_id")))
    ordered = listed.join(own, "line_id").distinct().groupBy("product_id").agg(
        F.sum(F.when(in_range(F.col("date_order"), window), missing)).alias("on_order_qty"),
        latest.getField("partner_id").alias("supplier_id"))

    stock = catalog.where("active").select(
        F.col("id").alias("product_id"), F.coalesce("qty_available", F.lit(0.0)).alias("stock_qty")).distinct()
    needed = F.col("sold_qty") / window_days * cover_days - F.col("stock_qty") - F.col("on_order_qty")
    return (stock.join(sold, "product_id").join(ordered, "product_id", "left")
            .withColumn("on_order_qty", F.coalesce("on_order_qty", F.lit(0.0)))
            .select("product_id", "supplier_id", "sold_qty", "stock_qty", "on_order_qty",
                    F.greatest(F.round(needed, 4), F.lit(0.0)).alias("proposed_qty")))


def stock_flow_check(history: DataFrame, orders: DataFrame, lines: DataFrame, moves: DataFrame,
                     tz: str = SHOP_TZ) -> DataFrame:
    """Every stock period's sales, losses and purchases beside those that tills and stock moves recorded.

    A period's flow is the running total at its last day less that before its first
    one. Running totals need one pass over a product's days, however many periods overlap.
    The number of tasks follows the number of movements and periods.
    """
    def movement(df: DataFrame, when: str, quantity: str, name: str) -> DataFrame:
        return df.select("product_id", local_date(F.col(when), tz).alias("day"), F.col(quantity).alias(name))

    received = moves.where((F.col("state") == "done") & (ref_label("picking_type_id") == RECEIPTS)).select(
        ref_id("product_id").alias("product_id"), "date", "qty_done")
    flows = ("sold", "lost", "received")
    moved = (movement(_sold_lines(orders, lines), "date_order", "qty", "sold")
             .unionByName(movement(product_losses(moves), "date", "quantity", "lost"), allowMissingColumns=True)
             .unionByName(movement(received, "date", "qty_done", "received"), allowMissingColumns=True)
             .where(F.col("product_id").isNotNull() & F.col("day").isNotNull()))
    rows = lines.count() + moves.count()
    daily = spread(moved, "product_id", "day", rows=rows).groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in flows])

    period = ("id", "from_date", "to_date", "sales_qty", "loss_qty", "purchase_qty")
    periods = history.select(ref_id("product_id").alias("product_id"), *period).distinct()
    edge = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("sign"))
    edges = periods.select("*", F.inline(F.array(edge(F.date_sub("from_date", 1), -1), edge(F.col("to_date"), 1))))
    to_date = Window.partitionBy("product_id").orderBy("day")  # days that are equal count together
    days = spread(daily.unionByName(edges, allowMissingColumns=True), "product_id", rows=rows + 2 * history.count())
    totals = days.select(
        "product_id", *period, "sign", *[F.coalesce(F.sum(c).over(to_date), F.lit(0.0)).alias(c) for c in flows])
    own = totals.where(F.col("sign").isNotNull()).groupBy("product_id", *period).agg(
        *[F.when(F.col("from_date") <= F.col("to_date"), F.sum(F.col("sign") * F.col(c))).otherwise(0.0).alias(c)
          for c in flows])
    rounded = lambda value, name: F.round(value, 3).alias(name)
    return own.select(
        "id", "product_id", "from_date", "to_date", rounded(F.col("sold"), "sold_qty"),
        rounded(F.col("lost"), "lost_qty"), rounded(F.col("received"), "received_qty"),
        rounded(F.col("sold") + F.col("sales_qty"), "sales_gap"),
        rounded(F.col("lost") + F.col("loss_qty"), "loss_gap"),
        rounded(F.col("received") - F.col("purchase_qty"), "purchase_gap"))


def suspected_stockouts(orders: DataFrame, lines: DataFrame, limit: float = 0.0005, tz: str = SHOP_TZ) -> DataFrame:
    """Runs of open days on which a product did not sell, though its usual pace makes that unlikely.

    A product that sells on a share p of the open days stays unsold for k of them in
    a row with a chance of (1 - p) ** k; runs with a chance below ``limit`` are listed, with
    the revenue they would have brought. Days without any sale are closed days.
    The number of tasks follows the number of lines, then of days with sales.
    """
    sold = _sold_lines(orders, lines).where((F.col("qty") > 0) & F.col("date_order").isNotNull())
    dated = sold.select("product_id", local_date(F.col("date_order"), tz).alias("day"), "price_subtotal_incl")
    daily = materialize(spread(dated, "product_id", "day", rows=lines.count()).groupBy("product_id", "day")
                        .agg(F.sum("price_subtotal_incl").alias("revenue")))
    in_order = Window.partitionBy().orderBy("day")  # over the calendar: one row per open day
    calendar = daily.select("day").distinct().select(
        "day", F.row_number().over(in_order).alias("at"), F.lag("day").over(in_order).alias("day_before"),
        F.lead("day").over(in_order).alias("day_after"), F.count("*").over(Window.partitionBy()).alias("last_at"),
        F.max("day").over(Window.partitionBy()).alias("last_open"))

    product = Window.partitionBy("product_id")
    next_sale = product.orderBy("at")
    sales = spread(daily.where(F.col("product_id").isNotNull()).join(calendar, "day"), "product_id", rows=daily.count())
    gaps = sales.select(
        "product_id", F.col("day_after").alias("first_day"),
        F.coalesce(F.lead("day_before").over(next_sale), "last_open").alias("last_day"),
        (F.coalesce(F.lead("at").over(next_sale), F.col("last_at") + 1) - F.col("at") - 1).alias("open_days"),
        F.lead("at").over(next_sale).isNull().alias("ongoing"), F.count("*").over(product).alias("days_sold"),
        (F.col("last_at") - F.min("at").over(product) + 1).alias("days"), F.sum("revenue").over(product).alias("revenue"))
    chance = F.pow(1 - F.col("days_sold") / F.col("days"), F.col("open_days"))
    return gaps.where("open_days > 0").withColumn("chance", chance).where(F.col("chance") < limit).select(
        "product_id", "first_day", "last_day", F.col("open_days").cast("long").alias("open_days"), "chance", "ongoing",
        (F.col("open_days") * F.col("revenue") / F.col("days")).alias("missed_revenue"))


def product_demand_forecast(orders: DataFrame, lines: DataFrame, last_day, horizon_days: int = 28,
                            tz: str = SHOP_TZ) -> DataFrame:
    """Quantity of each product expected to sell on each day after ``last_day``, Sundays left out.

    It is the product's weekly quantity over the last 13 weeks times the weekday's
    share of all sales. A single product sells too little for weekdays of its own.
    Products not sold in these weeks have no rows.
    """
    last = as_date(last_day)
    window = local_day_bounds(last - dt.timedelta(days=7 * FORECAST_WEEKS - 1), last, tz)
    sold = _sold_lines(orders, lines, window).where((F.col("qty") > 0) & F.col("product_id").isNotNull())
    totals = materialize(sold.groupBy("product_id", F.weekday(local_date(F.col("date_order"), tz)).alias("weekday"))
                         .agg(F.sum("qty").alias("qty")))
    shares = totals.groupBy("weekday").agg(F.sum("qty").alias("_of_day")).select(
        "weekday", (F.col("_of_day") / F.sum("_of_day").over(Window.partitionBy())).alias("share"))
    days = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon_days)))
    coming = (totals.groupBy("product_id").agg((F.sum("qty") / FORECAST_WEEKS).alias("weekly"))
              .select("product_id", "weekly", F.explode(days).alias("day"))
              .withColumn("weekday", F.weekday("day")).where(F.col("weekday") != SUNDAY))
    return coming.join(shares, "weekday", "left").select(
        "product_id", "day", (F.col("weekly") * F.coalesce("share", F.lit(0.0))).alias("forecast_qty"))


def run_reorder_proposal(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reorder_proposal(t.raw("product_catalog"), t.raw("till_orders"), t.raw("till_lines"), t.raw("trade_documents"),
                            t.raw("trade_lines"), "2025-12-31")


def run_stock_flow_check(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return stock_flow_check(t.raw("stock_history"), t.raw("till_orders"), t.raw("till_lines"), t.raw("stock_move_lines"))


def run_suspected_stockouts(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return suspected_stockouts(t.raw("till_orders"), t.raw("till_lines"))


def run_product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return product_demand_forecast(t.raw("till_orders"), t.raw("till_lines"), "2025-11-30")


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

_SOLD = """o AS (SELECT DISTINCT ON (id) id, date_order, lines FROM till_orders
       WHERE state IN ('done', 'paid', 'invoiced')),
p AS (SELECT DISTINCT id AS oid, date_order, unnest(lines) AS line_id FROM o),
s AS (SELECT DISTINCT ON (p.oid, l.id) l.product_id.id AS product_id, qty, price_subtotal_incl,
             CAST(timezone('Europe/Paris', date_order) AS DATE) AS day
      FROM p JOIN till_lines l ON l.id = p.line_id)"""

REORDER_PROPOSAL_SQL = f"""
WITH {_SOLD},
w AS (SELECT product_id, sum(qty) AS sold_qty FROM s WHERE day BETWEEN DATE '2025-12-04' AND DATE '2025-12-31' GROUP BY 1),
d AS (SELECT DISTINCT ON (id) id, partner_id.id AS partner_id, date_order, line_ids,
             CAST(timezone('Europe/Paris', date_order) AS DATE) AS day
      FROM trade_documents WHERE type = 'order' AND state IN ('purchase', 'done')),
e AS (SELECT DISTINCT id, partner_id, date_order, day, unnest(line_ids) AS line_id FROM d WHERE day <= DATE '2025-12-31'),
b AS (SELECT DISTINCT ON (e.id, l.id) e.*, l.product_id.id AS product_id, quantity - coalesce(qty_received, 0) AS missing
      FROM e JOIN trade_lines l ON l.id = e.line_id),
r AS (SELECT product_id, sum(missing) AS qty FROM b WHERE missing > 0 AND day >= DATE '2025-12-04' GROUP BY 1),
u AS (SELECT DISTINCT ON (product_id) product_id, partner_id FROM b WHERE partner_id IS NOT NULL
      ORDER BY product_id, date_order DESC, id DESC)
SELECT c.id AS product_id, u.partner_id AS supplier_id, sold_qty, coalesce(qty_available, 0) AS stock_qty,
       coalesce(r.qty, 0) AS on_order_qty,
       greatest(round(sold_qty / 28 * 14 - coalesce(qty_available, 0) - coalesce(r.qty, 0), 4), 0) AS proposed_qty
FROM (SELECT DISTINCT id, qty_available FROM product_catalog WHERE active) c JOIN w ON w.product_id = c.id
LEFT JOIN r ON r.product_id = c.id LEFT JOIN u ON u.product_id = c.id
"""

STOCK_FLOW_CHECK_SQL = f"""
WITH {_SOLD},
h AS (SELECT DISTINCT id, product_id.id AS product_id, from_date, to_date, sales_qty, loss_qty, purchase_qty FROM stock_history),
k AS (SELECT product_id.id AS product_id, CAST(timezone('Europe/Paris', date) AS DATE) AS day, qty_done,
             picking_type_id.name AS kind, regexp_extract(location_dest_id.name, '([^/]*)$', 1) AS dest
      FROM stock_move_lines WHERE state = 'done'),
m AS (SELECT product_id, day, qty AS sold, 0.0 AS lost, 0.0 AS received FROM s
      UNION ALL SELECT product_id, day, 0.0, qty_done, 0.0 FROM k WHERE kind = 'Pertes' AND dest = 'Inventory loss'
      UNION ALL SELECT product_id, day, 0.0, 0.0, qty_done FROM k WHERE kind = 'Réceptions'),
f AS (SELECT h.*, coalesce(sum(sold), 0) AS sold, coalesce(sum(lost), 0) AS lost, coalesce(sum(received), 0) AS received
      FROM h LEFT JOIN m ON m.product_id = h.product_id AND m.day BETWEEN from_date AND to_date GROUP BY ALL)
SELECT id, product_id, from_date, to_date, round(sold, 3) AS sold_qty, round(lost, 3) AS lost_qty,
       round(received, 3) AS received_qty, round(sold + sales_qty, 3) AS sales_gap, round(lost + loss_qty, 3) AS loss_gap,
       round(received - purchase_qty, 3) AS purchase_gap
FROM f
"""

SUSPECTED_STOCKOUTS_SQL = f"""
WITH {_SOLD},
q AS (SELECT product_id, day, sum(price_subtotal_incl) AS revenue FROM s WHERE qty > 0 AND day IS NOT NULL GROUP BY 1, 2),
c AS (SELECT day, row_number() OVER (ORDER BY day) AS nr FROM (SELECT DISTINCT day FROM q)),
f AS (SELECT product_id, min(day) AS first_sale, count(*) AS days_sold, sum(revenue) AS revenue FROM q
      WHERE product_id IS NOT NULL GROUP BY 1),
g AS (SELECT f.*, c.day, c.nr, count(*) OVER (PARTITION BY f.product_id) AS days, q.day IS NULL AS unsold
      FROM f JOIN c ON c.day >= first_sale LEFT JOIN q ON q.product_id = f.product_id AND q.day = c.day),
r AS (SELECT *, nr - row_number() OVER (PARTITION BY product_id ORDER BY nr) AS run FROM g WHERE unsold)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS open_days,
       pow(1 - any_value(days_sold) / any_value(days), count(*)) AS chance, max(day) = (SELECT max(day) FROM c) AS ongoing,
       count(*) * any_value(revenue) / any_value(days) AS missed_revenue
FROM r GROUP BY product_id, run HAVING pow(1 - any_value(days_sold) / any_value(days), count(*)) < 0.0005
"""
