"""Stock and sales valued at the cost in force at the time.

Costs come from the cost history: a row holds from its instant until the next one
of its product. Both reports reduce rows per product and month
with partial aggregation before anything is ordered, so a product that holds a
large share of all rows adds one row per task and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, add_months, as_month, local_midnight_utc, local_month
from panier.operators.asof import as_of_join
from panier.sources.extracts import counted_orders, listed_lines, ref_id
from panier.sources.raw import RawTables

COMPANY = 1
STOCK = "WH/Stock"


def _in_stock(location: str) -> Column:
    name = F.col(location).getField("name")
    return F.coalesce((name == STOCK) | name.startswith(STOCK + "/"), F.lit(False))


def month_end_stock_value(moves: DataFrame, costs: DataFrame, last_month, company: int = COMPANY,
                          tz: str = SHOP_TZ) -> DataFrame:
    """Stock on hand per product at each month's end, at the cost in force then.

    Every product has a row for each month from its first move into or out of
    stock to ``last_month``. Months without moves repeat the balance of the
    month before; costs carry over in the same way, also from before the first move.
    Without a known cost it is 0.
    """
    end = F.lit(local_midnight_utc(add_months(as_month(last_month), 1), tz))
    when = F.coalesce("date", "create_date")
    to_stock, from_stock = _in_stock("location_dest_id"), _in_stock("location_id")
    crossing = moves.where((F.col("state") == "done") & (when < end) & (to_stock != from_stock)).select(
        ref_id("product_id").alias("product_id"), local_month(when, tz).alias("month"),
        F.when(to_stock, F.col("qty_done")).otherwise(0.0).alias("in_qty"),
        F.when(from_stock, F.col("qty_done")).otherwise(0.0).alias("out_qty"))
    changes = costs.where((F.col("company_id.id") == company) & (F.col("datetime") < end)).select(
        ref_id("product_id").alias("product_id"), local_month(F.col("datetime"), tz).alias("month"),
        F.struct("datetime", "id", "cost").alias("change"))
    monthly = crossing.unionByName(changes, allowMissingColumns=True).groupBy("product_id", "month").agg(
        F.sum("in_qty").alias("in_qty"), F.sum("out_qty").alias("out_qty"), F.max("change").alias("change"))

    to_date = Window.partitionBy("product_id").orderBy("month")
    balance = F.sum(F.coalesce("in_qty", F.lit(0.0)) - F.coalesce("out_qty", F.lit(0.0))).over(to_date)
    steps = monthly.select(
        "product_id", "month", "in_qty", "out_qty", F.round(balance, 3).alias("end_qty"),
        F.coalesce(F.last("change", ignorenulls=True).over(to_date).getField("cost"), F.lit(0.0)).alias("unit_cost"),
        F.count("in_qty").over(to_date).alias("moved"),
        F.lead("month", 1, add_months(as_month(last_month), 1)).over(Window.partitionBy("product_id").orderBy("month"))
        .alias("until"))
    held = F.explode(F.sequence("month", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH")))
    every = steps.where("moved > 0").withColumn("at", held)
    flow = lambda name: F.when(F.col("at") == F.col("month"), F.coalesce(name, F.lit(0.0))).otherwise(0.0).alias(name)
    return every.select("product_id", F.col("at").alias("month"), flow("in_qty"), flow("out_qty"), "end_qty",
                        "unit_cost", (F.col("end_qty") * F.col("unit_cost")).alias("value"))


def sales_at_cost(orders: DataFrame, lines: DataFrame, costs: DataFrame, company: int = COMPANY) -> DataFrame:
    """Counted till lines with ``cost``, the unit cost in force at the order's time; NULL where none was known yet."""
    sold = listed_lines(
        counted_orders(orders, columns=("id", "date_order", "lines")),
        lines.select("id", ref_id("product_id").alias("product_id"), "qty", "price_subtotal"))
    history = costs.where(F.col("company_id.id") == company).select(
        "id", "datetime", ref_id("product_id").alias("product_id"), "cost")
    return as_of_join(sold, history, ["product_id"], "date_order", "datetime", "cost", "id")


def margin_at_sale_cost(orders: DataFrame, lines: DataFrame, costs: DataFrame, company: int = COMPANY,
                        tz: str = SHOP_TZ) -> DataFrame:
    """Revenue, cost and margin per product and local month, each sale at the cost in force when it was made.

    Sales without a known cost cost nothing and are counted in ``uncosted_lines``.
    """
    sold = sales_at_cost(orders, lines, costs, company)
    monthly = sold.groupBy("product_id", local_month(F.col("date_order"), tz).alias("month")).agg(
        F.sum("price_subtotal").alias("revenue_ht"),
        F.sum(F.col("qty") * F.coalesce("cost", F.lit(0.0))).alias("cost"),
        F.count_if(F.col("cost").isNull()).alias("uncosted_lines"))
    return monthly.select("product_id", "month", "revenue_ht", "cost",
                          (F.col("revenue_ht") - F.col("cost")).alias("margin"), "uncosted_lines")


def stock_age_layers(catalog: DataFrame, moves: DataFrame) -> DataFrame:
    """The receipts that each product's stock on hand still comes from, when the oldest goods leave first.

    Receipts are taken from the newest back until they cover the stock; what
    exceeds them all is one more row without a receipt, at the standard price.
    Totals per product and day first tell on which days the
    receipts lie that still count, and only those days' receipts are put in order, so no
    task holds all receipts of a product.
    """
    when = F.coalesce("date", "create_date")
    receipts = moves.where((F.col("state") == "done") & (F.col("qty_done") > 0) & _in_stock("location_dest_id")
                           & ~_in_stock("location_id")).select(
        ref_id("product_id").alias("product_id"), F.to_date(when).alias("day"), F.col("id").alias("move_line_id"),
        when.alias("received"), F.col("qty_done").alias("qty"), F.abs("price_unit").alias("price"))
    held = catalog.where(F.col("qty_available") > 0).select(
        F.col("id").alias("product_id"), F.col("qty_available").alias("on_hand"), "standard_price")

    later = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = receipts.groupBy("product_id", "day").agg(F.sum("qty").alias("_of_day")).join(held, "product_id").select(
        "*", F.coalesce(F.sum("_of_day").over(later), F.lit(0.0)).alias("_later"))
    newer = Window.partitionBy("product_id", "day").orderBy(F.desc("received"), F.desc("move_line_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("on_hand") - F.col("_later") - F.coalesce(F.sum("qty").over(newer), F.lit(0.0))
    layers = receipts.join(days.where(F.col("_later") < F.col("on_hand")), ["product_id", "day"]).select(
        "product_id", "move_line_id", "received", F.least("qty", left).alias("rest"),
        F.coalesce("price", "standard_price").alias("unit_cost"))

    received = days.groupBy("product_id").agg(F.sum("_of_day").alias("_all"))
    beyond = held.join(received, "product_id", "left").select(
        "product_id", F.lit(None).cast("long").alias("move_line_id"), F.lit(None).cast("timestamp").alias("received"),
        (F.col("on_hand") - F.coalesce("_all", F.lit(0.0))).alias("rest"), F.col("standard_price").alias("unit_cost"))
    rounded = layers.unionByName(beyond).withColumn("remaining_qty", F.round("rest", 3)).where("remaining_qty > 0")
    return rounded.select("product_id", "move_line_id", "received", "remaining_qty", "unit_cost",
                          (F.col("remaining_qty") * F.col("unit_cost")).alias("value"))


def run_stock_age_layers(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return stock_age_layers(t.raw("product_catalog"), t.raw("stock_move_lines"))


STOCK_AGE_LAYERS_SQL = """
WITH r AS (SELECT product_id.id AS product_id, id, coalesce(date, create_date) AS received, qty_done AS qty, abs(price_unit) AS price
  FROM stock_move_lines WHERE state = 'done' AND qty_done > 0
    AND (location_dest_id.name = 'WH/Stock' OR starts_with(location_dest_id.name, 'WH/Stock/'))
    AND NOT (location_id.name = 'WH/Stock' OR starts_with(location_id.name, 'WH/Stock/'))),
c AS (SELECT *, sum(qty) OVER (PARTITION BY product_id ORDER BY received DESC, id DESC ROWS UNBOUNDED PRECEDING) AS upto FROM r),
p AS (SELECT id AS product_id, qty_available AS q, standard_price AS s FROM product_catalog WHERE qty_available > 0),
l AS (SELECT p.product_id, c.id AS move_line_id, c.received, round(least(c.qty, p.q - (c.upto - c.qty)), 3) AS remaining_qty,
    coalesce(c.price, p.s) AS unit_cost FROM p JOIN c ON c.product_id = p.product_id
  UNION ALL
  SELECT p.product_id, NULL, NULL, round(p.q - coalesce((SELECT sum(qty) FROM r WHERE r.product_id = p.product_id), 0), 3), p.s FROM p)
SELECT *, remaining_qty * unit_cost AS value FROM l WHERE remaining_qty > 0
"""


def run_month_end_stock_value(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return month_end_stock_value(t.raw("stock_move_lines"), t.raw("cost_history"), "2025-12")


def run_margin_at_sale_cost(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return margin_at_sale_cost(t.raw("till_orders"), t.raw("till_lines"), t.raw("cost_history"))


def _month_sql(ts: str) -> str:
    return f"CAST(date_trunc('month', ({ts}) AT TIME ZONE 'Europe/Paris') AS DATE)"


MONTH_END_STOCK_VALUE_SQL = f"""
WITH m AS (SELECT product_id.id AS product_id, {_month_sql("coalesce(date, create_date)")} AS month, qty_done AS q,
    (location_id.name = 'WH/Stock' OR starts_with(location_id.name, 'WH/Stock/')) AS s,
    (location_dest_id.name = 'WH/Stock' OR starts_with(location_dest_id.name, 'WH/Stock/')) AS d
  FROM stock_move_lines WHERE state = 'done'),
f AS (SELECT product_id, month, sum(CASE WHEN d THEN q ELSE 0 END) AS i, sum(CASE WHEN s THEN q ELSE 0 END) AS o
  FROM m WHERE s <> d AND month <= DATE '2025-12-01' GROUP BY 1, 2),
p AS (SELECT product_id, min(month) AS first FROM f GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT p.product_id, months.month FROM p JOIN months ON months.month >= p.first),
c AS (SELECT product_id.id AS product_id, {_month_sql("datetime")} AS since, datetime, id, cost FROM cost_history
  WHERE company_id.id = 1),
last AS (SELECT product_id, since, cost FROM c
  QUALIFY row_number() OVER (PARTITION BY product_id, since ORDER BY datetime DESC, id DESC) = 1),
u AS (SELECT g.product_id, g.month, last.cost FROM grid g JOIN last ON last.product_id = g.product_id AND last.since <= g.month
  QUALIFY row_number() OVER (PARTITION BY g.product_id, g.month ORDER BY last.since DESC) = 1),
r AS (SELECT g.product_id, g.month, coalesce(f.i, 0) AS in_qty, coalesce(f.o, 0) AS out_qty,
    round(sum(coalesce(f.i, 0) - coalesce(f.o, 0)) OVER (PARTITION BY g.product_id ORDER BY g.month), 3) AS end_qty,
    coalesce(u.cost, 0) AS unit_cost
  FROM grid g LEFT JOIN f ON f.product_id = g.product_id AND f.month = g.month
  LEFT JOIN u ON u.product_id = g.product_id AND u.month = g.month)
SELECT *, end_qty * unit_cost AS value FROM r
"""

_SOLD_SQL = """
WITH orders AS (SELECT DISTINCT ON (id) * FROM till_orders WHERE state IN ('done', 'paid', 'invoiced')),
own AS (SELECT DISTINCT ON (id) * FROM till_lines),
sold AS (SELECT l.id AS line_id, l.product_id.id AS product_id, l.qty, l.price_subtotal, o.date_order
  FROM (SELECT DISTINCT id, date_order, unnest(lines) AS line_id FROM orders) o JOIN own l ON l.id = o.line_id),
c AS (SELECT product_id.id AS product_id, datetime, cost FROM cost_history WHERE company_id.id = 1
  QUALIFY row_number() OVER (PARTITION BY product_id.id, datetime ORDER BY id DESC) = 1),
costed AS (SELECT s.*, c.cost AS unit_cost FROM sold s ASOF LEFT JOIN c ON c.product_id = s.product_id AND c.datetime <= s.date_order)
"""

MARGIN_AT_SALE_COST_SQL = _SOLD_SQL + f"""
SELECT product_id, {_month_sql("date_order")} AS month, sum(price_subtotal) AS revenue_ht,
  sum(qty * coalesce(unit_cost, 0)) AS cost, sum(price_subtotal) - sum(qty * coalesce(unit_cost, 0)) AS margin,
  count(*) FILTER (unit_cost IS NULL) AS uncosted_lines
FROM costed GROUP BY 1, 2
"""
