"""Product sales analytics: monthly tracker, racks, margins, refunds, trends, heavy hitters.

"Sales lines" are the lines listed by orders in a counted state (done, paid,
invoiced), each order and each line once, dated by the order's local
(Europe/Paris) ``date_order``. Every report reduces lines per product (or
rack, category) with partial aggregation before any join with the small
product dimension, so a product holding a large share of all lines adds only
one row per task to the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panier.functions.periods import (SHOP_TZ, add_months, as_date, as_month, local_date, local_day_bounds,
                                      local_month, local_month_bounds)
from panier.plans.sales import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from panier.plans.stock import product_losses
from panier.sources.extracts import counted_orders, listed_lines, product_extract
from panier.sources.raw import RawTables, distinct_copies

AMOUNTS = ("qty", "price_unit", "discount", "price_subtotal", "price_subtotal_incl")


def sales_lines(orders: DataFrame, lines: DataFrame, bounds=None, tz: str = SHOP_TZ) -> DataFrame:
    """Sales lines with product id, local day and local month of the order."""
    sel = counted_orders(orders, bounds, columns=("id", "date_order", "lines"))
    joined = listed_lines(sel, lines.select("id", F.col("product_id.id").alias("product_id"), *AMOUNTS))
    return joined.select("pos_order_id", F.col("id").alias("line_id"), "product_id", *AMOUNTS, "date_order",
                         local_date(F.col("date_order"), tz).alias("day"),
                         local_month(F.col("date_order"), tz).alias("month"))


def product_month_tracker(orders: DataFrame, lines: DataFrame, moves: DataFrame, base_month,
                          tz: str = SHOP_TZ) -> DataFrame:
    """Revenue, discount and losses per product and month over the 14 months ending with ``base_month``."""
    last = as_month(base_month)
    first = add_months(last, -13)
    bounds = local_month_bounds(first, last, tz)
    sold = sales_lines(orders, lines, bounds, tz).select(
        "product_id", "month", F.col("price_subtotal_incl").alias("rev"),
        (F.col("price_unit") * F.col("qty") * F.coalesce("discount", F.lit(0.0)) / 100).alias("disc"),
        F.lit(0.0).alias("lq"), F.lit(0.0).alias("lv"))
    lost_rows = moves.where((F.col("date") >= F.lit(bounds[0])) & (F.col("date") < F.lit(bounds[1])))
    lost = product_losses(lost_rows).select(
        "product_id", local_month(F.col("date"), tz).alias("month"), F.lit(0.0).alias("rev"),
        F.lit(0.0).alias("disc"), F.col("quantity").alias("lq"), F.col("value").alias("lv"))
    return (sold.unionByName(lost).groupBy("product_id", "month")
            .agg(F.sum("rev").alias("revenue"), F.sum("disc").alias("discount"), F.sum("lq").alias("loss_qty"),
                 F.sum("lv").alias("loss_value")))


def rack_revenue_monthly(orders: DataFrame, lines: DataFrame, catalog: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Tax-inclusive revenue, units and products per cleaned rack and month."""
    per = (sales_lines(orders, lines, None, tz).groupBy("product_id", "month")
           .agg(F.sum("price_subtotal_incl").alias("rev"), F.sum("qty").alias("q")))
    prod = product_extract(catalog).select(F.col("id").alias("product_id"), F.col("product_rack_code").alias("rack"),
                                           "deref")
    j = per.join(prod, "product_id", "left")
    return j.groupBy("rack", "month").agg(
        F.sum("rev").alias("revenue"), F.sum("q").alias("qty"), F.count_distinct("product_id").alias("products"),
        F.sum(F.when(F.col("deref"), F.col("rev")).otherwise(F.lit(0.0))).alias("delisted_revenue"))


def top_products_per_rack(orders: DataFrame, lines: DataFrame, catalog: DataFrame, first_day, last_day,
                          k: int = 10, tz: str = SHOP_TZ) -> DataFrame:
    """The k best-selling products of every rack (ties by product id).

    The rank filter lets Spark keep only the top k of each rack within each
    task before the shuffle (a window group limit).
    """
    per = (sales_lines(orders, lines, local_day_bounds(first_day, last_day, tz), tz).groupBy("product_id")
           .agg(F.sum("price_subtotal_incl").alias("revenue"), F.sum("qty").alias("qty")))
    prod = (product_extract(catalog).where(F.col("product_rack_code").isNotNull())
            .select(F.col("id").alias("product_id"), F.col("product_rack_code").alias("rack"), "name"))
    j = per.join(prod, "product_id", "inner")
    w = Window.partitionBy("rack").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("rack", F.col("rank").cast("int").alias("rank"), "product_id", "name", "revenue", "qty"))


def category_margin(orders: DataFrame, lines: DataFrame, catalog: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Gross margin per category and month, sales valued at current product cost."""
    per = (sales_lines(orders, lines, None, tz).groupBy("product_id", "month")
           .agg(F.sum("price_subtotal").alias("rev"), F.sum("qty").alias("q")))
    prod = catalog.select(F.col("id").alias("product_id"), F.col("categ_id.id").alias("category_id"),
                          F.col("categ_id.name").alias("category"), "standard_price")
    j = per.join(prod, "product_id", "inner")
    agg = j.groupBy("category_id", "category", "month").agg(
        F.sum("rev").alias("revenue_ht"), F.sum(F.col("q") * F.col("standard_price")).alias("cost"))
    return agg.select("category_id", "category", "month", "revenue_ht", "cost",
                      (F.col("revenue_ht") - F.col("cost")).alias("margin"),
                      F.try_divide(F.col("revenue_ht") - F.col("cost"), F.nullif(F.col("revenue_ht"), F.lit(0.0)))
                      .alias("margin_rate"))


def dead_stock(orders: DataFrame, lines: DataFrame, catalog: DataFrame, as_of_day, days: int = 90,
               tz: str = SHOP_TZ) -> DataFrame:
    """Active products with stock and no sale in the ``days`` days before ``as_of_day``."""
    d = as_date(as_of_day)
    hi = local_day_bounds(d, d, tz)[1]
    sold = sales_lines(orders.where(F.col("date_order") < F.lit(hi)), lines, None, tz).where(F.col("qty") > 0)
    last = sold.groupBy("product_id").agg(F.max("day").alias("last_sale"))
    prod = product_extract(catalog).where(F.col("active") & (F.col("qty_available") > 0)).select(
        F.col("id").alias("product_id"), "name", F.col("product_rack_code").alias("rack"), "qty_available",
        (F.col("qty_available") * F.col("standard_price")).alias("stock_value"))
    j = prod.join(last, "product_id", "left")
    cutoff = F.date_sub(F.lit(d), days)
    return (j.where(F.col("last_sale").isNull() | (F.col("last_sale") < cutoff))
            .withColumn("idle_days", F.datediff(F.lit(d), F.col("last_sale"))))


def barcode_conflicts(catalog: DataFrame) -> DataFrame:
    """Trimmed barcodes carried by two or more active products, with their ids."""
    from panier.functions.text import trim_unicode
    code = trim_unicode(F.col("barcode"))
    sel = catalog.where(F.col("active") & F.col("barcode").isNotNull()).select(code.alias("barcode"), "id") \
        .where(F.col("barcode") != "")
    return (sel.groupBy("barcode").agg(F.count(F.lit(1)).alias("products"),
                                       F.array_sort(F.collect_list("id")).alias("product_ids"))
            .where(F.col("products") >= 2))


def refund_summary(orders: DataFrame, lines: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Returned quantity and amount per product and month, against the quantity sold."""
    s = sales_lines(orders, lines, None, tz)
    neg = F.col("qty") < 0
    agg = s.groupBy("product_id", "month").agg(
        F.sum(F.when(neg, 1).otherwise(0)).cast("long").alias("refund_lines"),
        (-F.sum(F.when(neg, F.col("qty")).otherwise(F.lit(0.0)))).alias("refund_qty"),
        (-F.sum(F.when(neg, F.col("price_subtotal_incl")).otherwise(F.lit(0.0)))).alias("refund_amount"),
        F.sum(F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0.0))).alias("sold_qty"))
    return agg.where(F.col("refund_lines") > 0).withColumn(
        "refund_rate", F.try_divide(F.col("refund_qty"), F.nullif(F.col("sold_qty"), F.lit(0.0))))


def revenue_change_breakdown(orders: DataFrame, lines: DataFrame, catalog: DataFrame, first_month, last_month,
                             tz: str = SHOP_TZ) -> DataFrame:
    """Each category's revenue per month beside the year before, with what changed it.

    For products sold in both years, prices and quantities share the change;
    products sold in one year only are new or lost revenue. The four effects
    add up to the change. Every sale counts once as this year's and once as the year
    before's, so both years meet in one aggregation without a join.
    """
    first, last = as_month(first_month), as_month(last_month)
    sold = sales_lines(orders, lines.where(F.col("qty") > 0), local_month_bounds(add_months(first, -12), last, tz), tz)
    zero = F.lit(0.0)
    sides = F.inline(F.array(
        F.struct(F.col("month").alias("m"), F.col("qty").alias("q"), F.col("price_subtotal_incl").alias("r"),
                 zero.alias("q0"), zero.alias("r0")),
        F.struct(F.add_months("month", 12).alias("m"), zero.alias("q"), zero.alias("r"), F.col("qty").alias("q0"),
                 F.col("price_subtotal_incl").alias("r0"))))
    both = (sold.select("product_id", sides).where(F.col("m").between(F.lit(first), F.lit(last)))
            .groupBy("product_id", F.col("m").alias("month")).agg(*[F.sum(c).alias(c) for c in ("q", "r", "q0", "r0")]))
    placed = both.join(catalog.select(F.col("id").alias("product_id"), F.col("categ_id.id").alias("category_id")),
                       "product_id", "left")
    now, before = F.col("q") > 0, F.col("q0") > 0
    price, price0 = F.try_divide("r", "q"), F.try_divide("r0", "q0")

    def total(amount, when=None):
        return F.round(F.sum(amount if when is None else F.when(when, amount).otherwise(zero)), 4)

    return placed.groupBy("month", "category_id").agg(
        total(F.col("r0")).alias("prev_revenue"), total(F.col("r")).alias("revenue"),
        total((price - price0) * F.col("q"), now & before).alias("price_effect"),
        total((F.col("q") - F.col("q0")) * price0, now & before).alias("quantity_effect"),
        total(F.col("r"), now & ~before).alias("new_revenue"), total(-F.col("r0"), before & ~now).alias("lost_revenue"))


def run_revenue_change_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_change_breakdown(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"), "2025-01", "2025-12")


REVENUE_CHANGE_BREAKDOWN_SQL = """
WITH o AS (SELECT DISTINCT id, date_order, unnest(lines) AS line_id
  FROM (SELECT DISTINCT ON (id) * FROM till_orders WHERE state IN ('done', 'paid', 'invoiced'))),
s AS (SELECT l.product_id.id AS p, CAST(date_trunc('month', o.date_order AT TIME ZONE 'Europe/Paris') AS DATE) AS m,
    sum(l.qty) AS q, sum(l.price_subtotal_incl) AS r
  FROM o JOIN (SELECT DISTINCT ON (id) * FROM till_lines) l ON l.id = o.line_id WHERE l.qty > 0 GROUP BY 1, 2),
y AS (SELECT coalesce(a.p, b.p) AS p, coalesce(a.m, CAST(b.m + INTERVAL 1 YEAR AS DATE)) AS month, a.q, a.r, b.q AS q0, b.r AS r0
  FROM s a FULL JOIN s b ON a.p = b.p AND a.m = CAST(b.m + INTERVAL 1 YEAR AS DATE))
SELECT month, c.categ_id.id AS category_id, round(coalesce(sum(r0), 0), 4) AS prev_revenue, round(coalesce(sum(r), 0), 4) AS revenue,
  round(coalesce(sum((r / q - r0 / q0) * q), 0), 4) AS price_effect, round(coalesce(sum((q - q0) * (r0 / q0)), 0), 4) AS quantity_effect,
  round(coalesce(sum(CASE WHEN r0 IS NULL THEN r END), 0), 4) AS new_revenue,
  round(-coalesce(sum(CASE WHEN r IS NULL THEN r0 END), 0), 4) AS lost_revenue
FROM y LEFT JOIN product_catalog c ON c.id = y.p WHERE month BETWEEN DATE '2025-01-01' AND DATE '2025-12-01' GROUP BY 1, 2
"""


def basket_size_distribution(orders: DataFrame, lines: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Counted orders by number of distinct products in the basket, per month."""
    sel = counted_orders(orders, columns=("id", "date_order", "amount_total", "lines"))
    pairs = sel.select("id", "date_order", "amount_total", F.explode_outer(F.array_distinct("lines")).alias("line_id"))
    found = distinct_copies(lines.select(F.col("id").alias("line_id"), F.col("product_id.id").alias("product_id")),
                            "line_id")
    per_order = (pairs.join(found, "line_id", "left").groupBy("id", "date_order", "amount_total")
                 .agg(F.count_distinct("product_id").cast("int").alias("size")))
    return (per_order.groupBy(local_month(F.col("date_order"), tz).alias("month"), "size")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_total").alias("revenue")))


def product_sales_trend(orders: DataFrame, lines: DataFrame, first_month, last_month, tz: str = SHOP_TZ) -> DataFrame:
    """Least-squares monthly unit trend per product over every month of the range (zeros included).

    Only the sums over months with sales are aggregated; the sums over t come
    from closed forms, so months without sales cost nothing.
    """
    first, last = as_month(first_month), as_month(last_month)
    m = (last.year - first.year) * 12 + last.month - first.month + 1
    if m < 3:
        raise ValueError("the trend needs at least three months")
    per = (sales_lines(orders, lines, local_month_bounds(first, last, tz), tz).groupBy("product_id", "month")
           .agg(F.sum("qty").alias("y")))
    t = F.months_between(F.col("month"), F.lit(first)).cast("double")
    agg = per.groupBy("product_id").agg(F.sum("y").alias("sy"), F.sum(t * F.col("y")).alias("sty"),
                                        F.sum(F.col("y") * F.col("y")).alias("syy"))
    st = m * (m - 1) / 2.0
    stt = (m - 1) * m * (2 * m - 1) / 6.0
    s_tt = stt - st * st / m
    s_ty = F.col("sty") - F.lit(st) * F.col("sy") / F.lit(float(m))
    s_yy = F.col("syy") - F.col("sy") * F.col("sy") / F.lit(float(m))
    slope = s_ty / F.lit(s_tt)
    flat = s_yy <= F.lit(1e-12) * F.greatest(F.lit(1.0), F.col("syy"))
    return agg.select("product_id", F.lit(m).alias("months"), F.col("sy").alias("total_qty"), slope.alias("slope"),
                      ((F.col("sy") - slope * F.lit(st)) / F.lit(float(m))).alias("intercept"),
                      F.when(flat, F.lit(None).cast("double")).otherwise(s_ty * s_ty / (F.lit(s_tt) * s_yy))
                      .alias("r2"))


def _misra_gries(counters: int):
    def summarise(frames):
        import pandas as pd
        total = 0
        counts = None
        for pdf in frames:
            total += len(pdf)
            vc = pdf["product_id"].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or total == 0:
            return
        counts = counts.astype("int64")
        if len(counts) > counters:
            cut = int(counts.nlargest(counters + 1).iloc[-1])
            counts = counts[counts > cut] - cut
        out = pd.DataFrame({"product_id": counts.index.astype("float").astype("Int64"), "est": counts.values,
                            "n": 0})
        yield pd.concat([out, pd.DataFrame({"product_id": [pd.NA], "est": [0], "n": [total]})], ignore_index=True)
    return summarise


def approx_top_products(lines: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all lines, from mergeable Misra-Gries summaries.

    Each task summarises its lines with at most ``1/error`` counters (an
    under-count of at most n_task * error per product); the summaries are
    summed per product, so every estimate is at most ``error * N`` below the
    true count and never above it. Products with an estimate of at least
    ``(share - error) * N`` are reported, which keeps every product at or above
    ``share`` and drops every product below ``share - error``.
    """
    counters = int(round(1 / error))
    ids = distinct_copies(lines.select("id", F.col("product_id.id").alias("product_id")))
    summaries = ids.select("product_id").mapInPandas(_misra_gries(counters),
                                                     "product_id bigint, est long, n long")
    merged = summaries.groupBy("product_id").agg(F.sum("est").alias("est"), F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    with_n = merged.withColumn("_total", total)
    return (with_n.where(F.col("product_id").isNotNull()
                         & (F.col("est") >= F.lit(share - error) * F.col("_total")))
            .select("product_id", F.col("est").alias("lines_estimate")))


def daily_revenue_forecast(spark: SparkSession, orders: DataFrame, horizon_days: int = 28, holidays=None,
                           tz: str = SHOP_TZ) -> DataFrame:
    """Forecast daily till revenue for the days after the history, from weekday, holidays and trend.

    A linear model is fitted on one row per history day (revenue 0 on days
    without sales): a weekday indicator, a holiday flag and a linear trend.
    Its training table has one row per calendar day, so it stays small at any
    sales volume.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    sales = counted_orders(orders, columns=("id", "date_order", "amount_total"))
    daily = sales.groupBy(local_date(F.col("date_order"), tz).alias("day")).agg(F.sum("amount_total").alias("revenue"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence(F.col("first"), F.date_add(F.col("last"), horizon_days))).alias("day"),
                       "first", "last")
    hol = spark.createDataFrame([(as_date(h),) for h in (holidays or [])], "day date").withColumn("holiday",
                                                                                                    F.lit(1.0))
    feats = (days.join(daily, "day", "left").join(hol, "day", "left")
             .select("day", F.weekday("day").alias("weekday"), F.coalesce("holiday", F.lit(0.0)).alias("holiday"),
                     F.datediff("day", "first").cast("double").alias("t"),
                     (F.col("day") > F.col("last")).alias("future"),
                     F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    pipe = Pipeline(stages=[OneHotEncoder(inputCols=["weekday"], outputCols=["wd"], dropLast=False),
                            VectorAssembler(inputCols=["wd", "holiday", "t"], outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="revenue", predictionCol="forecast",
                                             regParam=0.0)])
    model = pipe.fit(feats.where(~F.col("future")))
    out = model.transform(feats.where(F.col("future")))
    return out.select("day", (F.col("weekday") + 1).alias("weekday"), (F.col("holiday") > 0).alias("holiday"),
                      F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"))


# --- registered runs -----------------------------------------------------------------------------

BASE_MONTH = dt.date(2025, 12, 1)
AS_OF_DAY = dt.date(2025, 12, 31)


def run_product_month_tracker(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return product_month_tracker(t.raw("till_orders"), t.raw("till_lines"), t.raw("stock_move_lines"), BASE_MONTH)


def run_rack_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return rack_revenue_monthly(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"))


def run_top_products_per_rack(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return top_products_per_rack(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"),
                                 HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_category_margin(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return category_margin(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"))


def run_dead_stock(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return dead_stock(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"), AS_OF_DAY)


def run_barcode_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return barcode_conflicts(RawTables(spark, root).raw("product_catalog"))


def run_refund_summary(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return refund_summary(t.raw("till_orders"), t.raw("till_lines"))


def run_basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return basket_size_distribution(t.raw("till_orders"), t.raw("till_lines"))


def run_product_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return product_sales_trend(t.raw("till_orders"), t.raw("till_lines"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(RawTables(spark, root).raw("till_lines"))


def run_daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_forecast(spark, RawTables(spark, root).raw("till_orders"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

_SALES_LINES = """o AS (SELECT DISTINCT ON (id) id, date_order, amount_total, lines FROM till_orders
       WHERE state IN ('done', 'paid', 'invoiced')),
p AS (SELECT DISTINCT id AS oid, date_order, unnest(lines) AS line_id FROM o),
l AS (SELECT DISTINCT ON (id) * FROM till_lines),
sl AS (SELECT p.oid, l.id AS line_id, l.product_id.id AS product_id, l.qty, l.price_unit, l.discount,
              l.price_subtotal, l.price_subtotal_incl, p.date_order,
              CAST(timezone('Europe/Paris', p.date_order) AS DATE) AS day,
              CAST(date_trunc('month', timezone('Europe/Paris', p.date_order)) AS DATE) AS month
       FROM p JOIN l ON l.id = p.line_id)"""

_RACK = (r"NULLIF(regexp_replace(replace(regexp_replace(regexp_replace(rack_location, '[bD][eé]ref', '', 'gi'), "
         r"'[\s\x{00A0}\x{202F}]*-[\s\x{00A0}\x{202F}]*', '', 'g'), 'Pas de rotation', ''), "
         r"'^[\s\x{00A0}\x{202F}]+|[\s\x{00A0}\x{202F}]+$', '', 'g'), '')")

PRODUCT_MONTH_TRACKER_SQL = f"""
WITH {_SALES_LINES},
ls AS (SELECT product_id.id AS product_id, CAST(date_trunc('month', timezone('Europe/Paris', date)) AS DATE) AS month,
              qty_done AS q, qty_done * abs(price_unit) AS v FROM stock_move_lines
       WHERE state = 'done' AND picking_type_id.name = 'Pertes'
         AND regexp_extract(location_dest_id.name, '([^/]*)$', 1) = 'Inventory loss'),
u AS (SELECT product_id, month, price_subtotal_incl AS rev, price_unit * qty * coalesce(discount, 0) / 100 AS disc,
             0.0 AS lq, 0.0 AS lv FROM sl
      UNION ALL SELECT product_id, month, 0.0, 0.0, q, v FROM ls)
SELECT product_id, month, sum(rev) AS revenue, sum(disc) AS discount, sum(lq) AS loss_qty, sum(lv) AS loss_value
FROM u WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-12-01' GROUP BY 1, 2
"""

RACK_REVENUE_MONTHLY_SQL = f"""
WITH {_SALES_LINES},
pr AS (SELECT id, {_RACK} AS rack,
       coalesce(regexp_matches(rack_location, '[bD][eé]ref', 'i') OR rack_location = 'Pas de rotation', false) AS dr
       FROM product_catalog)
SELECT pr.rack, sl.month, sum(price_subtotal_incl) AS revenue, sum(qty) AS qty, count(DISTINCT sl.product_id) AS products,
  sum(CASE WHEN pr.dr THEN price_subtotal_incl ELSE 0 END) AS delisted_revenue
FROM sl LEFT JOIN pr ON pr.id = sl.product_id GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_RACK_SQL = f"""
WITH {_SALES_LINES},
pp AS (SELECT product_id, sum(price_subtotal_incl) AS revenue, sum(qty) AS qty FROM sl
       WHERE date_order >= TIMESTAMPTZ '2022-12-31 23:00:00+00' AND date_order < TIMESTAMPTZ '2025-12-31 23:00:00+00'
       GROUP BY 1),
pr AS (SELECT id, name, {_RACK} AS rack FROM product_catalog),
r AS (SELECT pr.rack, pp.product_id, pr.name, pp.revenue, pp.qty,
             row_number() OVER (PARTITION BY pr.rack ORDER BY pp.revenue DESC, pp.product_id) AS rnk
      FROM pp JOIN pr ON pr.id = pp.product_id WHERE pr.rack IS NOT NULL)
SELECT rack, CAST(rnk AS INTEGER) AS rank, product_id, name, revenue, qty FROM r WHERE rnk <= 10
"""

CATEGORY_MARGIN_SQL = f"""
WITH {_SALES_LINES}
SELECT c.categ_id.id AS category_id, c.categ_id.name AS category, sl.month, sum(sl.price_subtotal) AS revenue_ht,
  sum(sl.qty * c.standard_price) AS cost, sum(sl.price_subtotal) - sum(sl.qty * c.standard_price) AS margin,
  CASE WHEN sum(sl.price_subtotal) <> 0 THEN (sum(sl.price_subtotal) - sum(sl.qty * c.standard_price)) / sum(sl.price_subtotal) END AS margin_rate
FROM sl JOIN product_catalog c ON c.id = sl.product_id GROUP BY 1, 2, 3
"""

DEAD_STOCK_SQL = f"""
WITH {_SALES_LINES},
ls AS (SELECT product_id, max(day) AS last_sale FROM sl WHERE qty > 0 AND day <= DATE '2025-12-31' GROUP BY 1)
SELECT c.id AS product_id, c.name, {_RACK} AS rack, c.qty_available, c.qty_available * c.standard_price AS stock_value,
  ls.last_sale, CAST(DATE '2025-12-31' - ls.last_sale AS INTEGER) AS idle_days
FROM product_catalog c LEFT JOIN ls ON ls.product_id = c.id
WHERE c.active AND c.qty_available > 0 AND (ls.last_sale IS NULL OR ls.last_sale < DATE '2025-12-31' - 90)
"""

BARCODE_CONFLICTS_SQL = r"""
WITH b AS (SELECT regexp_replace(barcode, '^[\s\x{00A0}\x{202F}]+|[\s\x{00A0}\x{202F}]+$', '', 'g') AS barcode, id
           FROM product_catalog WHERE active AND barcode IS NOT NULL)
SELECT barcode, count(*) AS products, list_sort(list(id)) AS product_ids FROM b WHERE barcode <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

REFUND_SUMMARY_SQL = f"""
WITH {_SALES_LINES}
SELECT product_id, month, count(*) FILTER (WHERE qty < 0) AS refund_lines,
  -coalesce(sum(qty) FILTER (WHERE qty < 0), 0) AS refund_qty,
  -coalesce(sum(price_subtotal_incl) FILTER (WHERE qty < 0), 0) AS refund_amount,
  coalesce(sum(qty) FILTER (WHERE qty > 0), 0) AS sold_qty,
  CASE WHEN coalesce(sum(qty) FILTER (WHERE qty > 0), 0) <> 0
       THEN -coalesce(sum(qty) FILTER (WHERE qty < 0), 0) / sum(qty) FILTER (WHERE qty > 0) END AS refund_rate
FROM sl GROUP BY 1, 2 HAVING count(*) FILTER (WHERE qty < 0) > 0
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT ON (id) id, date_order, amount_total, lines FROM till_orders
           WHERE state IN ('done', 'paid', 'invoiced')),
p AS (SELECT id, date_order, amount_total, unnest(CASE WHEN len(lines) = 0 THEN [NULL] ELSE list_distinct(lines) END) AS line_id FROM o),
l AS (SELECT DISTINCT ON (id) id, product_id.id AS product_id FROM till_lines),
s AS (SELECT p.id, p.date_order, p.amount_total, CAST(count(DISTINCT l.product_id) AS INTEGER) AS size
      FROM p LEFT JOIN l ON l.id = p.line_id GROUP BY 1, 2, 3)
SELECT CAST(date_trunc('month', timezone('Europe/Paris', date_order)) AS DATE) AS month, size, count(*) AS orders,
  sum(amount_total) AS revenue
FROM s GROUP BY 1, 2
"""

APPROX_TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT ON (id) id, product_id.id AS product_id FROM till_lines),
c AS (SELECT product_id, count(*) AS n FROM l GROUP BY 1)
SELECT product_id, n AS lines_estimate FROM c WHERE n >= 0.009 * (SELECT count(*) FROM l)
"""
