"""Market-basket analysis: products bought together.

A basket is a till order in a counted state (done, paid, invoiced) whose
local (Europe/Paris) day of ``date_order`` lies in the range, with the lines
it lists that have a positive quantity; a product counts once per basket.
For every pair of products held by at least ``min_baskets`` baskets the report
gives the number of such baskets, the support (share of all baskets), the
confidence in each direction (share of the baskets holding one product that
also hold the other) and the lift (support over the product of both
products' shares; above 1 when they are bought together more often than
chance would make them).

The pair counts come from :func:`panier.operators.cooccurrence.pair_counts`,
which is exact and keeps an unusually large basket from turning into a
quadratic number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, local_day_bounds
from panier.operators.cooccurrence import pair_counts
from panier.operators.spreading import spread
from panier.plans.sales import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from panier.session import materialize
from panier.sources.extracts import counted_orders, listed_lines
from panier.sources.raw import RawTables

DEFAULT_MIN_BASKETS = 20


def basket_products(orders: DataFrame, lines: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """One row per (basket, product) bought with a positive quantity in the range."""
    sel = counted_orders(orders.select("id", "state", "date_order", "lines"),
                         local_day_bounds(first_day, last_day, tz)).select("id", "lines")
    bought = lines.where(F.col("qty") > 0).select("id", F.col("product_id.id").alias("product_id"))
    held = (listed_lines(sel, bought, order_cols=()).where(F.col("product_id").isNotNull())
            .select(F.col("pos_order_id").alias("basket"), "product_id"))
    return spread(held, "basket", "product_id", rows=bought.count()).distinct()


def frequent_product_pairs(orders: DataFrame, lines: DataFrame, first_day, last_day=None,
                           min_baskets: int = DEFAULT_MIN_BASKETS, tz: str = SHOP_TZ,
                           small_basket: int = 32) -> DataFrame:
    """Product pairs held by at least ``min_baskets`` baskets, with support, confidence and lift.

    ``small_basket`` bounds the baskets whose pairs are listed directly (fewer
    are listed when the tiled count moves fewer rows); larger baskets are
    counted by tiled sparse matrix products, with the same result.
    """
    items = materialize(basket_products(orders, lines, first_day, last_day, tz))
    n = items.agg(F.count_distinct("basket").alias("n")).first()["n"]
    holding = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("holding"))
    pairs = pair_counts(items, "basket", "product_id", min_baskets, small_limit=small_basket)
    ha = holding.select(F.col("product_id").alias("item_a"), F.col("holding").alias("ha"))
    hb = holding.select(F.col("product_id").alias("item_b"), F.col("holding").alias("hb"))
    total = F.lit(float(n or 0))
    both = F.col("groups").cast("double")
    return (pairs.join(ha, "item_a").join(hb, "item_b")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("groups").cast("long").alias("baskets"),
                    (both / total).alias("support"),
                    (both / F.col("ha")).alias("confidence_ab"),
                    (both / F.col("hb")).alias("confidence_ba"),
                    (both * total / (F.col("ha").cast("double") * F.col("hb"))).alias("lift")))


def run_frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return frequent_product_pairs(t.raw("till_orders"), t.raw("till_lines"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


# Baskets of local days 2023-01-01 to 2025-12-31 (Europe/Paris), pairs held by at least 20 baskets.
FREQUENT_PRODUCT_PAIRS_SQL = """
WITH o AS (SELECT DISTINCT id, lines FROM till_orders
           WHERE state IN ('done', 'paid', 'invoiced')
             AND date_order >= TIMESTAMPTZ '2022-12-31 23:00:00+00'
             AND date_order < TIMESTAMPTZ '2025-12-31 23:00:00+00'),
p AS (SELECT DISTINCT id AS basket, unnest(lines) AS line_id FROM o),
l AS (SELECT DISTINCT id, product_id.id AS product_id FROM till_lines WHERE qty > 0),
b AS (SELECT DISTINCT p.basket, l.product_id FROM p JOIN l ON l.id = p.line_id WHERE l.product_id IS NOT NULL),
n AS (SELECT count(DISTINCT basket)::DOUBLE AS n FROM b),
h AS (SELECT product_id, count(*) AS holding FROM b GROUP BY product_id),
c AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.basket = y.basket AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT c.product_a, c.product_b, c.baskets, c.baskets / n.n AS support,
  c.baskets / ha.holding AS confidence_ab, c.baskets / hb.holding AS confidence_ba,
  c.baskets * n.n / (ha.holding * hb.holding) AS lift
FROM c CROSS JOIN n JOIN h ha ON ha.product_id = c.product_a JOIN h hb ON hb.product_id = c.product_b
"""
