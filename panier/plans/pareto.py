"""Product revenue Pareto report (ranking, quarterly split, shares, cumulative shares).

Sales here are the lines of orders in state ``done`` with a positive
tax-inclusive amount, dated by the order's ``date_order`` as stored (UTC) in a
half-open range. A product counts only when it has a category and a cleaned
rack code; otherwise it leaves both the rows and the totals. Quarters are
calendar quarters regardless of year.

Plan: lines (deduplicated on their id) join the selected orders on the order
id, are reduced per product and quarter with partial aggregation (a hot
product only adds one row per task), then meet the product and category
dimensions (broadcast by adaptive execution when small). Ranking and running
shares use :func:`panier.operators.ranking.rank_with_running_totals`, so no
window runs in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import local_time
from panier.operators.ranking import rank_with_running_totals, share_pct
from panier.sources.extracts import product_extract
from panier.sources.raw import RawTables, distinct_copies

DEFAULT_START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
QUARTERS = (1, 2, 3, 4)


def _utc(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    d = dt.date.fromisoformat(str(value)[:10])
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def product_quarter_sales(orders: DataFrame, lines: DataFrame, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Tax-inclusive revenue of done orders' positive lines per product and UTC quarter."""
    lo, hi = _utc(start), _utc(end)
    done = distinct_copies(
        orders.where((F.col("state") == "done") & (F.col("date_order") >= F.lit(lo))
                     & (F.col("date_order") < F.lit(hi)))
        .select(F.col("id").alias("order_key"), "date_order"), "order_key")
    sold = distinct_copies(
        lines.where(F.col("price_subtotal_incl") > 0)
        .select("id", F.col("order_id.id").alias("order_key"), F.col("product_id.id").alias("product_id"),
                "price_subtotal_incl"))
    joined = sold.join(done, "order_key", "inner")
    return (joined.groupBy("product_id", F.quarter(local_time(F.col("date_order"), "UTC")).alias("quarter"))
            .agg(F.sum(F.col("price_subtotal_incl").cast("decimal(20,6)")).alias("amount")))


def quarter_pivot(per_quarter: DataFrame) -> DataFrame:
    """Zero-filled quarter columns and their total, one row per product."""
    return per_quarter.groupBy("product_id").agg(
        F.sum("amount").cast("double").alias("vente_ttc"),
        *[F.sum(F.when(F.col("quarter") == q, F.col("amount")).otherwise(0)).cast("double").alias(f"vente_ttc_t{q}")
          for q in QUARTERS])


def sales_pareto(orders: DataFrame, lines: DataFrame, catalog: DataFrame, categories: DataFrame,
                 start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ranked product revenue with quarterly split, shares and cumulative shares."""
    products = (product_extract(catalog).where(F.col("product_rack_code").isNotNull())
                .select(F.col("id").alias("product_id"), F.col("product_rack_code").alias("rack"),
                        F.col("name").alias("produit"), "product_category_id"))
    cats = categories.select(F.col("id").alias("product_category_id"), F.col("name").alias("sous_categorie"))
    pivot = quarter_pivot(product_quarter_sales(orders, lines, start, end))
    base = (pivot.join(products, "product_id", "inner").join(cats, "product_category_id", "inner")
            .drop("product_category_id"))
    cols = ["vente_ttc"] + [f"vente_ttc_t{q}" for q in QUARTERS]
    ranked = rank_with_running_totals(base, "vente_ttc", "product_id", cols, rank_col="rang")
    shares = []
    for c in cols:
        shares.append(share_pct(F.col(c), F.col(f"{c}__total")).alias(f"{c}_pc"))
        shares.append(share_pct(F.col(f"{c}__running"), F.col(f"{c}__total")).alias(f"{c}_cum_sum"))
    return ranked.select("rang", "product_id", "rack", "sous_categorie", "produit", *cols, *shares)


def run_sales_pareto(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return sales_pareto(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"),
                        t.raw("product_categories"))


# Reference SQL (DuckDB) of the report over the raw tables, default range.
SALES_PARETO_SQL = r"""
WITH o AS (SELECT DISTINCT ON (id) * FROM till_orders
           WHERE state = 'done' AND date_order >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
             AND date_order < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
l AS (SELECT DISTINCT ON (id) * FROM till_lines WHERE price_subtotal_incl > 0),
p AS (
  SELECT id, name, categ_id.id AS categ,
    NULLIF(trim(regexp_replace(
      replace(regexp_replace(regexp_replace(rack_location, '[bD][eé]ref', '', 'gi'),
        '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*-[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*', '', 'g'),
        'Pas de rotation', ''),
      '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS rack
  FROM product_catalog),
base AS (
  SELECT l.product_id.id AS product_id, p.rack, c.name AS sous_categorie, p.name AS produit,
         sum(l.price_subtotal_incl) AS vente_ttc,
         sum(CASE WHEN quarter(timezone('UTC', o.date_order)) = 1 THEN l.price_subtotal_incl ELSE 0 END) AS t1,
         sum(CASE WHEN quarter(timezone('UTC', o.date_order)) = 2 THEN l.price_subtotal_incl ELSE 0 END) AS t2,
         sum(CASE WHEN quarter(timezone('UTC', o.date_order)) = 3 THEN l.price_subtotal_incl ELSE 0 END) AS t3,
         sum(CASE WHEN quarter(timezone('UTC', o.date_order)) = 4 THEN l.price_subtotal_incl ELSE 0 END) AS t4
  FROM l JOIN o ON l.order_id.id = o.id
         JOIN p ON p.id = l.product_id.id
         JOIN product_categories c ON c.id = p.categ
  WHERE p.rack IS NOT NULL
  GROUP BY 1, 2, 3, 4),
tot AS (SELECT sum(vente_ttc) s, sum(t1) s1, sum(t2) s2, sum(t3) s3, sum(t4) s4 FROM base)
SELECT row_number() OVER (ORDER BY vente_ttc DESC, product_id) AS rang, product_id, rack, sous_categorie, produit,
  vente_ttc, t1 AS vente_ttc_t1, t2 AS vente_ttc_t2, t3 AS vente_ttc_t3, t4 AS vente_ttc_t4,
  vente_ttc / NULLIF(s, 0) * 100 AS vente_ttc_pc,
  sum(vente_ttc) OVER (ORDER BY vente_ttc DESC) / NULLIF(s, 0) * 100 AS vente_ttc_cum_sum,
  t1 / NULLIF(s1, 0) * 100 AS vente_ttc_t1_pc, sum(t1) OVER (ORDER BY vente_ttc DESC) / NULLIF(s1, 0) * 100 AS vente_ttc_t1_cum_sum,
  t2 / NULLIF(s2, 0) * 100 AS vente_ttc_t2_pc, sum(t2) OVER (ORDER BY vente_ttc DESC) / NULLIF(s2, 0) * 100 AS vente_ttc_t2_cum_sum,
  t3 / NULLIF(s3, 0) * 100 AS vente_ttc_t3_pc, sum(t3) OVER (ORDER BY vente_ttc DESC) / NULLIF(s3, 0) * 100 AS vente_ttc_t3_cum_sum,
  t4 / NULLIF(s4, 0) * 100 AS vente_ttc_t4_pc, sum(t4) OVER (ORDER BY vente_ttc DESC) / NULLIF(s4, 0) * 100 AS vente_ttc_t4_cum_sum
FROM base, tot
"""
