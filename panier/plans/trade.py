"""Purchases and invoices: documents with their lines, and bills held against what was delivered.

A purchase order or invoice lists the ids of its lines, and a line belongs to the
documents that list it. Documents are narrowed to the wanted ones first, so
only their lines are joined. Repeated rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, as_date, in_range, local_day_bounds
from panier.sources.extracts import ref_id, ref_label
from panier.sources.raw import RawTables

CONFIRMED_ORDERS = ("purchase", "done")
BILLS = ("in_invoice", "in_refund")
POSTED_BILLS = ("open", "paid")


def _own_lines(documents: DataFrame, key: str, lines: DataFrame) -> DataFrame:
    """Rows of ``documents`` (each once) with their lines; ``lines`` has ``line_id`` and what is wanted of a line.

    A document appears once with NULL line columns if none of its lines is known.
    """
    documents = documents.distinct()
    listed = documents.select(key, F.explode("line_ids").alias("line_id"))
    found = listed.join(lines, "line_id").distinct()  # copies of a line meet where the join put them
    return documents.drop("line_ids").join(found, key, "left")


def purchase_orders(documents: DataFrame, lines: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """Purchase orders of a range of local days, any state, one row per order and line."""
    wanted = (F.col("type") == "order") & in_range(F.col("date_order"), local_day_bounds(first_day, last_day, tz))
    orders = documents.where(wanted).select(
        F.col("id").alias("order_id"), F.col("number").alias("display_name"), "date_order",
        ref_id("partner_id").alias("partner_id"), "state", "invoice_status", "amount_untaxed", "amount_tax",
        "amount_total", "line_ids")
    own = lines.select(
        F.col("id").alias("line_id"), ref_id("product_id").alias("product_id"),
        ref_label("product_id").alias("product_name"), F.col("quantity").alias("product_qty"), "qty_received",
        "qty_invoiced", "price_unit", "price_subtotal", "price_tax", "price_total")
    return _own_lines(orders, "order_id", own)


def invoices(documents: DataFrame, lines: DataFrame, first_day, last_day=None) -> DataFrame:
    """Supplier and customer invoices of a range of accounting dates, drafts left out, one row per invoice and line.

    Amounts of refunds are positive, as the documents have them.
    """
    first, last = as_date(first_day), as_date(first_day if last_day is None else last_day)
    wanted = ((F.col("type") != "order") & (F.col("state") != "draft")
              & F.col("date").between(F.lit(first), F.lit(last)))
    bills = documents.where(wanted).select(
        F.col("id").alias("invoice_id"), "number", "type", "state", ref_id("partner_id").alias("partner_id"),
        ref_id("purchase_id").alias("purchase_id"), "date", "date_invoice", "amount_untaxed", "amount_tax",
        "amount_total", "line_ids")
    own = lines.select(
        F.col("id").alias("line_id"), ref_id("account_id").alias("account_id"),
        ref_id("product_id").alias("product_id"), "quantity", "price_unit", "discount", "price_subtotal", "price_tax",
        "price_total")
    return _own_lines(bills, "invoice_id", own)


def match_bills(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Ordered, received and billed quantities and amounts per confirmed purchase order and product.

    Posted bills count for the order they refer to, refunds as negative. Lines
    without a product, such as freight, are one row per order. ``qty_gap`` is
    what was billed beyond what arrived. Orders and bills meet their
    lines in one join, each document with a factor for either side.
    """
    slim = documents.select("id", "type", "state", ref_id("partner_id").alias("partner_id"),
                            ref_id("purchase_id").alias("purchase_id"), "line_ids")
    orders = slim.where((F.col("type") == "order") & F.col("state").isin(*CONFIRMED_ORDERS)).distinct()
    bills = slim.where(F.col("type").isin(*BILLS) & F.col("state").isin(*POSTED_BILLS)).distinct()
    sign = F.when(F.col("type") == "in_refund", -1.0).otherwise(1.0)
    billed = (bills.select("id", "purchase_id", "line_ids", sign.alias("billed"))
              .join(orders.select(F.col("id").alias("purchase_id"), F.col("partner_id").alias("supplier_id")), "purchase_id")
              .select("id", F.col("purchase_id").alias("order_id"), "supplier_id", F.lit(0.0).alias("ordered"), "billed",
                      "line_ids"))
    ordered = orders.select("id", F.col("id").alias("order_id"), F.col("partner_id").alias("supplier_id"),
                            F.lit(1.0).alias("ordered"), F.lit(0.0).alias("billed"), "line_ids")
    listed = ordered.unionByName(billed).withColumn("line_id", F.explode("line_ids")).drop("line_ids")
    own = lines.select(F.col("id").alias("line_id"), ref_id("product_id").alias("product_id"), "quantity",
                       "qty_received", "price_unit", "price_subtotal")
    known = listed.join(own, "line_id").distinct()

    def total(side: str, amount: F.Column) -> F.Column:
        return F.sum(F.col(side) * F.coalesce(amount, F.lit(0.0)))

    per_product = known.groupBy("order_id", "product_id", "supplier_id").agg(
        total("ordered", F.col("quantity")).alias("ordered_qty"),
        total("ordered", F.col("qty_received")).alias("received_qty"),
        total("ordered", F.col("qty_received") * F.col("price_unit")).alias("received_amount"),
        total("billed", F.col("quantity")).alias("billed_qty"),
        total("billed", F.col("price_subtotal")).alias("billed_amount"))
    return per_product.withColumn("qty_gap", F.round(F.col("billed_qty") - F.col("received_qty"), 3))


def run_purchase_order_extract(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return purchase_orders(t.raw("trade_documents"), t.raw("trade_lines"), "2025-03-01", "2025-03-31")


def run_invoice_extract(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return invoices(t.raw("trade_documents"), t.raw("trade_lines"), "2025-01-01", "2025-12-31")


def run_purchase_invoice_match(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return match_bills(t.raw("trade_documents"), t.raw("trade_lines"))


_TRADE_SQL = """
WITH docs AS (SELECT DISTINCT ON (id) * FROM trade_documents),
own AS (SELECT DISTINCT ON (id) * FROM trade_lines),
listed AS (SELECT DISTINCT docs.id AS doc, unnest(line_ids) AS line_id FROM docs),
found AS (SELECT listed.doc, own.* FROM listed JOIN own ON own.id = listed.line_id)
"""

PURCHASE_ORDER_EXTRACT_SQL = _TRADE_SQL + """
SELECT d.id AS order_id, d.number AS display_name, d.date_order, d.partner_id.id AS partner_id, d.state,
  d.invoice_status, d.amount_untaxed, d.amount_tax, d.amount_total, l.id AS line_id, l.product_id.id AS product_id,
  l.product_id.name AS product_name, l.quantity AS product_qty, l.qty_received, l.qty_invoiced, l.price_unit,
  l.price_subtotal, l.price_tax, l.price_total
FROM docs d LEFT JOIN found l ON l.doc = d.id
WHERE d.type = 'order' AND d.date_order >= TIMESTAMPTZ '2025-02-28 23:00:00+00'
  AND d.date_order < TIMESTAMPTZ '2025-03-31 22:00:00+00'
"""

INVOICE_EXTRACT_SQL = _TRADE_SQL + """
SELECT d.id AS invoice_id, d.number, d.type, d.state, d.partner_id.id AS partner_id, d.purchase_id.id AS purchase_id,
  d.date, d.date_invoice, d.amount_untaxed, d.amount_tax, d.amount_total, l.id AS line_id,
  l.account_id.id AS account_id, l.product_id.id AS product_id, l.quantity, l.price_unit, l.discount,
  l.price_subtotal, l.price_tax, l.price_total
FROM docs d LEFT JOIN found l ON l.doc = d.id
WHERE d.type <> 'order' AND d.state <> 'draft' AND d.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

PURCHASE_INVOICE_MATCH_SQL = _TRADE_SQL + """
, orders AS (SELECT id, partner_id.id AS supplier_id FROM docs WHERE type = 'order' AND state IN ('purchase', 'done')),
a AS (SELECT o.id AS order_id, l.product_id.id AS product_id, sum(l.quantity) AS oq, sum(l.qty_received) AS rq,
    sum(l.qty_received * l.price_unit) AS ra
  FROM orders o JOIN found l ON l.doc = o.id GROUP BY 1, 2),
b AS (SELECT o.id AS order_id, l.product_id.id AS product_id,
    sum(CASE WHEN d.type = 'in_refund' THEN -l.quantity ELSE l.quantity END) AS bq,
    sum(CASE WHEN d.type = 'in_refund' THEN -l.price_subtotal ELSE l.price_subtotal END) AS ba
  FROM docs d JOIN orders o ON o.id = d.purchase_id.id JOIN found l ON l.doc = d.id
  WHERE d.type IN ('in_invoice', 'in_refund') AND d.state IN ('open', 'paid') GROUP BY 1, 2),
keys AS (SELECT order_id, product_id FROM a UNION SELECT order_id, product_id FROM b)
SELECT k.order_id, k.product_id, o.supplier_id, coalesce(oq, 0) AS ordered_qty, coalesce(rq, 0) AS received_qty,
  coalesce(ra, 0) AS received_amount, coalesce(bq, 0) AS billed_qty, coalesce(ba, 0) AS billed_amount,
  round(coalesce(bq, 0) - coalesce(rq, 0), 3) AS qty_gap
FROM keys k JOIN orders o ON o.id = k.order_id
LEFT JOIN a ON a.order_id = k.order_id AND a.product_id IS NOT DISTINCT FROM k.product_id
LEFT JOIN b ON b.order_id = k.order_id AND b.product_id IS NOT DISTINCT FROM k.product_id
"""
