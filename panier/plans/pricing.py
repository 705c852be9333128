"""Pricing: the coefficient sheet and product cost history.

The coefficient sheet lists, for active saleable products with a known base
price, their category, first sale tax and the five optional price
coefficients; it lists coefficients, it does not apply them. The cost history
operations value rows at the cost in force at their instant (an as-of join)
and purge zero-cost entries from the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, in_range, local_day_bounds
from panier.operators.asof import as_of_join
from panier.plans.sales import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from panier.sources.extracts import product_extract, ref_id
from panier.sources.raw import RawTables

SLOTS = (1, 2, 3, 4, 5)
RECEIPTS = "Réceptions"


def price_coefficient_sheet(catalog: DataFrame, categories: DataFrame, taxes: DataFrame,
                            coefficients: DataFrame) -> DataFrame:
    """Pricing sheet of active saleable products with base price, category, tax and coefficients."""
    prod = product_extract(catalog).where(F.col("active") & F.col("sale_ok") & F.col("base_price").isNotNull())
    cats = categories.select(F.col("id").alias("product_category_id"), F.col("name").alias("category"))
    tax = taxes.select(F.col("id").alias("account_tax_id"), (F.col("amount") / 100).alias("tax"))
    sheet = prod.join(cats, "product_category_id", "inner").join(tax, "account_tax_id", "inner")
    coef = coefficients.select("id", "name", "value", "operation_type")
    for n in SLOTS:
        c = coef.select(F.col("id").alias(f"coeff{n}_id"), F.col("name").alias(f"coeff_{n}"),
                        F.col("value").alias(f"coeff_{n}_val"),
                        (F.col("operation_type") == "fixed").alias(f"c{n}_fixed"))
        sheet = sheet.join(c, f"coeff{n}_id", "left")
    per_slot = []
    for n in SLOTS:
        per_slot += [f"coeff_{n}", f"coeff_{n}_val", f"c{n}_fixed"]
    return sheet.select(
        "name", "id", "barcode", "category", "product_rack_code", F.col("base_price").alias("prix_base_ht"),
        F.col("theoritical_price").alias("prix_vente_ttc"), "tax", *per_slot, "sale_ok", "active", "deref",
        F.concat_ws(",", *[F.col(f"coeff_{n}") for n in SLOTS]).alias("coefficients"))


def cost_as_of(probes: DataFrame, history: DataFrame, probe_time: str = "at", default: float = 0.0) -> DataFrame:
    """Cost in force at each probe's instant, per company and product.

    ``history`` rows are ``(id, datetime, company_id, product_id, cost)``;
    ``probes`` carry ``company_id``, ``product_id`` and an instant column. The
    latest history row at or before the instant wins, the highest id among
    rows at the same instant; without one the cost is ``default``.
    """
    return as_of_join(probes, history, ["company_id", "product_id"], probe_time, "datetime", "cost", "id",
                      default=default)


def price_history(history: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """Cost changes whose instant falls within a range of local days (bounds pushed to the scan)."""
    return (history.where(in_range(F.col("datetime"), local_day_bounds(first_day, last_day, tz)))
            .select("id", "datetime", "product_id", "cost"))


def purge_zero_costs(history: DataFrame, product_ids: DataFrame) -> DataFrame:
    """The cost history without the zero-cost rows of the listed products (column ``product_id``)."""
    listed = product_ids.select(F.col("product_id").alias("_listed")).distinct()
    zero = F.coalesce(F.col("cost") == 0, F.lit(False))
    return history.join(listed, zero & (F.col("product_id") == F.col("_listed")), "left_anti")


def flat_cost_history(costs: DataFrame) -> DataFrame:
    """The raw cost history with company and product as ids."""
    return costs.select("id", "datetime", ref_id("company_id").alias("company_id"),
                        ref_id("product_id").alias("product_id"), "cost")


def run_cost_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Cost of every receipt line of stock at the time it was done, to hold the paid price against it."""
    t = RawTables(spark, root)
    received = t.raw("stock_move_lines").where(
        (F.col("state") == "done") & (F.col("picking_type_id.name") == RECEIPTS) & F.col("date").isNotNull())
    probes = received.select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("company_id"),
                             ref_id("product_id").alias("product_id"), F.col("date").alias("at"), "price_unit")
    return cost_as_of(probes, flat_cost_history(t.raw("cost_history")))


def run_price_history(spark: SparkSession, root: str) -> DataFrame:
    return price_history(flat_cost_history(RawTables(spark, root).raw("cost_history")), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_purge_zero_costs(spark: SparkSession, root: str) -> DataFrame:
    """The cost history without zero costs of products on sale; those of archived products stay."""
    t = RawTables(spark, root)
    on_sale = t.raw("product_catalog").where(F.col("active") & F.col("sale_ok")).select(F.col("id").alias("product_id"))
    return purge_zero_costs(flat_cost_history(t.raw("cost_history")), on_sale)


COST_AS_OF_SQL = """
WITH c AS (SELECT company_id.id AS company_id, product_id.id AS product_id, datetime, cost FROM cost_history
  QUALIFY row_number() OVER (PARTITION BY company_id.id, product_id.id, datetime ORDER BY id DESC) = 1),
p AS (SELECT id AS line_id, 1 AS company_id, product_id.id AS product_id, date AS at, price_unit FROM stock_move_lines
  WHERE state = 'done' AND picking_type_id.name = 'Réceptions' AND date IS NOT NULL)
SELECT p.*, coalesce(c.cost, 0) AS cost
FROM p ASOF LEFT JOIN c ON c.company_id = p.company_id AND c.product_id = p.product_id AND c.datetime <= p.at
"""

# Cost changes of local days 2023-01-01 to 2025-12-31 (Europe/Paris).
PRICE_HISTORY_SQL = """
SELECT id, datetime, product_id.id AS product_id, cost FROM cost_history
WHERE datetime >= TIMESTAMPTZ '2022-12-31 23:00:00+00' AND datetime < TIMESTAMPTZ '2025-12-31 23:00:00+00'
"""

PURGE_ZERO_COSTS_SQL = """
SELECT id, datetime, company_id.id AS company_id, product_id.id AS product_id, cost FROM cost_history
WHERE cost <> 0 OR product_id.id NOT IN (SELECT id FROM product_catalog WHERE active AND sale_ok)
"""


def price_revision(catalog: DataFrame, coefficients: DataFrame, taxes: DataFrame, documents: DataFrame,
                   lines: DataFrame) -> DataFrame:
    """Selling price of every product on sale worked out from its latest billed purchase price, beside the current one.

    Multipliers of the five coefficient slots add up before they apply, then
    come the fixed amounts and the first tax. Archived coefficients apply too.
    """
    bills = documents.where((F.col("type") == "in_invoice") & F.col("state").isin("open", "paid") & F.col("date").isNotNull())
    listed = bills.select(F.col("id").alias("bill_id"), "date", F.explode("line_ids").alias("line_id"))
    bought = lines.where((F.col("quantity") > 0) & (F.col("price_subtotal") > 0)).select(
        F.col("id").alias("line_id"), ref_id("product_id").alias("product_id"),
        (F.col("price_subtotal") / F.col("quantity")).alias("purchase_price"))
    latest = (listed.join(bought, "line_id").groupBy("product_id")
              .agg(F.max(F.struct("date", "bill_id", "line_id", "purchase_price")).alias("bill")))

    on_sale = catalog.where(F.col("active") & F.col("sale_ok")).select(
        F.col("id").alias("product_id"), "list_price", F.try_element_at("taxes_id", F.lit(1)).alias("tax_id"),
        F.array(*[ref_id(f"coeff{n}_id") for n in SLOTS]).alias("slots"))
    priced = on_sale.join(latest, "product_id")
    of_kind = lambda kind: F.sum(F.when(F.col("operation_type") == kind, F.col("value")).otherwise(0.0)).alias(kind)
    applied = (priced.select("product_id", F.explode("slots").alias("coefficient"))
               .join(coefficients.select(F.col("id").alias("coefficient"), "operation_type", "value"), "coefficient")
               .groupBy("product_id").agg(of_kind("multiplier"), of_kind("fixed")))
    rates = taxes.select(F.col("id").alias("tax_id"), (F.col("amount") / 100).alias("rate"))
    known = lambda c: F.coalesce(c, F.lit(0.0))
    net = F.col("bill.purchase_price") * (1 + known("multiplier")) + known("fixed")
    return priced.join(applied, "product_id", "left").join(rates, "tax_id", "left").select(
        "product_id", "bill.bill_id", "bill.purchase_price", net.alias("net_price"),
        (net * (1 + known("rate"))).alias("new_price"), "list_price").withColumn(
        "ratio", F.try_divide("new_price", F.nullif("list_price", F.lit(0.0))))


def run_price_revision(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return price_revision(*[t.raw(name) for name in (
        "product_catalog", "price_coefficients", "tax_rates", "trade_documents", "trade_lines")])


PRICE_REVISION_SQL = """
WITH b AS (SELECT d.id AS bill_id, l.product_id.id AS product_id, l.price_subtotal / l.quantity AS purchase_price
  FROM (SELECT id, date, unnest(line_ids) AS line_id FROM trade_documents
    WHERE type = 'in_invoice' AND state IN ('open', 'paid') AND date IS NOT NULL) d
  JOIN trade_lines l ON l.id = d.line_id WHERE l.quantity > 0 AND l.price_subtotal > 0
  QUALIFY row_number() OVER (PARTITION BY l.product_id.id ORDER BY d.date DESC, d.id DESC, l.id DESC) = 1),
s AS (SELECT id, unnest([coeff1_id.id, coeff2_id.id, coeff3_id.id, coeff4_id.id, coeff5_id.id]) AS c FROM product_catalog),
k AS (SELECT s.id, sum(CASE WHEN c.operation_type = 'multiplier' THEN c.value ELSE 0 END) AS m,
    sum(CASE WHEN c.operation_type = 'fixed' THEN c.value ELSE 0 END) AS f
  FROM s JOIN price_coefficients c ON c.id = s.c GROUP BY 1),
n AS (SELECT p.id AS product_id, b.bill_id, b.purchase_price, b.purchase_price * (1 + coalesce(k.m, 0)) + coalesce(k.f, 0) AS net_price,
    coalesce(t.amount, 0) / 100 AS rate, p.list_price
  FROM product_catalog p JOIN b ON b.product_id = p.id LEFT JOIN k ON k.id = p.id LEFT JOIN tax_rates t ON t.id = p.taxes_id[1]
  WHERE p.active AND p.sale_ok)
SELECT product_id, bill_id, purchase_price, net_price, net_price * (1 + rate) AS new_price, list_price,
  net_price * (1 + rate) / nullif(list_price, 0) AS ratio FROM n
"""


def run_price_coefficient_sheet(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return price_coefficient_sheet(t.raw("product_catalog"), t.raw("product_categories"), t.raw("tax_rates"),
                                   t.raw("price_coefficients"))


# Reference SQL (DuckDB) of the coefficient sheet.
def _slot_sql(n: int) -> str:
    return (f"c{n}.name AS coeff_{n}, c{n}.value AS coeff_{n}_val, c{n}.operation_type = 'fixed' AS c{n}_fixed")


PRICE_COEFFICIENT_SHEET_SQL = f"""
WITH p AS (SELECT *, categ_id.id AS cat, CASE WHEN len(taxes_id) > 0 THEN taxes_id[1] END AS tax_id,
  NULLIF(regexp_replace(replace(regexp_replace(regexp_replace(rack_location, '[bD][eé]ref', '', 'gi'),
    '[\\s\\x{{00A0}}\\x{{202F}}]*-[\\s\\x{{00A0}}\\x{{202F}}]*', '', 'g'), 'Pas de rotation', ''),
    '^[\\s\\x{{00A0}}\\x{{202F}}]+|[\\s\\x{{00A0}}\\x{{202F}}]+$', '', 'g'), '') AS rack,
  coalesce(regexp_matches(rack_location, '[bD][eé]ref', 'i') OR rack_location = 'Pas de rotation', false) AS dr
  FROM product_catalog WHERE active AND sale_ok AND NULLIF(base_price, 0) IS NOT NULL)
SELECT p.name, p.id, p.barcode, k.name AS category, p.rack AS product_rack_code, p.base_price AS prix_base_ht,
  NULLIF(p.theoritical_price, 0) AS prix_vente_ttc, t.amount / 100 AS tax,
  {", ".join(_slot_sql(n) for n in SLOTS)},
  p.sale_ok, p.active, p.dr AS deref, concat_ws(',', c1.name, c2.name, c3.name, c4.name, c5.name) AS coefficients
FROM p JOIN product_categories k ON k.id = p.cat JOIN tax_rates t ON t.id = p.tax_id
{" ".join(f"LEFT JOIN price_coefficients c{n} ON c{n}.id = p.coeff{n}_id.id" for n in SLOTS)}
"""
