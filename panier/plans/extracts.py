"""Registered runs of the conformed extracts over a folder of raw tables.

The transformations live in :mod:`panier.sources.extracts`; the runs here use
the whole history the extracts cover. Each has reference SQL for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panier.plans.sales import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from panier.sources import extracts as ex
from panier.sources.raw import RawTables

RESERVED_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def run_till_report_lines(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ex.till_report_lines(t.raw("till_orders"), t.raw("till_lines"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_till_order_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.till_order_extract(RawTables(spark, root).raw("till_orders"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_till_line_extract(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ex.till_line_extract(t.raw("till_orders"), t.raw("till_lines"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_product_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.product_extract(RawTables(spark, root).raw("product_catalog"))


def run_member_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.member_extract(RawTables(spark, root).raw("members"))


def run_stock_move_line_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.stock_move_line_extract(RawTables(spark, root).raw("stock_move_lines"), HISTORY_FIRST_DAY,
                                      HISTORY_LAST_DAY)


def run_ledger_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.ledger_extract(RawTables(spark, root).raw("ledger_lines"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_stock_history_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.stock_history_extract(RawTables(spark, root).raw("stock_history"), "2025-01-01", "2025-12-31")


STOCK_HISTORY_EXTRACT_SQL = """
SELECT id, from_date, to_date, product_id.id AS product_id, location_id.id AS stock_location_id, loss_qty, end_qty,
  virtual_qty, sales_qty, incoming_qty, purchase_qty, production_qty, outgoing_qty, ignored
FROM stock_history WHERE from_date >= DATE '2025-01-01' AND to_date <= DATE '2025-12-31'
"""


def run_category_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.category_extract(RawTables(spark, root).raw("product_categories"))


def run_tax_rate_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.tax_rate_extract(RawTables(spark, root).raw("tax_rates"))


def run_coefficient_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.coefficient_extract(RawTables(spark, root).raw("price_coefficients"))


def run_label_bridge(spark: SparkSession, root: str) -> DataFrame:
    return ex.label_bridge(RawTables(spark, root).raw("product_catalog"))


def run_rack_categories(spark: SparkSession, root: str) -> DataFrame:
    return ex.rack_categories(RawTables(spark, root).raw("product_catalog"))


def run_product_stock_list(spark: SparkSession, root: str) -> DataFrame:
    return ex.product_stock_list(RawTables(spark, root).raw("product_catalog"))


def run_reserved_stock(spark: SparkSession, root: str) -> DataFrame:
    return ex.reserved_stock(RawTables(spark, root).raw("stock_quants"))


def run_reserved_moves(spark: SparkSession, root: str) -> DataFrame:
    return ex.reserved_moves(RawTables(spark, root).raw("stock_move_lines"), RESERVED_SINCE)


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

# Unicode white space as an RE2 character class.
WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

RACK_CODE_SQL = (
    "NULLIF(regexp_replace(replace(regexp_replace(regexp_replace(rack_location, '[bD][eé]ref', '', 'gi'), "
    f"'{WS}*-{WS}*', '', 'g'), 'Pas de rotation', ''), '^{WS}+|{WS}+$', '', 'g'), '')")
DEREF_SQL = "coalesce(regexp_matches(rack_location, '[bD][eé]ref', 'i') OR rack_location = 'Pas de rotation', false)"

_PARIS_2023_2025 = ("date_order >= TIMESTAMPTZ '2022-12-31 23:00:00+00' "
                    "AND date_order < TIMESTAMPTZ '2025-12-31 23:00:00+00'")

TILL_REPORT_LINES_SQL = f"""
WITH o AS (SELECT DISTINCT ON (id) id, date_order, state, partner_id.id AS partner_id, lines FROM till_orders
           WHERE {_PARIS_2023_2025}),
p AS (SELECT DISTINCT id AS order_id, date_order, state, partner_id, unnest(lines) AS line_id FROM o),
l AS (SELECT DISTINCT ON (id) id, product_id.id AS product_id, qty, price_unit, coalesce(discount, 0) AS d
      FROM till_lines)
SELECT p.date_order AS date, p.order_id, p.partner_id, l.product_id, p.state, p.state = 'invoiced' AS invoiced,
  count(*) AS nbr_lines, sum(l.qty) AS product_qty, sum(l.qty * l.price_unit) AS price_sub_total,
  sum(l.qty * l.price_unit * (100 - l.d) / 100) AS price_total, sum(l.qty * l.price_unit * l.d / 100) AS total_discount,
  sum(l.qty * l.price_unit) / NULLIF(sum(l.qty), 0) AS average_price
FROM p JOIN l ON l.id = p.line_id
GROUP BY p.date_order, p.order_id, p.partner_id, l.product_id, p.state
"""

TILL_ORDER_EXTRACT_SQL = f"""
SELECT DISTINCT ON (id) id, date_order, partner_id.id AS partner_id, partner_id.name AS partner_name, state,
  amount_total, amount_tax, amount_paid, amount_return, CAST(len(lines) AS INTEGER) AS line_count
FROM till_orders WHERE state IN ('done', 'paid', 'invoiced') AND {_PARIS_2023_2025}
"""

TILL_LINE_EXTRACT_SQL = f"""
WITH o AS (SELECT DISTINCT ON (id) id, date_order, lines FROM till_orders
           WHERE state IN ('done', 'paid', 'invoiced') AND {_PARIS_2023_2025}),
p AS (SELECT DISTINCT id AS pos_order_id, date_order, unnest(lines) AS line_id FROM o),
l AS (SELECT DISTINCT ON (id) * FROM till_lines)
SELECT l.id, p.pos_order_id, p.date_order, l.product_id.id AS product_id, l.product_id.name AS product_name,
  l.qty, l.price_unit, coalesce(l.discount, 0) AS discount, l.price_subtotal, l.price_subtotal_incl
FROM p JOIN l ON l.id = p.line_id
"""

PRODUCT_EXTRACT_SQL = f"""
SELECT id, name, default_code AS code, barcode, {RACK_CODE_SQL} AS product_rack_code, {DEREF_SQL} AS deref,
  categ_id.id AS product_category_id, categ_id.name AS category_name,
  CASE WHEN len(taxes_id) > 0 THEN taxes_id[1] END AS account_tax_id, uom_id.id AS uom_id,
  coeff1_id.id AS coeff1_id, coeff2_id.id AS coeff2_id, coeff3_id.id AS coeff3_id, coeff4_id.id AS coeff4_id,
  coeff5_id.id AS coeff5_id, fiscal_classification_id.id AS fiscal_classification_id,
  NULLIF(base_price, 0) AS base_price, NULLIF(theoritical_price, 0) AS theoritical_price, standard_price,
  list_price, qty_available, active, sale_ok, create_date
FROM product_catalog
"""

MEMBER_EXTRACT_SQL = """
SELECT id, name, NULLIF(street, '') AS street, NULLIF(street2, '') AS street2, NULLIF(zip, '') AS zip,
  NULLIF(city, '') AS city, NULLIF(email, '') AS email, NULLIF(mobile, '') AS mobile, NULLIF(gender, '') AS gender,
  NULLIF(age, 0) AS age, NULLIF(shift_type, '') AS shift_type, NULLIF(cooperative_state, '') AS cooperative_state,
  is_member, customer, supplier, latitude, longitude, create_date
FROM members
"""

STOCK_MOVE_LINE_EXTRACT_SQL = """
SELECT id, date, location_id.id AS stock_location_id, location_dest_id.id AS dest_stock_location_id,
  move_id.id AS stock_move_id, product_id.id AS product_id, lot_id.id AS lot_id, picking_type_id.name AS picking_type,
  product_uom_qty, qty_done, state
FROM stock_move_lines
WHERE date >= TIMESTAMPTZ '2022-12-31 23:00:00+00' AND date < TIMESTAMPTZ '2025-12-31 23:00:00+00'
"""

LEDGER_EXTRACT_SQL = """
SELECT id, journal_id.id AS account_journal_id, move_id.id AS account_move_id, account_id.id AS account_id,
  product_id.id AS product_id, move_id.name AS move_ref, date, name, debit, credit, quantity,
  CASE WHEN debit > 0 THEN 'D' ELSE 'C' END AS dc_flag
FROM ledger_lines WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
"""

CATEGORY_EXTRACT_SQL = """
SELECT id, name, display_name, parent_id.id AS parent_id,
  property_stock_valuation_account_id.id AS property_stock_valuation_account_id, product_count
FROM product_categories
"""

TAX_RATE_EXTRACT_SQL = """
SELECT id, name, active, amount, amount_type, type_tax_use, account_id.id AS account_id FROM tax_rates
"""

COEFFICIENT_EXTRACT_SQL = """
SELECT id, name, active, NULLIF(note, '') AS note, operation_type, value FROM price_coefficients
"""

LABEL_BRIDGE_SQL = """
SELECT DISTINCT product_id, product_label_id FROM (
  SELECT id AS product_id, unnest(label_ids) AS product_label_id FROM product_catalog)
WHERE product_label_id IS NOT NULL
"""

RACK_CATEGORIES_SQL = """
SELECT DISTINCT rack_location, categ_id.name AS category FROM product_catalog WHERE sale_ok
"""

PRODUCT_STOCK_LIST_SQL = """
SELECT id, name, coalesce(default_code, '') AS default_code, coalesce(barcode, '') AS barcode, standard_price,
  qty_available, uom_id.name AS uom, active
FROM product_catalog
"""

RESERVED_STOCK_SQL = """
SELECT id, product_id.id AS product_id, product_id.name AS product_name, location_id.id AS location_id,
  location_id.name AS location_name, lot_id.id AS lot_id, quantity, reserved_quantity
FROM stock_quants WHERE reserved_quantity > 0
"""

RESERVED_MOVES_SQL = """
SELECT id, create_date, move_id.name AS reference, product_id.id AS product_id, product_id.name AS product_name,
  product_uom_qty, reserved_availability, state
FROM stock_move_lines WHERE create_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND reserved_availability > 0
"""


# --- dimensions recovered from references -----------------------------------------------------------

def run_stock_locations(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ex.stock_locations(t.raw("stock_move_lines"), t.raw("stock_quants"))


def run_picking_types(spark: SparkSession, root: str) -> DataFrame:
    return ex.reference_table([(RawTables(spark, root).raw("stock_move_lines"), "picking_type_id")])


def run_units(spark: SparkSession, root: str) -> DataFrame:
    return ex.reference_table([(RawTables(spark, root).raw("product_catalog"), "uom_id")])


def run_fiscal_classes(spark: SparkSession, root: str) -> DataFrame:
    return ex.reference_table([(RawTables(spark, root).raw("product_catalog"), "fiscal_classification_id")])


def run_journals(spark: SparkSession, root: str) -> DataFrame:
    return ex.reference_table([(RawTables(spark, root).raw("ledger_lines"), "journal_id")])


def run_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return ex.accounts(t.raw("ledger_lines"), t.raw("product_categories"))


STOCK_LOCATIONS_SQL = """
WITH r AS (SELECT location_id.id AS id, location_id.name AS name FROM stock_move_lines
           UNION ALL SELECT location_dest_id.id, location_dest_id.name FROM stock_move_lines
           UNION ALL SELECT location_id.id, location_id.name FROM stock_quants)
SELECT id, min(name) AS complete_name, regexp_extract(min(name), '([^/]*)$', 1) AS name FROM r
WHERE id IS NOT NULL GROUP BY id
"""

PICKING_TYPES_SQL = """
SELECT picking_type_id.id AS id, min(picking_type_id.name) AS name FROM stock_move_lines
WHERE picking_type_id.id IS NOT NULL GROUP BY 1
"""

UNITS_SQL = "SELECT uom_id.id AS id, min(uom_id.name) AS name FROM product_catalog WHERE uom_id.id IS NOT NULL GROUP BY 1"

FISCAL_CLASSES_SQL = """
SELECT fiscal_classification_id.id AS id, min(fiscal_classification_id.name) AS name FROM product_catalog
WHERE fiscal_classification_id.id IS NOT NULL GROUP BY 1
"""

JOURNALS_SQL = "SELECT journal_id.id AS id, min(journal_id.name) AS name FROM ledger_lines WHERE journal_id.id IS NOT NULL GROUP BY 1"

ACCOUNTS_SQL = r"""
WITH r AS (SELECT account_id.id AS id, account_id.name AS name FROM ledger_lines
           UNION ALL SELECT property_stock_valuation_account_id.id, property_stock_valuation_account_id.name
           FROM product_categories),
m AS (SELECT id, min(name) AS name FROM r WHERE id IS NOT NULL GROUP BY 1)
SELECT id, regexp_extract(name, '^(\S+)', 1) AS code, regexp_replace(name, '^\S+\s*', '') AS name FROM m
"""


def run_stock_move_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.stock_move_extract(RawTables(spark, root).raw("stock_move_lines"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


STOCK_MOVE_EXTRACT_SQL = """
SELECT move_id.id AS id, min(date_expected) AS date_expected, min(location_id.id) AS stock_location_id,
  min(location_dest_id.id) AS dest_stock_location_id, min(product_id.id) AS product_id,
  min(picking_type_id.id) AS stock_picking_type_id, sum(product_uom_qty) AS product_qty,
  max(price_unit) AS price_unit, min(state) AS state
FROM stock_move_lines
WHERE date_expected >= TIMESTAMPTZ '2022-12-31 23:00:00+00' AND date_expected < TIMESTAMPTZ '2025-12-31 23:00:00+00'
GROUP BY 1
"""
