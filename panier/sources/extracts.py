"""Conformed tables built from the raw extracts.

Each function takes raw DataFrames and returns the flattened, typed table the
reports and the warehouse use: references become ids (and labels where a
report needs them), falsy optional values become NULL, and verbatim repeated
rows are kept once. Range parameters select local days; see
:mod:`panier.functions.periods`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, in_range, local_day_bounds
from panier.functions.racks import deref_flag, rack_code
from panier.functions.text import empty_to_null
from panier.operators.spreading import spread
from panier.sources.raw import distinct_copies

# Till order states that count as a sale in the sales reports.
COUNTED_STATES = ("done", "paid", "invoiced")


def ref_id(name: str) -> F.Column:
    return F.col(name).getField("id")


def ref_label(name: str) -> F.Column:
    return F.col(name).getField("name")


# --- till sales --------------------------------------------------------------------------------

def counted_orders(orders: DataFrame, bounds=None, time_col: str = "date_order", columns=None) -> DataFrame:
    """Orders in a counted state, optionally within a UTC range, each id once.

    Only ``columns`` (all by default) are read and compared to tell copies.
    """
    cond = F.col("state").isin(*COUNTED_STATES)
    if bounds is not None:
        cond = cond & in_range(F.col(time_col), bounds)
    return distinct_copies(spread(orders.where(cond).select(*(columns or orders.columns)), "id"))


def listed_lines(orders: DataFrame, lines: DataFrame, order_cols=("date_order",)) -> DataFrame:
    """Lines of the given orders through each order's list of line ids.

    The id lists are exploded into (order, line) pairs and joined to the lines
    on the line id, which is the key both sides are shuffled on; a line that no
    order lists is dropped. Copies of a line meet in the join, so only lines of
    the given orders are deduplicated, where they already are. Pass only
    the line columns that are needed. The number of lines sets the number of tasks.
    """
    pairs = orders.select(
        F.col("id").alias("pos_order_id"), *order_cols,
        F.explode(F.array_distinct("lines")).alias("line_id"))
    rows = lines.count()
    joined = (spread(pairs, "line_id", rows=rows)
              .join(spread(lines, "id", rows=rows), F.col("line_id") == F.col("id"), "inner").drop("line_id"))
    return distinct_copies(joined, "pos_order_id", "id")


def till_order_extract(orders: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """Till orders of a range of local days in a counted state, buyer split into id and name."""
    sel = counted_orders(orders, local_day_bounds(first_day, last_day, tz))
    return sel.select(
        "id", "date_order",
        ref_id("partner_id").alias("partner_id"), ref_label("partner_id").alias("partner_name"),
        "state", "amount_total", "amount_tax", "amount_paid", "amount_return",
        F.size("lines").cast("int").alias("line_count"))


def till_line_extract(orders: DataFrame, lines: DataFrame, first_day, last_day=None,
                      tz: str = SHOP_TZ) -> DataFrame:
    """Lines of the extracted orders, with order id, order time and product name copied down."""
    sel = counted_orders(orders, local_day_bounds(first_day, last_day, tz), columns=("id", "date_order", "lines"))
    joined = listed_lines(sel, lines.select(
        "id", ref_id("product_id").alias("product_id"), ref_label("product_id").alias("product_name"), "qty",
        "price_unit", "discount", "price_subtotal", "price_subtotal_incl"))
    return joined.select(
        "id", "pos_order_id", "date_order", "product_id", "product_name",
        "qty", "price_unit", F.coalesce("discount", F.lit(0.0)).alias("discount"),
        "price_subtotal", "price_subtotal_incl")


def till_report_lines(orders: DataFrame, lines: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """Sales report rows: one per order and product for orders of a range of local days, any state.

    Amounts follow the ERP's sales report: ``price_sub_total`` is the sum of
    quantity x unit price before discount, ``price_total`` the same after the
    line discount, ``total_discount`` their difference and ``average_price``
    the quantity-weighted unit price (NULL when the quantities cancel out).
    The lines are reduced per order and product with partial aggregation, so
    an order holding many lines adds one row per product and task.
    """
    sel = distinct_copies(orders.where(in_range(F.col("date_order"), local_day_bounds(first_day, last_day, tz)))
                          .select("id", "date_order", "state", ref_id("partner_id").alias("partner_id"), "lines"))
    joined = listed_lines(sel, lines.select("id", ref_id("product_id").alias("product_id"), "qty", "price_unit",
                                            "discount"),
                          ("date_order", "state", "partner_id"))
    gross = F.col("qty") * F.col("price_unit")
    disc = F.coalesce(F.col("discount"), F.lit(0.0))
    agg = joined.groupBy("pos_order_id", "date_order", "state", "partner_id", "product_id").agg(
        F.count(F.lit(1)).alias("nbr_lines"), F.sum("qty").alias("product_qty"),
        F.sum(gross).alias("price_sub_total"), F.sum(gross * (F.lit(100.0) - disc) / 100).alias("price_total"),
        F.sum(gross * disc / 100).alias("total_discount"))
    return agg.select(
        F.col("date_order").alias("date"), F.col("pos_order_id").alias("order_id"), "partner_id", "product_id",
        "state", (F.col("state") == "invoiced").alias("invoiced"), "nbr_lines", "product_qty",
        "price_sub_total", "price_total", "total_discount",
        F.try_divide(F.col("price_sub_total"), F.nullif(F.col("product_qty"), F.lit(0.0))).alias("average_price"))


# --- products and other dimensions --------------------------------------------------------------

def product_extract(catalog: DataFrame) -> DataFrame:
    """Conformed product table: first sale tax, flattened references, cleaned rack, unknown prices NULL."""
    rack = F.col("rack_location")
    return catalog.select(
        "id", "name", F.col("default_code").alias("code"), "barcode",
        rack_code(rack).alias("product_rack_code"), deref_flag(rack).alias("deref"),
        ref_id("categ_id").alias("product_category_id"), ref_label("categ_id").alias("category_name"),
        F.try_element_at("taxes_id", F.lit(1)).alias("account_tax_id"),
        ref_id("uom_id").alias("uom_id"),
        *[ref_id(f"coeff{i}_id").alias(f"coeff{i}_id") for i in range(1, 6)],
        ref_id("fiscal_classification_id").alias("fiscal_classification_id"),
        F.nullif("base_price", F.lit(0.0)).alias("base_price"),
        F.nullif("theoritical_price", F.lit(0.0)).alias("theoritical_price"),
        "standard_price", "list_price", "qty_available", "active", "sale_ok", "create_date")


MEMBER_OPTIONAL_TEXT = ("street", "street2", "zip", "city", "email", "mobile", "gender", "shift_type",
                        "cooperative_state")


def member_extract(members: DataFrame) -> DataFrame:
    """All members, customers and suppliers; empty optional text and age 0 become NULL."""
    opt = {c: empty_to_null(F.col(c)).alias(c) for c in MEMBER_OPTIONAL_TEXT}
    return members.select(
        "id", "name", opt["street"], opt["street2"], opt["zip"], opt["city"], opt["email"], opt["mobile"],
        opt["gender"], F.nullif("age", F.lit(0)).alias("age"), opt["shift_type"], opt["cooperative_state"],
        "is_member", "customer", "supplier", "latitude", "longitude", "create_date")


def category_extract(categories: DataFrame) -> DataFrame:
    """Categories with display name, parent and valuation account ids; no traversal."""
    return categories.select(
        "id", "name", "display_name", ref_id("parent_id").alias("parent_id"),
        ref_id("property_stock_valuation_account_id").alias("property_stock_valuation_account_id"),
        "product_count")


def tax_rate_extract(taxes: DataFrame) -> DataFrame:
    return taxes.select("id", "name", "active", "amount", "amount_type", "type_tax_use",
                        ref_id("account_id").alias("account_id"))


def coefficient_extract(coefficients: DataFrame) -> DataFrame:
    return coefficients.select("id", "name", "active", empty_to_null(F.col("note")).alias("note"),
                               "operation_type", "value")


def label_bridge(catalog: DataFrame) -> DataFrame:
    """One row per distinct (product, label) pair; an empty label list gives no row."""
    return (catalog.select(F.col("id").alias("product_id"),
                           F.explode(F.array_distinct("label_ids")).alias("product_label_id"))
            .where(F.col("product_label_id").isNotNull()))


def product_stock_list(catalog: DataFrame) -> DataFrame:
    """Every product with cost, stock and unit label; missing codes become empty text."""
    return catalog.select(
        "id", "name", F.coalesce("default_code", F.lit("")).alias("default_code"),
        F.coalesce("barcode", F.lit("")).alias("barcode"), "standard_price", "qty_available",
        ref_label("uom_id").alias("uom"), "active")


def rack_categories(catalog: DataFrame) -> DataFrame:
    """Distinct (raw rack text, category label) pairs of saleable products."""
    return (catalog.where(F.col("sale_ok"))
            .select("rack_location", ref_label("categ_id").alias("category")).distinct())


# --- stock and ledger ---------------------------------------------------------------------------

def stock_move_line_extract(moves: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """Move lines whose done date lies in a range of local days, any state."""
    sel = moves.where(in_range(F.col("date"), local_day_bounds(first_day, last_day, tz)))
    return sel.select(
        "id", "date", ref_id("location_id").alias("stock_location_id"),
        ref_id("location_dest_id").alias("dest_stock_location_id"), ref_id("move_id").alias("stock_move_id"),
        ref_id("product_id").alias("product_id"), ref_id("lot_id").alias("lot_id"),
        ref_label("picking_type_id").alias("picking_type"), "product_uom_qty", "qty_done", "state")


def ledger_extract(ledger: DataFrame, first_date, last_date) -> DataFrame:
    """Posted journal lines dated within [first_date, last_date], with a debit/credit flag."""
    from panier.functions.periods import as_date
    sel = ledger.where((F.col("parent_state") == "posted")
                       & F.col("date").between(F.lit(as_date(first_date)), F.lit(as_date(last_date))))
    return sel.select(
        "id", ref_id("journal_id").alias("account_journal_id"), ref_id("move_id").alias("account_move_id"),
        ref_id("account_id").alias("account_id"), ref_id("product_id").alias("product_id"),
        ref_label("move_id").alias("move_ref"), "date", "name", "debit", "credit", "quantity",
        F.when(F.col("debit") > 0, F.lit("D")).otherwise(F.lit("C")).alias("dc_flag"))


def stock_history_extract(history: DataFrame, first_day, last_day=None) -> DataFrame:
    """Stock-flow periods that lie wholly within a range of days; periods that reach over an end are left out."""
    from panier.functions.periods import as_date
    first, last = as_date(first_day), as_date(first_day if last_day is None else last_day)
    sel = history.where((F.col("from_date") >= F.lit(first)) & (F.col("to_date") <= F.lit(last)))
    return sel.select(
        "id", "from_date", "to_date", ref_id("product_id").alias("product_id"),
        ref_id("location_id").alias("stock_location_id"), "loss_qty", "end_qty", "virtual_qty", "sales_qty",
        "incoming_qty", "purchase_qty", "production_qty", "outgoing_qty", "ignored")


def reserved_stock(quants: DataFrame) -> DataFrame:
    """Balances holding a reserved quantity, with product and location names."""
    return quants.where(F.col("reserved_quantity") > 0).select(
        "id", ref_id("product_id").alias("product_id"), ref_label("product_id").alias("product_name"),
        ref_id("location_id").alias("location_id"), ref_label("location_id").alias("location_name"),
        ref_id("lot_id").alias("lot_id"), "quantity", "reserved_quantity")


def reserved_moves(moves: DataFrame, since) -> DataFrame:
    """Move lines created at or after ``since`` (UTC) that still hold a reservation."""
    import datetime as dt
    t = since if isinstance(since, dt.datetime) else dt.datetime.fromisoformat(str(since))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return moves.where((F.col("create_date") >= F.lit(t)) & (F.col("reserved_availability") > 0)).select(
        "id", "create_date", ref_label("move_id").alias("reference"), ref_id("product_id").alias("product_id"),
        ref_label("product_id").alias("product_name"), "product_uom_qty", "reserved_availability", "state")


# --- small dimensions recovered from the references of the extracts ----------------------------

def reference_table(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct ``(id, name)`` of a referenced model, gathered from the reference columns naming it.

    When the same id carries several labels (a renamed record seen at
    different times) the smallest label is kept, so the result has one row per
    id. Reduced with partial aggregation: each task sends one row per id.
    """
    parts = [df.select(F.col(f"{col}.id").alias("id"), F.col(f"{col}.name").alias("name")) for df, col in sources]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name"))


def stock_locations(moves: DataFrame, quants: DataFrame) -> DataFrame:
    """Stock locations with their full name and the last segment as short name."""
    refs = reference_table([(moves, "location_id"), (moves, "location_dest_id"), (quants, "location_id")])
    return refs.select("id", F.col("name").alias("complete_name"),
                       F.substring_index(F.col("name"), "/", -1).alias("name"))


def accounts(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Chart of accounts: the ``code label`` text split into code and name."""
    refs = reference_table([(ledger, "account_id"), (categories, "property_stock_valuation_account_id")])
    return refs.select("id", F.regexp_extract("name", r"^(\S+)", 1).alias("code"),
                       F.regexp_replace("name", r"^\S+\s*", "").alias("name"))


def stock_move_extract(moves: DataFrame, first_day, last_day=None, tz: str = SHOP_TZ) -> DataFrame:
    """Stock moves (move lines rolled up per move) expected within a range of local days, any state.

    A move's expected date, locations, product, operation type and state are
    those of its lines; its quantity is the sum of their quantities and its
    unit price the largest of theirs.
    """
    sel = moves.where(in_range(F.col("date_expected"), local_day_bounds(first_day, last_day, tz)))
    return (sel.groupBy(ref_id("move_id").alias("id"))
            .agg(F.min("date_expected").alias("date_expected"),
                 F.min(ref_id("location_id")).alias("stock_location_id"),
                 F.min(ref_id("location_dest_id")).alias("dest_stock_location_id"),
                 F.min(ref_id("product_id")).alias("product_id"),
                 F.min(ref_id("picking_type_id")).alias("stock_picking_type_id"),
                 F.sum("product_uom_qty").alias("product_qty"), F.max("price_unit").alias("price_unit"),
                 F.min("state").alias("state")))
