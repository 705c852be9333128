"""Raw ERP extracts with declared schemas.

Each extract lands as one Parquet dataset per ERP model. Every to-one
reference is a nullable ``struct<id, name>`` (NULL means no reference), every
to-many reference an ``array<bigint>``. Reading with a declared schema means an
empty or partial extract still has typed columns, and a file whose columns do
not fit the declared types fails the job instead of yielding silent NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REF = "struct<id: bigint, name: string>"

SCHEMAS: dict[str, str] = {
    "till_orders": (
        f"id bigint, name string, date_order timestamp, create_date timestamp, partner_id {REF}, "
        "state string, amount_total double, amount_tax double, amount_paid double, amount_return double, "
        "lines array<bigint>"
    ),
    "till_lines": (
        f"id bigint, order_id {REF}, product_id {REF}, qty double, price_unit double, discount double, "
        "price_subtotal double, price_subtotal_incl double, create_date timestamp"
    ),
    "product_catalog": (
        f"id bigint, name string, default_code string, barcode string, rack_location string, categ_id {REF}, "
        f"taxes_id array<bigint>, uom_id {REF}, coeff1_id {REF}, coeff2_id {REF}, coeff3_id {REF}, "
        f"coeff4_id {REF}, coeff5_id {REF}, base_price double, theoritical_price double, standard_price double, "
        "list_price double, qty_available double, active boolean, sale_ok boolean, to_print boolean, "
        f"has_image boolean, scale_group_id {REF}, print_category_id {REF}, fiscal_classification_id {REF}, "
        "label_ids array<bigint>, create_date timestamp"
    ),
    "product_categories": (
        f"id bigint, name string, display_name string, parent_id {REF}, "
        f"property_stock_valuation_account_id {REF}, product_count bigint"
    ),
    "price_coefficients": (
        "id bigint, name string, active boolean, note string, operation_type string, value double"
    ),
    "tax_rates": (
        f"id bigint, name string, active boolean, amount double, amount_type string, type_tax_use string, "
        f"account_id {REF}"
    ),
    "members": (
        "id bigint, name string, street string, street2 string, zip string, city string, latitude double, "
        "longitude double, is_member boolean, customer boolean, supplier boolean, email string, mobile string, "
        "gender string, age int, shift_type string, cooperative_state string, create_date timestamp, "
        "active boolean"
    ),
    "stock_move_lines": (
        f"id bigint, move_id {REF}, create_date timestamp, date timestamp, date_expected timestamp, "
        f"product_id {REF}, location_id {REF}, location_dest_id {REF}, lot_id {REF}, picking_type_id {REF}, "
        "product_uom_qty double, qty_done double, reserved_availability double, price_unit double, state string"
    ),
    "stock_quants": (
        f"id bigint, product_id {REF}, location_id {REF}, lot_id {REF}, quantity double, "
        "reserved_quantity double, create_date timestamp"
    ),
    "ledger_lines": (
        f"id bigint, move_id {REF}, journal_id {REF}, account_id {REF}, product_id {REF}, quantity double, "
        "debit double, credit double, date date, parent_state string, name string"
    ),
    "scale_log": (
        f"id bigint, log_date timestamp, action string, product_id {REF}, scale_system_id {REF}, "
        "sent boolean, last_send_date timestamp"
    ),
    "scale_layout": (
        f"id bigint, scale_system_id {REF}, system_encoding string, product_file_pattern string, "
        "external_file_pattern string, position int, type string, field_name string, related_field_name string, "
        "delimiter string, numeric_coefficient double, numeric_round double, constant_value string, "
        "multiline_length int, multiline_separator string, x2many_range int, suffix string"
    ),
    "trade_documents": (
        f"id bigint, number string, type string, date_order timestamp, date date, date_invoice date, partner_id {REF}, "
        f"purchase_id {REF}, state string, invoice_status string, amount_untaxed double, amount_tax double, "
        "amount_total double, line_ids array<bigint>"
    ),
    "trade_lines": (
        f"id bigint, document_id {REF}, account_id {REF}, product_id {REF}, quantity double, qty_received double, "
        "qty_invoiced double, price_unit double, discount double, price_subtotal double, price_tax double, "
        "price_total double"
    ),
    "stock_history": (
        f"id bigint, from_date date, to_date date, product_id {REF}, location_id {REF}, purchase_qty double, "
        "sales_qty double, loss_qty double, production_qty double, end_qty double, incoming_qty double, "
        "outgoing_qty double, virtual_qty double, ignored boolean"
    ),
    "cost_history": (
        f"id bigint, datetime timestamp, company_id {REF}, product_id {REF}, cost double"
    ),
}

# Extracts whose rows may be repeated verbatim by the export; equal ids are copies.
REPEATED_EXTRACTS = ("till_orders", "till_lines", "scale_log", "trade_documents", "trade_lines")


def schema_of(name: str) -> StructType:
    """The declared Spark schema of a raw extract."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract from folder ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


_FIXED_WIDTH = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp",
                "timestamp_ntz")


def distinct_copies(df: DataFrame, *key: str) -> DataFrame:
    """Keep one row per key (``id`` by default) of an extract whose equal keys are verbatim copies.

    When every column is fixed-width the rows are deduplicated on the key: a
    hash aggregate on it whose output is partitioned by the key, which a
    following join on that key reuses. Rows with text, lists or references are deduplicated as whole rows instead: as
    copies are identical this keeps the same rows, and it stays a hash
    aggregate where a key-only deduplication would have to sort.
    """
    if all(f.dataType.simpleString() in _FIXED_WIDTH for f in df.schema.fields):
        return df.dropDuplicates(list(key or ("id",)))
    return df.distinct()


class RawTables:
    """Lazy access to the raw extracts stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def clean(self, name: str) -> DataFrame:
        """The extract with verbatim repeated rows kept once."""
        df = self.raw(name)
        return distinct_copies(df) if name in REPEATED_EXTRACTS else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.clean(name)
        raise AttributeError(name)
