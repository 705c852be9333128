"""Reporting warehouse: full load, month refresh, key audits, SQL export and reports.

The warehouse is a folder of Parquet tables. Dimensions are written whole;
facts are partitioned by ``month`` (the first day of the local month of the
row's own time), so a month can be replaced without touching the others and
month predicates prune partitions. Every write replaces what it targets,
never appends, so a re-run or a retried task leaves the same result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, add_months, as_date, as_month, local_month
from panier.operators.spreading import deal, spread
from panier.plans.sales import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from panier.session import materialize, scratch_dir
from panier.sources import extracts as ex
from panier.sources.files import EXACT_TEXT
from panier.sources.raw import REPEATED_EXTRACTS, SCHEMAS, RawTables, distinct_copies

DIMENSIONS = ("product", "product_category", "product_coefficient", "account_tax", "partner",
              "map_product_label_product")
FACTS = ("pos_order", "pos_order_detail", "stock_move_line", "account_move_line")


def dimension_tables(t: RawTables) -> dict[str, DataFrame]:
    return {
        "product": ex.product_extract(t.raw("product_catalog")),
        "product_category": ex.category_extract(t.raw("product_categories")),
        "product_coefficient": ex.coefficient_extract(t.raw("price_coefficients")),
        "account_tax": ex.tax_rate_extract(t.raw("tax_rates")),
        "partner": ex.member_extract(t.raw("members")),
        "map_product_label_product": ex.label_bridge(t.raw("product_catalog")),
    }


def fact_tables(t: RawTables, first_month, last_month, tz: str = SHOP_TZ) -> dict[str, DataFrame]:
    """Fact rows of whole local months [first_month, last_month], each tagged with its month."""
    first, last = as_month(first_month), as_month(last_month)
    first_day, last_day = first, add_months(last, 1) - dt.timedelta(days=1)
    orders = ex.till_order_extract(t.raw("till_orders"), first_day, last_day, tz)
    lines = ex.till_line_extract(t.raw("till_orders"), t.raw("till_lines"), first_day, last_day, tz)
    moves = ex.stock_move_line_extract(t.raw("stock_move_lines"), first_day, last_day, tz)
    ledger = ex.ledger_extract(t.raw("ledger_lines"), first_day, last_day)
    return {
        "pos_order": orders.withColumn("month", local_month(F.col("date_order"), tz)),
        "pos_order_detail": lines.withColumn("month", local_month(F.col("date_order"), tz)),
        "stock_move_line": moves.withColumn("month", local_month(F.col("date"), tz)),
        "account_move_line": ledger.withColumn("month", F.trunc("date", "month")),
    }


def _table_counts(spark: SparkSession, folder: str, names: Sequence[str], partitioned: bool) -> DataFrame:
    parts = []
    for name in names:
        df = spark.read.parquet(os.path.join(folder, name))
        if partitioned:
            parts.append(df.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.col("month").cast("date").alias("month"),
                                 "row_count"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("month"),
                                 "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_writes(writes, parallel: int = 4) -> None:
    """Overwrite several independent tables, submitting their jobs from a few threads.

    Each write is its own Spark job; submitting them together lets the
    scheduler fill the cluster with the tasks of several small tables at once.
    A partitioned table is rebalanced on its partition column first, so each
    partition folder gets files of about the advisory partition size (a large
    month is split over several tasks) instead of one small file per task and
    month.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        df, path, partition = item
        if partition:
            writer = df.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(path)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for _ in pool.map(write, writes):
            pass


def warehouse_load(spark: SparkSession, t: RawTables, folder: str, start_day, end_day,
                   tz: str = SHOP_TZ) -> DataFrame:
    """Rebuild the warehouse under ``folder`` and return rows written per table (and month for facts).

    The range widens to the whole local months it touches. Afterwards the key
    audits run over the raw extracts and are written beside the tables.
    """
    first, last = as_month(as_date(start_day)), as_month(as_date(end_day))
    writes = [(df, os.path.join(folder, name), None) for name, df in dimension_tables(t).items()]
    writes += [(df, os.path.join(folder, name), "month") for name, df in fact_tables(t, first, last, tz).items()]
    run_writes(writes)
    run_writes([(primary_key_audit(t), os.path.join(folder, "_audit_primary_keys"), None),
                (foreign_key_audit(t), os.path.join(folder, "_audit_foreign_keys"), None)])
    return (_table_counts(spark, folder, DIMENSIONS, False)
            .unionByName(_table_counts(spark, folder, FACTS, True).where(F.col("row_count") > 0)))


def month_refresh(spark: SparkSession, t: RawTables, folder: str, month, tz: str = SHOP_TZ) -> DataFrame:
    """Replace partition ``month`` of every fact table from the current extracts.

    Each month is written to its own partition folder with a static overwrite,
    so only that folder is replaced (and left with no rows when the month has
    become empty); every other month keeps its files untouched.
    """
    m = as_month(month)
    for name, df in fact_tables(t, m, m, tz).items():
        target = os.path.join(folder, name, f"month={m.isoformat()}")
        (df.where(F.col("month") == F.lit(m)).drop("month").hint("rebalance")
         .write.mode("overwrite").parquet(target))
    return _table_counts(spark, folder, FACTS, True).where(F.col("row_count") > 0)


# --- key audits ---------------------------------------------------------------------------------

PK_TABLES = ("till_orders", "till_lines", "product_catalog", "product_categories", "price_coefficients",
             "tax_rates", "members", "stock_move_lines", "stock_quants", "ledger_lines", "scale_log",
             "scale_layout")


def primary_key_audit(t: RawTables, tables: Sequence[str] = PK_TABLES) -> DataFrame:
    """Key values that are NULL or held by several rows, per raw table (copies counted separately).

    The keys of each table are counted within parts of its rows first, so a key
    held by many rows costs one row per part; then those of all tables are
    stacked and added up. The number of tasks follows the number of rows.
    """
    held, rows = None, 0
    for name in tables:
        keys = t.raw(name).select(F.col("id").cast("long").alias("key_value"))
        n = keys.count()
        k = (deal(keys.withColumn("row", F.monotonically_increasing_id()), "row", n).groupBy("part", "key_value")
             .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "key_value", "n"))
        held, rows = k if held is None else held.unionByName(k), rows + n
    return (spread(held, "table_name", "key_value", rows=rows).groupBy("table_name", "key_value")
            .agg(F.sum("n").alias("occurrences"))
            .where(F.col("key_value").isNull() | (F.col("occurrences") > 1)))


# (child table, child column, parent table, whether the column is a list of ids)
RELATIONS = (
    ("till_lines", "order_id", "till_orders", False),
    ("till_orders", "lines", "till_lines", True),
    ("till_orders", "partner_id", "members", False),
    ("till_lines", "product_id", "product_catalog", False),
    ("stock_move_lines", "product_id", "product_catalog", False),
    ("stock_quants", "product_id", "product_catalog", False),
    ("ledger_lines", "product_id", "product_catalog", False),
    ("scale_log", "product_id", "product_catalog", False),
    ("product_catalog", "categ_id", "product_categories", False),
    ("product_categories", "parent_id", "product_categories", False),
    *[("product_catalog", f"coeff{i}_id", "price_coefficients", False) for i in range(1, 6)],
    ("product_catalog", "taxes_id", "tax_rates", True),
)


def foreign_key_audit(t: RawTables, relations=RELATIONS) -> DataFrame:
    """Child reference ids without a parent row: relation, missing id and rows holding it.

    References of every relation are first counted within parts of the child
    rows (a product referenced by a third of all lines adds one row per part),
    then stacked and added up to one row per (relation, referenced id). Only
    these distinct ids meet the stacked parent keys, in one anti-join. The
    number of tasks follows the number of references.
    """
    refs, rows = None, 0
    for child, column, parent, is_list in relations:
        if is_list:
            ref = F.explode(F.array_distinct(F.col(column).cast("array<long>")))
        else:
            ref = F.col(f"{column}.id").cast("long")
        found = t.raw(child).select("id", ref.alias("ref")).where(F.col("ref").isNotNull())
        n = found.count()
        found = deal(found, "id", n)
        if child in REPEATED_EXTRACTS:
            found = found.distinct()
        r = (found.groupBy("part", "ref").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(f"{child}.{column}").alias("relation"), F.lit(parent).alias("parent"), "ref", "n"))
        refs, rows = r if refs is None else refs.unionByName(r), rows + n
    per_ref = (spread(refs, "parent", "ref", rows=rows).groupBy("relation", "parent", "ref")
               .agg(F.sum("n").alias("child_rows")))
    parents = None
    for parent in sorted({r[2] for r in relations}):
        p = t.raw(parent).select(F.lit(parent).alias("parent"), F.col("id").cast("long").alias("ref"))
        parents = p if parents is None else parents.unionByName(p)
    return (per_ref.join(parents.where(F.col("ref").isNotNull()), ["parent", "ref"], "left_anti")
            .select("relation", F.col("ref").alias("missing_id"), "child_rows"))


# --- order consistency ---------------------------------------------------------------------------

def order_consistency_check(orders: DataFrame, lines: DataFrame, quarantine_path: str | None = None,
                            tolerance: float = 0.01) -> DataFrame:
    """Orders whose listed lines are missing, belong to another order, or do not add up."""
    o = distinct_copies(orders.select("id", "state", "amount_total", "lines"))
    pairs = o.select("id", "state", "amount_total", F.explode_outer(F.array_distinct("lines")).alias("line_id"))
    found = distinct_copies(lines.select(F.col("id").alias("line_id"), F.col("order_id.id").alias("owner"),
                                         "price_subtotal_incl"), "line_id")
    j = pairs.join(found, "line_id", "left")
    listed = F.col("line_id").isNotNull()
    per = j.groupBy("id", "state", "amount_total").agg(
        F.coalesce(F.sum("price_subtotal_incl"), F.lit(0.0)).alias("lines_total"),
        F.sum(F.when(listed & F.col("owner").isNull() & F.col("price_subtotal_incl").isNull(), 1).otherwise(0))
        .cast("long").alias("missing_lines"),
        F.sum(F.when(listed & F.col("price_subtotal_incl").isNotNull() & ~F.col("owner").eqNullSafe(F.col("id")), 1)
              .otherwise(0)).cast("long").alias("misfiled_lines"))
    flagged = per.where((F.col("missing_lines") > 0) | (F.col("misfiled_lines") > 0)
                        | (F.abs(F.col("amount_total") - F.col("lines_total")) > F.lit(tolerance)))
    if quarantine_path:
        flagged.write.mode("overwrite").parquet(quarantine_path)
        return flagged.sparkSession.read.parquet(quarantine_path)
    return flagged


# --- SQL export and reports ----------------------------------------------------------------------

JDBC_COLUMNS = ("id", "name", "product_rack_code", "deref", "product_category_id", "list_price", "standard_price",
                "active")


def jdbc_export(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str = "product_rack_code VARCHAR(25)") -> DataFrame:
    """Append ``df`` to a database table through JDBC with column type overrides; return it read back.

    Some JDBC dialects bind a NULL text value as a CLOB, which a database may
    refuse for a column declared VARCHAR. Rows are therefore appended in groups
    by which declared columns are NULL, each group leaving its NULL columns out
    of the INSERT so the database stores NULL. The first group (no NULLs)
    creates the table with the declared types, even when it has no rows.
    """
    import itertools

    props = dict(properties or {})
    declared = [part.strip().split()[0] for part in column_types.split(",") if part.strip()]
    nullable = [c for c in declared if c in df.columns]
    for k in range(len(nullable) + 1):
        for nulls in itertools.combinations(nullable, k):
            cond = F.lit(True)
            for c in nullable:
                cond = cond & (F.col(c).isNull() if c in nulls else F.col(c).isNotNull())
            part = df.where(cond).drop(*nulls)
            (part.write.mode("append").option("createTableColumnTypes", column_types)
             .jdbc(url, table, properties=props))
    return df.sparkSession.read.jdbc(url, table, properties=props)


def register_warehouse_views(spark: SparkSession, t: RawTables, first_month, last_month, tz: str = SHOP_TZ) -> None:
    """Temporary views of the warehouse tables computed from the extracts (no write needed)."""
    for name, df in dimension_tables(t).items():
        df.createOrReplaceTempView(name)
    for name, df in fact_tables(t, first_month, last_month, tz).items():
        df.createOrReplaceTempView(name)


def read_sql_file(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    if not text.strip():
        raise ValueError(f"the SQL file {path} is empty")
    return text


@dataclass
class SqlReport:
    """Result of a user's SQL: all rows, how many were exported, and the first few in the query's order."""

    rows: DataFrame
    row_count: int
    preview: DataFrame


def sql_report(spark: SparkSession, sql_text: str, output_path: str, args: dict | None = None,
               preview_rows: int = 20) -> SqlReport:
    """Run a user's SQL over the registered views and export it as CSV.

    The query runs once: its result is kept in the shared checkpoint folder,
    rows are counted while they are written, and the preview reads the first partitions only.
    """
    if not sql_text.strip():
        raise ValueError("the SQL text is empty")
    rows, written = materialize(spark.sql(sql_text, args=args or None)), Observation()
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(
        **EXACT_TEXT).option("header", True).csv(output_path)
    return SqlReport(rows, written.get["n"], rows.limit(preview_rows))


REPORTS_DIR = os.path.join(os.path.dirname(__file__), "reports")


def schema_catalog(t: RawTables, skip_prefixes: Sequence[str] = ("_",)) -> DataFrame:
    """Field list per raw model with its type, relation and data-derived attributes.

    Fields whose name starts with a listed prefix are skipped; attributes that
    are false or zero (not required, no relation) are left out of the
    ``attributes`` list. ``required`` and ``filled`` come from one aggregate
    scan of each model.
    """
    relation_of = {(c, col): p for c, col, p, _ in RELATIONS}
    out = None
    for model in SCHEMAS:
        df = t.raw(model)
        entries = []
        for f in df.schema.fields:
            if any(f.name.startswith(p) for p in skip_prefixes):
                continue
            kind = {"struct": "many2one", "array": "many2many"}.get(f.dataType.typeName(), f.dataType.simpleString())
            filled = F.count(F.col(f.name))
            entries.append(F.struct(
                F.lit(model).alias("model"), F.lit(f.name).alias("field"), F.lit(kind).alias("ttype"),
                F.lit(relation_of.get((model, f.name))).cast("string").alias("relation"),
                (filled == F.count(F.lit(1))).alias("required"), filled.alias("filled")))
        fields = df.agg(F.array(*entries).alias("fields")).select(F.inline("fields"))
        out = fields if out is None else out.unionByName(fields)
    attrs = F.filter(F.array(
        F.struct(F.lit("required").alias("name"), F.col("required").cast("string").alias("value")),
        F.struct(F.lit("relation").alias("name"), F.col("relation").alias("value")),
        F.struct(F.lit("filled").alias("name"), F.col("filled").cast("string").alias("value"))),
        lambda a: a["value"].isNotNull() & (a["value"] != "false") & (a["value"] != "0"))
    return out.select("model", "field", "ttype", "relation", "required", "filled", attrs.alias("attributes"))


# --- registered runs -----------------------------------------------------------------------------

REFRESH_MONTH = dt.date(2025, 6, 1)


def run_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_load(spark, RawTables(spark, root), scratch_dir(spark, "warehouse"), HISTORY_FIRST_DAY,
                          HISTORY_LAST_DAY)


def run_month_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    folder = scratch_dir(spark, "warehouse")
    warehouse_load(spark, t, folder, HISTORY_FIRST_DAY, HISTORY_LAST_DAY).collect()
    return month_refresh(spark, t, folder, REFRESH_MONTH)


def run_primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_audit(RawTables(spark, root))


def run_foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_audit(RawTables(spark, root))


def run_order_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return order_consistency_check(t.raw("till_orders"), t.raw("till_lines"), scratch_dir(spark, "quarantine"))


def run_jdbc_export(spark: SparkSession, root: str) -> DataFrame:
    """Round trip through an in-process (embedded, in-memory) Derby database."""
    products = ex.product_extract(RawTables(spark, root).raw("product_catalog")).select(*JDBC_COLUMNS)
    name = os.path.basename(scratch_dir(spark, "jdbc")).replace("-", "_").upper()
    url = f"jdbc:derby:memory:{name};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    back = jdbc_export(products, url, "PRODUCT", props)
    return back.select(*[F.col(c) for c in JDBC_COLUMNS])


def run_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    return schema_catalog(RawTables(spark, root))


def run_sql_report(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    register_warehouse_views(spark, t, HISTORY_FIRST_DAY, HISTORY_LAST_DAY)
    text = read_sql_file(os.path.join(REPORTS_DIR, "category_month_revenue.sql"))
    report = sql_report(spark, text, scratch_dir(spark, "sql_report"))
    return report.rows.withColumn("row_count", F.lit(report.row_count))


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, id AS key_value, count(*) AS occurrences FROM {name} GROUP BY id "
    f"HAVING id IS NULL OR count(*) > 1" for name in PK_TABLES)


def _fk_sql(child: str, column: str, parent: str, is_list: bool) -> str:
    src = f"(SELECT DISTINCT ON (id) * FROM {child})" if child in REPEATED_EXTRACTS else child
    ref = f"unnest(list_distinct({column}))" if is_list else f"{column}.id"
    return (f"SELECT '{child}.{column}' AS relation, ref AS missing_id, count(DISTINCT cid) AS child_rows "
            f"FROM (SELECT id AS cid, {ref} AS ref FROM {src}) c "
            f"WHERE ref IS NOT NULL AND ref NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) GROUP BY 1, 2")


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_fk_sql(*r) for r in RELATIONS)

ORDER_CONSISTENCY_CHECK_SQL = """
WITH o AS (SELECT DISTINCT ON (id) id, state, amount_total, lines FROM till_orders),
p AS (SELECT id, state, amount_total, unnest(list_distinct(lines)) AS line_id FROM o),
l AS (SELECT DISTINCT ON (id) id, order_id.id AS owner, price_subtotal_incl FROM till_lines),
g AS (SELECT o.id, o.state, o.amount_total, coalesce(sum(l.price_subtotal_incl), 0) AS lines_total,
             count(*) FILTER (WHERE p.line_id IS NOT NULL AND l.id IS NULL) AS missing_lines,
             count(*) FILTER (WHERE l.id IS NOT NULL AND l.owner IS DISTINCT FROM o.id) AS misfiled_lines
      FROM o LEFT JOIN p ON p.id = o.id LEFT JOIN l ON l.id = p.line_id GROUP BY 1, 2, 3)
SELECT * FROM g WHERE missing_lines > 0 OR misfiled_lines > 0 OR abs(amount_total - lines_total) > 0.01
"""
