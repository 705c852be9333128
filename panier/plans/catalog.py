"""Catalogue: category tree, name clean-up and bulk master-data corrections.

Each correction returns its change set (the rows it changes, with old and
new values) and writes the corrected product table as a new Parquet snapshot
under a folder given by the caller; the raw extract is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import SHOP_TZ, local_day_bounds, local_date
from panier.functions.text import bulk_goods_name, is_bulk_category, normalize_name, strip_accents
from panier.operators.graph import walk_up
from panier.operators.similarity import similar_sets
from panier.plans.sales import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from panier.session import materialize, scratch_dir
from panier.sources.extracts import counted_orders, listed_lines
from panier.sources.raw import RawTables


# --- category tree --------------------------------------------------------------------------------

def category_chain(categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upward walk of the category tree: (chain, summary) of :func:`walk_up`."""
    return walk_up(categories.select("id", F.col("parent_id.id").alias("parent_id")))


def category_paths(categories: DataFrame) -> DataFrame:
    """Full path, depth and root of every category, and whether the path equals the display name."""
    chain, summary = category_chain(categories)
    names = categories.select(F.col("id").alias("ancestor_id"), F.col("name").alias("aname"))
    parts = (chain.join(names, "ancestor_id", "left")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("o"), "aname")))
                                .alias("p")))
    path = parts.select("id", F.array_join(F.transform("p", lambda s: s["aname"]), " / ").alias("path"))
    disp = categories.select("id", "display_name")
    return (summary.join(path, "id").join(disp, "id")
            .select("id", "path", F.col("depth").cast("int").alias("depth"), "root_id", "cycle",
                    F.coalesce(F.col("path") == F.col("display_name"), F.lit(False)).alias("matches_display")))


def category_and_descendants(categories: DataFrame, name: str) -> DataFrame:
    """Ids of the categories named ``name`` and of all their subcategories."""
    chain, _ = category_chain(categories)
    top = categories.where(F.col("name") == name).select(F.col("id").alias("ancestor_id"))
    return chain.join(top, "ancestor_id", "left_semi").select(F.col("id").alias("category_id")).distinct()


def _sales_lines(orders: DataFrame, lines: DataFrame, bounds=None) -> DataFrame:
    """Lines of counted orders through the orders' line lists (each order and line once)."""
    sel = counted_orders(orders, bounds, columns=("id", "date_order", "lines"))
    return listed_lines(sel, lines.select("id", F.col("product_id.id").alias("product_id"), "price_subtotal_incl"))


def category_revenue_rollup(orders: DataFrame, lines: DataFrame, catalog: DataFrame, categories: DataFrame,
                            first_day, last_day, tz: str = SHOP_TZ) -> DataFrame:
    """Revenue of every category including all its descendants."""
    sold = _sales_lines(orders, lines, local_day_bounds(first_day, last_day, tz))
    per_product = sold.groupBy("product_id").agg(
        F.sum("price_subtotal_incl").alias("revenue"))
    prod_cat = catalog.select(F.col("id").alias("product_id"), F.col("categ_id.id").alias("id"))
    per_cat_product = per_product.join(prod_cat, "product_id")
    chain, summary = category_chain(categories)
    own = per_cat_product.groupBy("id").agg(F.sum("revenue").alias("own_revenue"))
    up = (per_cat_product.join(chain, "id").groupBy(F.col("ancestor_id").alias("id"))
          .agg(F.sum("revenue").alias("total_revenue"), F.count_distinct("product_id").alias("products")))
    return (categories.select("id", "display_name").join(summary.select("id", "depth"), "id")
            .join(own, "id", "left").join(up, "id", "left")
            .select(F.col("id").alias("category_id"), "display_name", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("own_revenue", F.lit(0.0)).alias("own_revenue"),
                    F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
                    F.coalesce("products", F.lit(0)).alias("products")))


# --- names ---------------------------------------------------------------------------------------

def name_changes(catalog: DataFrame, output_path: str | None = None, dry_run: bool = False) -> DataFrame:
    """Every product whose normalised name differs; unless a dry run, write the renamed catalogue."""
    if not dry_run and output_path:
        catalog.withColumn("name", normalize_name(F.col("name"))).write.mode("overwrite").parquet(output_path)
    new = normalize_name(F.col("name"))
    return (catalog.select("id", F.col("name").alias("old_name"), new.alias("new_name"))
            .where(~F.col("old_name").eqNullSafe(F.col("new_name"))))


def accent_free_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", "name", strip_accents(F.col("name")).alias("plain_name"))


def name_parts(name: Column, length: int = 3) -> Column:
    """Distinct runs of ``length`` characters of a text; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - (length - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(length))))


def near_duplicate_products(catalog: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of active products with much the same name, as candidates for merging.

    Names are normalised and compared by their runs of three characters (Jaccard
    similarity). Each distinct name is compared once, for all products that have it.
    """
    products = materialize(catalog.where("active").select("id", "name", normalize_name(F.col("name")).alias("plain"))
                           .where("plain != ''").distinct())
    names = products.groupBy("plain").agg(F.min("id").alias("id"))
    pairs = similar_sets(materialize(names.select("id", name_parts(F.col("plain")).alias("items"))), threshold)
    own = names.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1.0).alias("similarity"))

    members = products.join(names.withColumnRenamed("id", "of"), "plain").select("of", F.struct("id", "name").alias("product"))
    side = lambda s: members.select(F.col("of").alias(f"id_{s}"), F.col("product").alias(s))
    both = pairs.unionByName(own).join(side("a"), "id_a").join(side("b"), "id_b")
    one, other = F.least("a", "b"), F.greatest("a", "b")
    return both.where((F.col("id_a") != F.col("id_b")) | (F.col("a.id") < F.col("b.id"))).select(
        one["id"].alias("id_a"), other["id"].alias("id_b"), one["name"].alias("name_a"), other["name"].alias("name_b"),
        "similarity")


def bulk_goods_names(catalog: DataFrame) -> DataFrame:
    """Products of bulk categories with the bulk marker removed and a single ``V - `` prefix."""
    bulk = catalog.where(is_bulk_category(F.col("categ_id.name")))
    return bulk.select("id", "name", bulk_goods_name(normalize_name(F.col("name"))).alias("bulk_name"))


# --- bulk corrections ----------------------------------------------------------------------------

def _reference(catalog: DataFrame, column: str, target: int) -> F.Column:
    """Reference to record ``target``, with the label that the catalogue has for it elsewhere (NULL if none)."""
    label = catalog.where(F.col(column).getField("id") == target).agg(F.min(F.col(column).getField("name"))).first()[0]
    return F.struct(F.lit(int(target)).cast("long").alias("id"), F.lit(label).cast("string").alias("name"))


def set_print_category(catalog: DataFrame, category_ids: DataFrame, print_category: int,
                       output_path: str | None = None) -> DataFrame:
    """Give products of the listed categories the print category; change set and corrected table.

    ``category_ids`` is a DataFrame with a ``category_id`` column (a semi join,
    so the list never passes through the driver).
    """
    flagged = catalog.join(category_ids.select(F.col("category_id").alias("_c")).distinct(),
                           F.col("categ_id.id") == F.col("_c"), "left").withColumn("_in", F.col("_c").isNotNull())
    target = F.lit(int(print_category)).cast("long")
    differs = ~F.col("print_category_id.id").eqNullSafe(target)
    if output_path:
        new_ref = _reference(catalog, "print_category_id", print_category)
        corrected = flagged.withColumn(
            "print_category_id", F.when(F.col("_in") & differs, new_ref).otherwise(F.col("print_category_id")))
        corrected.drop("_c", "_in").write.mode("overwrite").parquet(output_path)
    return flagged.where(F.col("_in") & differs).select(
        "id", F.col("categ_id.id").alias("category_id"), F.col("print_category_id.id").alias("old_print_category_id"),
        target.alias("new_print_category_id"))


def reset_print_flags(catalog: DataFrame, output_path: str | None = None) -> DataFrame:
    """Products whose to-print flag is set; the corrected table has every flag cleared."""
    if output_path:
        catalog.withColumn("to_print", F.lit(False)).write.mode("overwrite").parquet(output_path)
    return catalog.where(F.col("to_print")).select("id", "name")


def revert_fiscal_class(catalog: DataFrame, audit: DataFrame, author_id: int, start, end, fiscal_class: int,
                        output_path: str | None = None) -> DataFrame:
    """Set the fiscal class of products one author changed in the half-open window [start, end).

    ``audit`` rows are ``(author_id, res_id, date)`` messages about products.
    The touched product ids are made distinct before the join, so a product
    changed many times is still one row. Returns the changed products with
    their old and new class; writes the corrected catalogue when asked.
    """
    import datetime as _dt

    def _ts(v):
        if isinstance(v, _dt.datetime):
            return v if v.tzinfo else v.replace(tzinfo=_dt.timezone.utc)
        d = _dt.date.fromisoformat(str(v)[:10])
        return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)

    touched = (audit.where((F.col("author_id") == F.lit(int(author_id))) & (F.col("date") >= F.lit(_ts(start)))
                           & (F.col("date") < F.lit(_ts(end))))
               .select(F.col("res_id").alias("_t")).distinct())
    flagged = catalog.join(touched, F.col("id") == F.col("_t"), "left").withColumn("_in", F.col("_t").isNotNull())
    target = F.lit(int(fiscal_class)).cast("long")
    differs = ~F.col("fiscal_classification_id.id").eqNullSafe(target)
    if output_path:
        new_ref = _reference(catalog, "fiscal_classification_id", fiscal_class)
        (flagged.withColumn("fiscal_classification_id",
                            F.when(F.col("_in") & differs, new_ref).otherwise(F.col("fiscal_classification_id")))
         .drop("_t", "_in").write.mode("overwrite").parquet(output_path))
    return flagged.where(F.col("_in") & differs).select(
        "id", F.col("fiscal_classification_id.id").alias("old_fiscal_classification_id"),
        target.alias("new_fiscal_classification_id"))


# --- registered runs -----------------------------------------------------------------------------

def run_category_paths(spark: SparkSession, root: str) -> DataFrame:
    return category_paths(RawTables(spark, root).raw("product_categories"))


def run_category_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return category_revenue_rollup(t.raw("till_orders"), t.raw("till_lines"), t.raw("product_catalog"),
                                   t.raw("product_categories"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return name_changes(RawTables(spark, root).raw("product_catalog"), scratch_dir(spark, "renamed_catalog"))


def run_near_duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_products(RawTables(spark, root).raw("product_catalog"))


def run_accent_free_names(spark: SparkSession, root: str) -> DataFrame:
    return accent_free_names(RawTables(spark, root).raw("product_catalog"))


def run_bulk_goods_names(spark: SparkSession, root: str) -> DataFrame:
    return bulk_goods_names(RawTables(spark, root).raw("product_catalog"))


FRESH_PRODUCE = "Fruits et légumes"
FRESH_PRODUCE_PRINT_CATEGORY = 2


def run_set_print_category(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    cats = category_and_descendants(t.raw("product_categories"), FRESH_PRODUCE)
    return set_print_category(t.raw("product_catalog"), cats, FRESH_PRODUCE_PRINT_CATEGORY,
                              scratch_dir(spark, "print_category_catalog"))


def run_reset_print_flags(spark: SparkSession, root: str) -> DataFrame:
    return reset_print_flags(RawTables(spark, root).raw("product_catalog"), scratch_dir(spark, "print_flags"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

CATEGORY_PATHS_SQL = """
WITH RECURSIVE w(id, cur, steps, seen, path, rep) AS (
  SELECT id, id, 0, [id], name, false FROM product_categories
  UNION ALL
  SELECT w.id, c.id, w.steps + 1, list_append(w.seen, c.id), c.name || ' / ' || w.path, list_contains(w.seen, c.id)
  FROM w JOIN product_categories k ON k.id = w.cur JOIN product_categories c ON c.id = k.parent_id.id
  WHERE NOT w.rep),
ok AS (SELECT * FROM w WHERE NOT rep),
last AS (SELECT id, max(steps) AS depth, arg_max(cur, steps) AS root_id, arg_max(path, steps) AS path FROM ok GROUP BY 1),
cyc AS (SELECT DISTINCT id FROM w WHERE rep)
SELECT l.id, l.path, CAST(l.depth AS INTEGER) AS depth, l.root_id, cyc.id IS NOT NULL AS cycle,
  coalesce(l.path = c.display_name, false) AS matches_display
FROM last l JOIN product_categories c ON c.id = l.id LEFT JOIN cyc ON cyc.id = l.id
"""

CATEGORY_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE w(id, cur, steps, seen, rep) AS (
  SELECT id, id, 0, [id], false FROM product_categories
  UNION ALL
  SELECT w.id, c.id, w.steps + 1, list_append(w.seen, c.id), list_contains(w.seen, c.id)
  FROM w JOIN product_categories k ON k.id = w.cur JOIN product_categories c ON c.id = k.parent_id.id
  WHERE NOT w.rep),
ch AS (SELECT id, cur AS anc, steps FROM w WHERE NOT rep),
o AS (SELECT DISTINCT ON (id) id, lines FROM till_orders WHERE state IN ('done', 'paid', 'invoiced')
      AND date_order >= TIMESTAMPTZ '2022-12-31 23:00:00+00' AND date_order < TIMESTAMPTZ '2025-12-31 23:00:00+00'),
p AS (SELECT DISTINCT id AS oid, unnest(lines) AS line_id FROM o),
l AS (SELECT DISTINCT ON (id) id, product_id.id AS product_id, price_subtotal_incl FROM till_lines),
s AS (SELECT l.product_id, pc.categ_id.id AS cat, l.price_subtotal_incl AS amt
      FROM p JOIN l ON l.id = p.line_id JOIN product_catalog pc ON pc.id = l.product_id),
own AS (SELECT cat, sum(amt) AS own_revenue FROM s GROUP BY 1),
up AS (SELECT ch.anc, sum(amt) AS total_revenue, count(DISTINCT product_id) AS products FROM s JOIN ch ON ch.id = s.cat
       GROUP BY 1),
d AS (SELECT id, max(steps) AS depth FROM ch GROUP BY 1)
SELECT c.id AS category_id, c.display_name, CAST(d.depth AS INTEGER) AS depth, coalesce(own.own_revenue, 0) AS own_revenue,
  coalesce(up.total_revenue, 0) AS total_revenue, coalesce(up.products, 0) AS products
FROM product_categories c JOIN d ON d.id = c.id LEFT JOIN own ON own.cat = c.id LEFT JOIN up ON up.anc = c.id
"""

RESET_PRINT_FLAGS_SQL = "SELECT id, name FROM product_catalog WHERE to_print"

SET_PRINT_CATEGORY_SQL = """
SELECT p.id, p.categ_id.id AS category_id, p.print_category_id.id AS old_print_category_id,
  CAST(2 AS BIGINT) AS new_print_category_id
FROM product_catalog p JOIN product_categories c ON c.id = p.categ_id.id
WHERE (c.display_name = 'Tous / Fruits et légumes' OR c.display_name LIKE 'Tous / Fruits et légumes / %')
  AND p.print_category_id.id IS DISTINCT FROM 2
"""

