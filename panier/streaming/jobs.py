"""Incremental jobs over extract files that keep arriving.

Each job reads a folder of raw extract files as a stream with the declared
schema, keeps its progress in a checkpoint folder, and handles every
micro-batch in ``foreachBatch``. Writes are keyed by the batch id (a replayed
batch overwrites its own output instead of adding to it) or replace whole
partitions recomputed from everything landed so far, so a restart or a replay
never loses or double counts a row. Jobs run with ``availableNow`` triggers:
each run processes what has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panier.functions.periods import SHOP_TZ, local_date, local_month
from panier.plans.feed import EXPORT_TIME, feed_lines, render_external_records, render_records, unsent_changes, \
    write_feed_files
from panier.plans.sales import kpi_aggs, with_basket
from panier.plans.stock import KEY, done_legs
from panier.session import materialize
from panier.sources import extracts as ex
from panier.sources.extracts import COUNTED_STATES
from panier.sources.raw import distinct_copies, schema_of


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one raw extract arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _land(batch: DataFrame, folder: str, batch_id: int, month: Column | None = None) -> None:
    """Store a micro-batch under its batch id; a replay rewrites the same folder.

    With ``month`` the rows are also partitioned by that month (column
    ``_month``), so later reads of a few months prune the landed files.
    """
    target = os.path.join(folder, f"batch_id={batch_id}")
    if month is None:
        batch.write.mode("overwrite").parquet(target)
    else:
        (batch.withColumn("_month", month).hint("rebalance", "_month").write.mode("overwrite")
         .partitionBy("_month").parquet(target))


def _landed(spark: SparkSession, folder: str, table: str, months: list | None = None) -> DataFrame:
    """Everything landed so far, or only the landed rows of ``months`` (partition pruning)."""
    df = spark.read.schema(schema_of(table)).parquet(folder)
    if months is not None:
        df = df.where(F.col("_month").isin(*months))
    return df


def _months_of(df: DataFrame, ts: str, tz: str) -> list:
    """Distinct local months of a batch (a short list: at most one per calendar month)."""
    return sorted(r[0] for r in df.select(local_month(F.col(ts), tz)).distinct().collect())


# --- daily till KPIs -----------------------------------------------------------------------------

def daily_sales_stream(spark: SparkSession, source_dir: str, state_dir: str, tz: str = SHOP_TZ,
                       max_files: int | None = None) -> StreamingQuery:
    """Keep daily KPIs (revenue, orders, distinct buyers, basket) current as order files arrive.

    Each batch lands its orders, finds the local days it touches, recomputes
    those days from every landed order (copies counted once, so late and
    repeated rows are exact) and replaces their partitions of the KPI table.
    """
    landing = os.path.join(state_dir, "landing")
    output = os.path.join(state_dir, "daily_kpis")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _land(batch, landing, batch_id, local_month(F.col("date_order"), tz))
        spark_ = batch.sparkSession
        touched = (batch.where(F.col("state").isin(*COUNTED_STATES))
                   .select(local_date(F.col("date_order"), tz).alias("day")).distinct())
        orders = distinct_copies(_landed(spark_, landing, "till_orders", _months_of(batch, "date_order", tz))
                                 .where(F.col("state").isin(*COUNTED_STATES))
                                 .select("id", "date_order", F.col("partner_id.id").alias("partner"),
                                         "amount_total"))
        days = orders.withColumn("day", local_date(F.col("date_order"), tz)).join(touched, "day", "left_semi")
        kpis = with_basket(days.groupBy("day").agg(*kpi_aggs()))
        (kpis.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day")
         .parquet(output))

    stream = read_stream(spark, source_dir, "till_orders", max_files)
    return _run(stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
                .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).start())


def read_daily_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    out = spark.read.parquet(os.path.join(state_dir, "daily_kpis"))
    return out.select(F.col("day").cast("date").alias("day"), "revenue", "orders", "buyers", "basket")


# --- stock balances ------------------------------------------------------------------------------

def stock_balance_stream(spark: SparkSession, source_dir: str, state_dir: str,
                         max_files: int | None = None) -> StreamingQuery:
    """Maintain balances per (product, location, lot) from arriving move-line files.

    A line counts once, when it first arrives as done: its id is remembered in
    the streaming state, so repeated rows and deliveries change nothing. Each
    batch only writes what it changes, under its batch id, which a
    replayed batch replaces; balances are the sum of these changes.
    """
    done = read_stream(spark, source_dir, "stock_move_lines", max_files).where(F.col("state") == "done")
    changes = os.path.join(state_dir, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        net = done_legs(batch).groupBy(*KEY).agg(F.sum("signed_qty").alias("quantity"), F.count(F.lit(1)).alias("moves"))
        net.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))

    return _run(done.dropDuplicates(["id"]).writeStream.foreachBatch(handle).trigger(availableNow=True)
                .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).start())


def read_latest_balances(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "changes")).groupBy(*KEY).agg(
        F.sum("quantity").alias("quantity"), F.sum("moves").alias("moves"))


# --- scale feed ----------------------------------------------------------------------------------

def scale_feed_stream(spark: SparkSession, source_dir: str, state_dir: str, layout: DataFrame,
                      catalog: DataFrame, at: dt.datetime = EXPORT_TIME,
                      max_files: int | None = None) -> StreamingQuery:
    """Export the unsent change-log rows that arrive, each id exactly once across restarts.

    Per batch: rows already sent on arrival are skipped, ids exported by an
    earlier batch are skipped, and the rest is rendered like the batch export.
    The files and the exported ids (the record of what is sent) lie under the
    batch id, and a replayed batch replaces both as a whole.
    """
    exported_dir = os.path.join(state_dir, "exported")
    files_dir = os.path.join(state_dir, "files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fresh = unsent_changes(batch)
        try:
            earlier = (spark_.read.parquet(exported_dir).where(F.col("batch_id") != batch_id)
                       .select(F.col("log_id").alias("id")))
            fresh = fresh.join(earlier, "id", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        fresh = materialize(fresh)
        records = render_records(fresh, layout, catalog)
        externals = render_external_records(fresh, layout, catalog)
        write_feed_files(feed_lines(records, externals, layout, at), os.path.join(files_dir, f"batch={batch_id:08d}"))
        (records.select("log_id", "scale_system_id", "record", F.lit(at).alias("sent_at"))
         .write.mode("overwrite").parquet(os.path.join(exported_dir, f"batch_id={batch_id}")))

    stream = read_stream(spark, source_dir, "scale_log", max_files)
    return _run(stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
                .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).start())


def read_exported(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "exported")).select("log_id", "scale_system_id", "record")


# --- warehouse ingest ----------------------------------------------------------------------------

def months_of_lines(lines: DataFrame, orders: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Distinct local months (column ``month``) of the orders that list any of ``lines``.

    Spark takes the exploded id lists for as small as the orders themselves and
    would broadcast them through its driver, so the join is asked to shuffle.
    """
    owners = orders.select(F.explode("lines").alias("id"), local_month(F.col("date_order"), tz).alias("month"))
    return owners.hint("merge").join(lines.select("id"), "id", "left_semi").select("month").distinct()


def warehouse_ingest_streams(spark: SparkSession, orders_dir: str, lines_dir: str, state_dir: str,
                             tz: str = SHOP_TZ, max_files: int | None = None) -> None:
    """Keep ``pos_order`` and ``pos_order_detail`` current as order and line files arrive.

    Both streams land their batches. A batch of orders touches the local months
    of its orders; a batch of lines touches the months of the landed orders
    that list those lines (a line whose order has not arrived waits for it).
    Touched months are recomputed from everything landed with the warehouse
    rules and their partitions replaced, so late rows go to the month of their
    own order and repeats are kept once.
    """
    orders_landing = os.path.join(state_dir, "landing_orders")
    lines_landing = os.path.join(state_dir, "landing_lines")
    wh = os.path.join(state_dir, "warehouse")

    def refresh(spark_: SparkSession, months: list) -> None:
        if not months:
            return
        try:
            orders = _landed(spark_, orders_landing, "till_orders", months).drop("_month", "batch_id")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return
            raise
        try:
            lines = _landed(spark_, lines_landing, "till_lines")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            lines = spark_.createDataFrame([], schema_of("till_lines"))
        counted = ex.counted_orders(orders, columns=schema_of("till_orders").names).withColumn("month", local_month(F.col("date_order"), tz))
        counted = counted.where(F.col("month").isin(*months))
        pos_order = counted.select(
            "id", "date_order", F.col("partner_id.id").alias("partner_id"),
            F.col("partner_id.name").alias("partner_name"), "state", "amount_total", "amount_tax", "amount_paid",
            "amount_return", F.size("lines").cast("int").alias("line_count"), "month")
        slim = lines.select(
            "id", F.col("product_id.id").alias("product_id"), F.col("product_id.name").alias("product_name"), "qty",
            "price_unit", "discount", "price_subtotal", "price_subtotal_incl")
        detail = ex.listed_lines(counted.select("id", "date_order", "lines", "month"), slim, ("date_order", "month"))
        pos_order_detail = detail.select(
            "id", "pos_order_id", "date_order", "product_id", "product_name", "qty", "price_unit",
            F.coalesce("discount", F.lit(0.0)).alias("discount"), "price_subtotal", "price_subtotal_incl", "month")
        for name, df in (("pos_order", pos_order), ("pos_order_detail", pos_order_detail)):
            (df.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month")
             .parquet(os.path.join(wh, name)))

    def handle_orders(batch: DataFrame, batch_id: int) -> None:
        _land(batch, orders_landing, batch_id, local_month(F.col("date_order"), tz))
        refresh(batch.sparkSession, _months_of(batch, "date_order", tz))

    def handle_lines(batch: DataFrame, batch_id: int) -> None:
        _land(batch, lines_landing, batch_id)
        spark_ = batch.sparkSession
        try:
            orders = _landed(spark_, orders_landing, "till_orders")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return
            raise
        refresh(spark_, sorted(r[0] for r in months_of_lines(batch, orders, tz).collect()))

    for source, table, handle, name in ((orders_dir, "till_orders", handle_orders, "orders"),
                                        (lines_dir, "till_lines", handle_lines, "lines")):
        stream = read_stream(spark, source, table, max_files)
        _run(stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
             .option("checkpointLocation", os.path.join(state_dir, f"checkpoint_{name}")).start())


def warehouse_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    wh = os.path.join(state_dir, "warehouse")
    out = None
    for name in ("pos_order", "pos_order_detail"):
        df = (spark.read.parquet(os.path.join(wh, name)).groupBy(F.col("month").cast("date").alias("month"))
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "month",
                                                                  "row_count"))
        out = df if out is None else out.unionByName(df)
    return out
