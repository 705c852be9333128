"""Till sales indicators: daily and monthly year-over-year, grids, profiles, members.

A sale is an order in state done, paid or invoiced, counted once, on the
local (Europe/Paris) day of its ``date_order``; refunds (negative totals)
count. The indicators of a period are revenue (sum of totals), orders,
buyers (distinct member ids; anonymous orders count as orders only) and the
mean basket. Every report reads only the orders of the periods it needs: the
UTC bounds of those local days are pushed to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.functions.periods import (SHOP_TZ, add_months, as_date, as_month, day_spine, in_range, local_date,
                                      local_day_bounds, local_month, local_month_bounds, local_time, month_spine)
from panier.operators.quantiles import group_medians, mark_median_rows, median_of_marked, uniform_from_id
from panier.session import materialize
from panier.sources.extracts import COUNTED_STATES, counted_orders, listed_lines
from panier.sources.raw import RawTables, distinct_copies

# Whole period covered by the extracts, used by the registered runs.
HISTORY_FIRST_DAY = dt.date(2023, 1, 1)
HISTORY_LAST_DAY = dt.date(2025, 12, 31)
YEAR_BACK_DAYS = 364  # one year back, moved to the same weekday
BROADCAST_ORDERS = 100_000  # some 10 MB of line ids
KPIS = ("revenue", "orders", "buyers", "basket")


def _sales(orders: DataFrame, bounds=None) -> DataFrame:
    """Counted orders (optionally within UTC bounds), projected to what the KPIs need."""
    cond = F.col("state").isin(*COUNTED_STATES)
    if bounds is not None:
        cond = cond & (F.col("date_order") >= F.lit(bounds[0])) & (F.col("date_order") < F.lit(bounds[1]))
    slim = orders.where(cond).select("id", "date_order", "create_date", F.col("partner_id.id").alias("partner"),
                                     "amount_total")
    return distinct_copies(slim)


def kpi_aggs() -> list[Column]:
    return [F.sum("amount_total").alias("revenue"), F.count(F.lit(1)).alias("orders"),
            F.count_distinct("partner").alias("buyers")]


def with_basket(df: DataFrame) -> DataFrame:
    return df.withColumn("basket", F.try_divide(F.col("revenue"), F.col("orders").cast("double")))


def _ratio(cur: Column, prev: Column) -> Column:
    return F.try_divide(cur.cast("double"), F.nullif(prev.cast("double"), F.lit(0.0)))


def _trend(cur: Column, prev: Column) -> Column:
    cur, prev = F.round(cur, 6), F.round(prev, 6)  # sums of equal amounts differ by how they were added up
    return (F.when(prev.isNull(), F.lit(None).cast("string"))
            .when(cur > prev, F.lit("up")).when(cur < prev, F.lit("down"))
            .when(cur == prev, F.lit("stable")))


def _compare(df: DataFrame) -> list[Column]:
    out = []
    for k in KPIS:
        out.append(_ratio(F.col(k), F.col(f"prev_{k}")).alias(f"{k}_ratio"))
        out.append(_trend(F.col(k), F.col(f"prev_{k}")).alias(f"{k}_trend"))
    return out


def _kpis_by(sales: DataFrame, period: str, start: Column, median: bool) -> DataFrame:
    sales = sales.withColumn(period, start)
    kpis = with_basket(sales.groupBy(period).agg(*kpi_aggs()))
    return kpis.join(group_medians(sales, [period], "amount_total", "median_basket"), period) if median else kpis


def daily_kpis(orders: DataFrame, first_day, last_day, tz: str = SHOP_TZ, median: bool = False) -> DataFrame:
    """KPIs per local day that has sales, within [first_day, last_day]; with ``median`` also the exact median basket."""
    sales = _sales(orders, local_day_bounds(first_day, last_day, tz))
    return _kpis_by(sales, "day", local_date(F.col("date_order"), tz), median)


def _holiday_table(spark: SparkSession, holidays: Iterable | None) -> DataFrame:
    days = sorted({as_date(h) for h in (holidays or [])})
    return spark.createDataFrame([(d,) for d in days], "holiday date")


def trading_calendar(spark: SparkSession, first_day, last_day, holidays: Sequence | None = None) -> DataFrame:
    """One row per day: ``status`` is 'holiday', 'sunday' or 'open' (a holiday wins over Sunday)."""
    hol = _holiday_table(spark, holidays).withColumn("is_holiday", F.lit(True))
    days = day_spine(spark, first_day, last_day).join(
        F.broadcast(hol), F.col("day") == F.col("holiday"), "left")
    status = (F.when(F.col("is_holiday"), F.lit("holiday")).when(F.dayofweek("day") == 1, F.lit("sunday"))
              .otherwise(F.lit("open")))
    return days.select("day", status.alias("status"))


def daily_sales_yoy(spark: SparkSession, orders: DataFrame, first_day, last_day,
                    holidays: Sequence | None = None, tz: str = SHOP_TZ) -> DataFrame:
    """KPIs of each open report day beside the same weekday 364 days earlier."""
    first, last = as_date(first_day), as_date(last_day)
    kpis = daily_kpis(orders, first - dt.timedelta(days=YEAR_BACK_DAYS), last, tz)
    hol = _holiday_table(spark, holidays)
    days = trading_calendar(spark, first, last, holidays).where(F.col("status") == "open").select("day")
    cur = days.join(kpis, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"), "basket",
        F.date_sub("day", YEAR_BACK_DAYS).alias("prev_day"))
    prev = kpis.select(F.col("day").alias("prev_day"), *[F.col(k).alias(f"prev_{k}") for k in KPIS])
    both = (cur.join(prev, "prev_day", "left")
            .join(F.broadcast(hol.withColumnRenamed("holiday", "prev_day").withColumn("prev_holiday", F.lit(True))),
                  "prev_day", "left")
            .withColumn("prev_holiday", F.coalesce("prev_holiday", F.lit(False))))
    return both.select("day", *KPIS, "prev_day", *[f"prev_{k}" for k in KPIS], "prev_holiday", *_compare(both))


def monthly_kpis(orders: DataFrame, first_month, last_month, tz: str = SHOP_TZ, median: bool = False) -> DataFrame:
    sales = _sales(orders, local_month_bounds(first_month, last_month, tz))
    return _kpis_by(sales, "month", local_month(F.col("date_order"), tz), median)


def median_basket(spark: SparkSession, orders: DataFrame, holidays: Iterable | None = None, tz: str = SHOP_TZ) -> DataFrame:
    """Exact median order total per day and month beside the same period a year earlier.

    A day is held against the same weekday 364 days before. Sundays and
    holidays have no row of their own but count in their month.
    """
    day = local_date(F.col("date_order"), tz)
    periods = F.inline(F.array(F.struct(F.lit("day").alias("kind"), day.alias("period")),
                               F.struct(F.lit("month").alias("kind"), F.trunc(day, "month").alias("period"))))
    medians = group_medians(_sales(orders).select("amount_total", periods), ["kind", "period"], "amount_total", "m")
    medians = medians.withColumn("m", F.round("m", 3))
    closed = _holiday_table(spark, holidays).select(F.lit("day").alias("kind"), F.col("holiday").alias("period"))
    open_periods = medians.where((F.col("kind") == "month") | (F.dayofweek("period") != 1)).join(
        closed, ["kind", "period"], "left_anti")
    year_back = F.when(F.col("kind") == "day", F.date_sub("period", YEAR_BACK_DAYS)).otherwise(F.add_months("period", -12))
    now = open_periods.select("kind", "period", F.col("m").alias("median_total"), year_back.alias("prev_period"))
    before = medians.select("kind", F.col("period").alias("prev_period"), F.col("m").alias("prev_median"))
    value, prev = F.col("median_total"), F.col("prev_median")
    return now.join(before, ["kind", "prev_period"], "left").select(
        "kind", "period", "median_total", "prev_period", "prev_median", _ratio(value, prev).alias("ratio"),
        _trend(value, prev).alias("trend"))


def monthly_sales_yoy(spark: SparkSession, orders: DataFrame, first_month, last_month,
                      tz: str = SHOP_TZ) -> DataFrame:
    """KPIs per whole calendar month beside the same month a year earlier."""
    first, last = as_month(first_month), as_month(last_month)
    kpis = monthly_kpis(orders, add_months(first, -12), last, tz)
    cur = month_spine(spark, first, last).join(kpis, "month", "left").select(
        "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"), "basket", F.add_months("month", -12).alias("prev_month"))
    prev = kpis.select(F.col("month").alias("prev_month"), *[F.col(k).alias(f"prev_{k}") for k in KPIS])
    both = cur.join(prev, "prev_month", "left")
    return both.select("month", *KPIS, "prev_month", *[f"prev_{k}" for k in KPIS], *_compare(both))


def monthly_sales_grid(spark: SparkSession, orders: DataFrame, years: Sequence[int], months: Sequence[int],
                       tz: str = SHOP_TZ) -> DataFrame:
    """Four KPIs for every (year, month) of a grid, zero-filled."""
    cells = sorted({(int(y), int(m)) for y in years for m in months})
    grid = spark.createDataFrame(cells, "year int, month int")
    lo = dt.date(cells[0][0], cells[0][1], 1)
    hi = dt.date(cells[-1][0], cells[-1][1], 1)
    kpis = (monthly_kpis(orders, lo, hi, tz)
            .select(F.year("month").alias("year"), F.month("month").alias("month"), "revenue", "orders", "buyers"))
    out = grid.join(kpis, ["year", "month"], "left").select(
        "year", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("buyers", F.lit(0)).alias("buyers"))
    return with_basket(out)


# Saturday evening windows (start, end, end included) of the shop's late openings.
DEFAULT_EVENING_WINDOWS = (
    (dt.datetime(2023, 11, 4, 16), dt.datetime(2023, 11, 4, 22), False),
    (dt.datetime(2023, 11, 25, 16), dt.datetime(2023, 11, 25, 22), True),
    (dt.datetime(2023, 12, 2, 16), dt.datetime(2023, 12, 2, 22), True),
    (dt.datetime(2023, 12, 9, 16), dt.datetime(2023, 12, 9, 22), True),
    (dt.datetime(2023, 12, 16, 16), dt.datetime(2023, 12, 16, 22), True),
    (dt.datetime(2023, 12, 23, 16), dt.datetime(2023, 12, 23, 22), True),
    (dt.datetime(2023, 12, 30, 16), dt.datetime(2023, 12, 30, 22), True),
)


def merge_windows(windows) -> list[tuple[dt.datetime, dt.datetime]]:
    """Disjoint half-open UTC spans that cover the given (start, end, end included) windows."""
    merged: list[list[dt.datetime]] = []
    for start, end, included in sorted(windows, key=lambda w: w[0].replace(tzinfo=w[0].tzinfo or dt.timezone.utc)):
        start, end = (x.replace(tzinfo=x.tzinfo or dt.timezone.utc) for x in (start, end))
        end += dt.timedelta(microseconds=bool(included))
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        elif start < end:
            merged.append([start, end])
    return [(start, end) for start, end in merged]


def _scan_spans(spans: list[tuple[dt.datetime, dt.datetime]], n: int = 16) -> list[tuple[dt.datetime, dt.datetime]]:
    """At most ``n`` spans that cover all given ones, joined where the gaps are smallest."""
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])[:n - 1]
    cuts = [0, *sorted(gaps), len(spans)]
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


def orders_in_windows(spark: SparkSession, orders: DataFrame, windows=DEFAULT_EVENING_WINDOWS,
                      time_col: str = "create_date") -> DataFrame:
    """Done orders whose time (as stored, UTC) falls in any window; each order once.

    Windows are merged, so an order is in one at most. A few spans around them
    filter the scan; then orders meet the windows of their own day, which
    keeps the join an equality join for any number of windows.
    """
    spans, t = merge_windows(windows), F.col(time_col)
    near = F.lit(False)
    for span in _scan_spans(spans) if spans else []:
        near = near | in_range(t, span)
    done = distinct_copies(orders.where((F.col("state") == "done") & near).select("id", time_col, "amount_total"))
    days = spark.createDataFrame(spans, "_start timestamp, _end timestamp").withColumn(
        "_day", F.explode(F.sequence(F.to_date("_start"), F.to_date("_end"))))
    inside = (F.to_date(t) == F.col("_day")) & (t >= F.col("_start")) & (t < F.col("_end"))
    return done.join(days, inside, "left_semi")


def evening_sales_summary(spark: SparkSession, orders: DataFrame, windows=DEFAULT_EVENING_WINDOWS) -> DataFrame:
    """Count, total, exact median and mean of done orders created within the windows."""
    sel = mark_median_rows(orders_in_windows(spark, orders, windows), "amount_total", "id")
    return sel.agg(
        F.count(F.lit(1)).alias("orders"), F.bround(F.sum("amount_total"), 2).alias("total"),
        F.bround(median_of_marked("amount_total"), 2).alias("median"),
        F.bround(F.avg("amount_total"), 2).alias("mean"))


WEEKDAYS_FR = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")
MONTHS_FR = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre",
             "novembre", "décembre")
NARROW_NBSP = " "


def french_number(x: Column, decimals: int) -> Column:
    """Half-even rounded number with U+202F thousands and a decimal comma."""
    text = F.format_number(F.bround(x, decimals), decimals)
    return F.translate(text, ",.", NARROW_NBSP + ",")


def french_report_labels(daily: DataFrame) -> DataFrame:
    """French labels for daily KPI rows: weekday, date, euros and percentage."""
    weekday = F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS_FR]), F.weekday("day") + F.lit(1))
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS_FR]), F.month("day"))
    return daily.select(
        "day",
        F.concat_ws(" ", weekday, F.dayofmonth("day").cast("string"), month, F.year("day").cast("string"))
        .alias("day_label"),
        F.when(F.col("revenue").isNotNull(), F.concat(french_number(F.col("revenue"), 2), F.lit(" €")))
        .alias("revenue_label"),
        F.when(F.col("basket").isNotNull(), F.concat(french_number(F.col("basket"), 2), F.lit(" €")))
        .alias("basket_label"),
        F.when(F.col("revenue_ratio").isNotNull(),
               F.concat(french_number(F.col("revenue_ratio") * 100, 0), F.lit(" %"))).alias("revenue_ratio_label"))


def hourly_sales_profile(orders: DataFrame, first_day, last_day, tz: str = SHOP_TZ) -> DataFrame:
    """Revenue and orders by local weekday (1 Monday .. 7 Sunday) and hour."""
    sales = _sales(orders, local_day_bounds(first_day, last_day, tz))
    local = local_time(F.col("date_order"), tz)
    agg = (sales.groupBy((F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_total").alias("revenue"),
                F.count_distinct(F.to_date(local)).alias("days")))
    return agg.withColumn("avg_revenue", F.col("revenue") / F.col("days"))


def member_purchase_summary(orders: DataFrame, members: DataFrame, as_of_day, tz: str = SHOP_TZ) -> DataFrame:
    """Recency, frequency and spend of every buying member up to a local day."""
    d = as_date(as_of_day)
    hi = local_day_bounds(d, d, tz)[1]
    sales = _sales(orders.where(F.col("date_order") < F.lit(hi))).where(F.col("partner").isNotNull())
    day = local_date(F.col("date_order"), tz)
    per = sales.groupBy(F.col("partner").alias("member_id")).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("orders"),
        F.sum("amount_total").alias("revenue"))
    names = members.select(F.col("id").alias("member_id"), "name")
    return per.join(names, "member_id", "left").select(
        "member_id", "name", "first_day", "last_day", "orders", "revenue",
        F.datediff(F.lit(d), F.col("last_day")).alias("days_since_last"),
        (F.col("revenue") / F.col("orders")).alias("basket"))


def member_cohort_retention(orders: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Share of each first-purchase cohort buying again k months later."""
    sales = _sales(orders).where(F.col("partner").isNotNull())
    active = sales.select("partner", local_month(F.col("date_order"), tz).alias("month")).distinct()
    cohorts = active.groupBy("partner").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(cohorts, "partner")
           .select("cohort", F.months_between("month", "cohort").cast("int").alias("offset"))
           .groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active")))
    return per.join(sizes, "cohort").select("cohort", "offset", "cohort_size", "active",
                                            (F.col("active") / F.col("cohort_size")).alias("share"))


def approx_daily_buyers(orders: DataFrame, tz: str = SHOP_TZ, lg_nom_entries: int = 14) -> DataFrame:
    """Member orders and estimated distinct buyers per local day, from mergeable theta sketches.

    A theta sketch is exact until it holds 2**lg_nom_entries ids and then keeps
    a relative standard error of about 1/sqrt(2**lg) (0.8 % at 14).
    """
    sales = _sales(orders).where(F.col("partner").isNotNull())
    return (sales.groupBy(local_date(F.col("date_order"), tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("partner", lg_nom_entries)).alias("buyers_estimate")))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_basket_quantiles(orders: DataFrame, tz: str = SHOP_TZ, accuracy: int = 10000) -> DataFrame:
    """Approximate order-total percentiles per local month (rank error at most n / accuracy)."""
    sales = _sales(orders)
    q = F.percentile_approx("amount_total", list(QUANTILES), accuracy)
    agg = sales.groupBy(local_month(F.col("date_order"), tz).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("amount_total").alias("mean"), q.alias("_q"))
    return agg.select("month", "orders", "mean",
                      *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)])


def months_to_refresh(orders: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Sale months holding orders that arrived in a later month, so their loaded facts are stale."""
    sales = _sales(orders)
    sale_m = local_month(F.col("date_order"), tz)
    late = sales.where(local_month(F.col("create_date"), tz) > sale_m)
    return late.groupBy(sale_m.alias("month")).agg(
        F.count(F.lit(1)).alias("late_orders"), F.sum("amount_total").alias("late_amount"),
        F.max("create_date").alias("last_arrival"))


def sampled_order_audit(orders: DataFrame, lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of counted orders with the totals of their listed lines.

    A sample of up to ``BROADCAST_ORDERS`` is sent to the lines, which then need no shuffle.
    """
    chosen = materialize(counted_orders(orders.where(uniform_from_id(F.col("id"), seed) < F.lit(float(fraction))),
                                        columns=("id", "date_order", "amount_total", "lines")))
    listing = chosen.select("id", "lines")
    if chosen.count() <= BROADCAST_ORDERS:
        listing = F.broadcast(listing)
    totals = (listed_lines(listing, lines.select("id", "price_subtotal_incl"), order_cols=())
              .groupBy("pos_order_id")
              .agg(F.sum("price_subtotal_incl").alias("total"), F.count("price_subtotal_incl").alias("found")))
    return (chosen.join(totals, chosen.id == totals.pos_order_id, "left")
            .select("id", "date_order", "amount_total", F.coalesce("total", F.lit(0.0)).alias("lines_total"),
                    F.coalesce("found", F.lit(0)).alias("lines_found")))


# --- registered runs over a folder of extracts --------------------------------------------------

def run_daily_sales_yoy(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales_yoy(spark, RawTables(spark, root).raw("till_orders"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_monthly_sales_yoy(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_yoy(spark, RawTables(spark, root).raw("till_orders"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_monthly_sales_grid(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_grid(spark, RawTables(spark, root).raw("till_orders"), [2023, 2024, 2025], range(1, 13))


def run_evening_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return evening_sales_summary(spark, RawTables(spark, root).raw("till_orders"))


def run_french_report_labels(spark: SparkSession, root: str) -> DataFrame:
    return french_report_labels(run_daily_sales_yoy(spark, root))


def run_hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sales_profile(RawTables(spark, root).raw("till_orders"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def run_member_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return member_purchase_summary(t.raw("till_orders"), t.raw("members"), HISTORY_LAST_DAY)


def run_member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return member_cohort_retention(RawTables(spark, root).raw("till_orders"))


def run_approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_buyers(RawTables(spark, root).raw("till_orders"))


def run_approx_basket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_basket_quantiles(RawTables(spark, root).raw("till_orders"))


def run_months_to_refresh(spark: SparkSession, root: str) -> DataFrame:
    return months_to_refresh(RawTables(spark, root).raw("till_orders"))


def run_sampled_order_audit(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return sampled_order_audit(t.raw("till_orders"), t.raw("till_lines"))


# --- reference SQL (DuckDB) over the raw tables, with the parameters of the runs above -----------

_SALES_CTE = """s AS (SELECT DISTINCT ON (id) id, date_order, create_date, partner_id.id AS partner, amount_total
       FROM till_orders WHERE state IN ('done', 'paid', 'invoiced'))"""
_LOCAL_DAY = "CAST(timezone('Europe/Paris', date_order) AS DATE)"
_LOCAL_MONTH = "CAST(date_trunc('month', timezone('Europe/Paris', date_order)) AS DATE)"


def _compare_sql(cur: str, prev: str) -> str:
    parts = []
    for k in KPIS:
        c, p = f"{cur}.{k}", f"{prev}.{k}"
        parts.append(f"CASE WHEN {p} IS NULL OR {p} = 0 THEN NULL ELSE CAST({c} AS DOUBLE) / {p} END AS {k}_ratio")
        parts.append(f"CASE WHEN {p} IS NULL THEN NULL WHEN {c} > {p} THEN 'up' WHEN {c} < {p} THEN 'down' "
                     f"WHEN {c} = {p} THEN 'stable' END AS {k}_trend")
    return ",\n  ".join(parts)


DAILY_SALES_YOY_SQL = f"""
WITH {_SALES_CTE},
k AS (SELECT {_LOCAL_DAY} AS day, sum(amount_total) AS revenue, count(*) AS orders,
             count(DISTINCT partner) AS buyers, sum(amount_total) / count(*) AS basket FROM s GROUP BY 1),
d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(x)
      WHERE dayofweek(x) <> 0),
c AS (SELECT d.day, coalesce(k.revenue, 0) AS revenue, coalesce(k.orders, 0) AS orders,
             coalesce(k.buyers, 0) AS buyers, k.basket, d.day - 364 AS prev_day FROM d LEFT JOIN k ON k.day = d.day)
SELECT c.day, c.revenue, c.orders, c.buyers, c.basket, c.prev_day, p.revenue AS prev_revenue,
  p.orders AS prev_orders, p.buyers AS prev_buyers, p.basket AS prev_basket, false AS prev_holiday,
  {_compare_sql('c', 'p')}
FROM c LEFT JOIN k p ON p.day = c.prev_day
"""

MONTHLY_SALES_YOY_SQL = f"""
WITH {_SALES_CTE},
k AS (SELECT {_LOCAL_MONTH} AS month, sum(amount_total) AS revenue, count(*) AS orders,
             count(DISTINCT partner) AS buyers, sum(amount_total) / count(*) AS basket FROM s GROUP BY 1),
m AS (SELECT CAST(x AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(x)),
c AS (SELECT m.month, coalesce(k.revenue, 0) AS revenue, coalesce(k.orders, 0) AS orders,
             coalesce(k.buyers, 0) AS buyers, k.basket, CAST(m.month - INTERVAL 1 YEAR AS DATE) AS prev_month
      FROM m LEFT JOIN k ON k.month = m.month)
SELECT c.month, c.revenue, c.orders, c.buyers, c.basket, c.prev_month, p.revenue AS prev_revenue,
  p.orders AS prev_orders, p.buyers AS prev_buyers, p.basket AS prev_basket,
  {_compare_sql('c', 'p')}
FROM c LEFT JOIN k p ON p.month = c.prev_month
"""

MONTHLY_SALES_GRID_SQL = f"""
WITH {_SALES_CTE},
k AS (SELECT year(timezone('Europe/Paris', date_order)) AS year, month(timezone('Europe/Paris', date_order)) AS month,
             sum(amount_total) AS revenue, count(*) AS orders, count(DISTINCT partner) AS buyers FROM s GROUP BY 1, 2),
g AS (SELECT y AS year, m AS month FROM range(2023, 2026) a(y), range(1, 13) b(m))
SELECT g.year, g.month, coalesce(k.revenue, 0) AS revenue, coalesce(k.orders, 0) AS orders,
  coalesce(k.buyers, 0) AS buyers, CASE WHEN k.orders > 0 THEN k.revenue / k.orders END AS basket
FROM g LEFT JOIN k ON k.year = g.year AND k.month = g.month
"""

EVENING_SALES_SUMMARY_SQL = """
WITH w(ws, we, inc) AS (VALUES
  (TIMESTAMPTZ '2023-11-04 16:00:00+00', TIMESTAMPTZ '2023-11-04 22:00:00+00', false),
  (TIMESTAMPTZ '2023-11-25 16:00:00+00', TIMESTAMPTZ '2023-11-25 22:00:00+00', true),
  (TIMESTAMPTZ '2023-12-02 16:00:00+00', TIMESTAMPTZ '2023-12-02 22:00:00+00', true),
  (TIMESTAMPTZ '2023-12-09 16:00:00+00', TIMESTAMPTZ '2023-12-09 22:00:00+00', true),
  (TIMESTAMPTZ '2023-12-16 16:00:00+00', TIMESTAMPTZ '2023-12-16 22:00:00+00', true),
  (TIMESTAMPTZ '2023-12-23 16:00:00+00', TIMESTAMPTZ '2023-12-23 22:00:00+00', true),
  (TIMESTAMPTZ '2023-12-30 16:00:00+00', TIMESTAMPTZ '2023-12-30 22:00:00+00', true)),
o AS (SELECT DISTINCT ON (id) id, create_date, amount_total FROM till_orders WHERE state = 'done'),
sel AS (SELECT * FROM o WHERE EXISTS (SELECT 1 FROM w WHERE o.create_date >= ws
        AND (o.create_date < we OR (inc AND o.create_date = we))))
SELECT count(*) AS orders, round_even(sum(amount_total), 2) AS total,
  round_even(median(amount_total), 2) AS median, round_even(avg(amount_total), 2) AS mean FROM sel
"""

HOURLY_SALES_PROFILE_SQL = f"""
WITH {_SALES_CTE}
SELECT isodow(timezone('Europe/Paris', date_order)) AS weekday, hour(timezone('Europe/Paris', date_order)) AS hour,
  count(*) AS orders, sum(amount_total) AS revenue, count(DISTINCT {_LOCAL_DAY}) AS days,
  sum(amount_total) / count(DISTINCT {_LOCAL_DAY}) AS avg_revenue
FROM s WHERE date_order >= TIMESTAMPTZ '2022-12-31 23:00:00+00' AND date_order < TIMESTAMPTZ '2025-12-31 23:00:00+00'
GROUP BY 1, 2
"""

MEMBER_PURCHASE_SUMMARY_SQL = f"""
WITH {_SALES_CTE}
SELECT s.partner AS member_id, m.name, min({_LOCAL_DAY}) AS first_day, max({_LOCAL_DAY}) AS last_day,
  count(*) AS orders, sum(amount_total) AS revenue,
  CAST(DATE '2025-12-31' - max({_LOCAL_DAY}) AS INTEGER) AS days_since_last, sum(amount_total) / count(*) AS basket
FROM s LEFT JOIN members m ON m.id = s.partner
WHERE s.partner IS NOT NULL AND date_order < TIMESTAMPTZ '2025-12-31 23:00:00+00'
GROUP BY s.partner, m.name
"""

MEMBER_COHORT_RETENTION_SQL = f"""
WITH {_SALES_CTE},
a AS (SELECT DISTINCT partner, {_LOCAL_MONTH} AS month FROM s WHERE partner IS NOT NULL),
c AS (SELECT partner, min(month) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS "offset", z.cohort_size,
  count(*) AS active, count(*) / z.cohort_size AS share
FROM a JOIN c USING (partner) JOIN z USING (cohort) GROUP BY 1, 2, 3
"""

APPROX_DAILY_BUYERS_SQL = f"""
WITH {_SALES_CTE}
SELECT {_LOCAL_DAY} AS day, count(*) AS orders, count(DISTINCT partner) AS buyers_estimate
FROM s WHERE partner IS NOT NULL GROUP BY 1
"""

MONTHS_TO_REFRESH_SQL = f"""
WITH {_SALES_CTE}
SELECT {_LOCAL_MONTH} AS month, count(*) AS late_orders, sum(amount_total) AS late_amount,
  max(create_date) AS last_arrival
FROM s WHERE date_trunc('month', timezone('Europe/Paris', create_date)) > date_trunc('month', timezone('Europe/Paris', date_order))
GROUP BY 1
"""


def run_median_basket(spark: SparkSession, root: str) -> DataFrame:
    return median_basket(spark, RawTables(spark, root).raw("till_orders"))


MEDIAN_BASKET_SQL = """
WITH s AS (SELECT DISTINCT id, CAST(date_order AT TIME ZONE 'Europe/Paris' AS DATE) AS day, amount_total
  FROM till_orders WHERE state IN ('done', 'paid', 'invoiced')),
m AS (SELECT 'day' AS kind, day AS period, round(median(amount_total), 3) AS m FROM s GROUP BY 2
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', day) AS DATE), round(median(amount_total), 3) FROM s GROUP BY 2),
n AS (SELECT *, CASE WHEN kind = 'day' THEN CAST(period - INTERVAL 364 DAY AS DATE)
    ELSE CAST(period - INTERVAL 1 YEAR AS DATE) END AS prev_period
  FROM m WHERE kind = 'month' OR dayofweek(period) <> 0)
SELECT n.kind, n.period, n.m AS median_total, n.prev_period, p.m AS prev_median, n.m / nullif(p.m, 0) AS ratio,
  CASE WHEN n.m > p.m THEN 'up' WHEN n.m < p.m THEN 'down' WHEN n.m = p.m THEN 'stable' END AS trend
FROM n LEFT JOIN m p ON p.kind = n.kind AND p.period = n.prev_period
"""
