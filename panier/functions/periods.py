"""Local calendar days, months and ranges over UTC instants.

Instants are stored in UTC; the shop reports on local days (Europe/Paris by
default). Range filters convert the *bounds* once on the driver, so the
predicate on the raw column stays a plain comparison that Parquet can push
down; grouping converts the column with ``convert_timezone``, which does not
depend on the session time zone. A local day runs from its midnight to the
next midnight, so a day on a clock change lasts 23 or 25 hours.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SHOP_TZ = "Europe/Paris"
UTC = dt.timezone.utc


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_month(value) -> dt.date:
    """First day of the month of a date, a datetime or ``YYYY-MM[-DD]`` text."""
    text = str(value)
    if isinstance(value, (dt.date, dt.datetime)):
        return dt.date(value.year, value.month, 1)
    year, month = text[:7].split("-")
    return dt.date(int(year), int(month), 1)


def add_months(month: dt.date, n: int) -> dt.date:
    idx = month.year * 12 + month.month - 1 + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def local_midnight_utc(day, tz: str = SHOP_TZ) -> dt.datetime:
    """The UTC instant of local midnight starting ``day``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz)).astimezone(UTC)


def local_day_bounds(first_day, last_day=None, tz: str = SHOP_TZ) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range [local midnight of first day, local midnight after last day)."""
    first = as_date(first_day)
    last = as_date(last_day) if last_day is not None else first
    return local_midnight_utc(first, tz), local_midnight_utc(last + dt.timedelta(days=1), tz)


def local_month_bounds(first_month, last_month=None, tz: str = SHOP_TZ) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range covering whole local months."""
    first = as_month(first_month)
    last = as_month(last_month) if last_month is not None else first
    return local_midnight_utc(first, tz), local_midnight_utc(add_months(last, 1), tz)


def in_range(col: Column, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    """``lo <= col < hi`` with constant bounds (pushed down to the scan)."""
    lo, hi = bounds
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def local_time(col: Column, tz: str = SHOP_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant, as a zone-less timestamp."""
    return F.convert_timezone(None, F.lit(tz), col)


def local_date(col: Column, tz: str = SHOP_TZ) -> Column:
    """Local calendar day of a UTC instant."""
    return F.to_date(local_time(col, tz))


def local_month(col: Column, tz: str = SHOP_TZ) -> Column:
    """First day of the local calendar month of a UTC instant."""
    return F.trunc(local_date(col, tz), "month")


def month_spine(spark: SparkSession, first_month, last_month, name: str = "month"):
    """One row per month from ``first_month`` to ``last_month`` inclusive."""
    first, last = as_month(first_month), as_month(last_month)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias(name))


def day_spine(spark: SparkSession, first_day, last_day, name: str = "day"):
    """One row per calendar day from ``first_day`` to ``last_day`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first_day)), F.lit(as_date(last_day)))).alias(name))


def months_touched(start_day, end_day) -> tuple[dt.date, dt.date]:
    """First and last month of the whole months a day range touches."""
    return as_month(as_date(start_day)), as_month(as_date(end_day))
