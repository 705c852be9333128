"""As-of join: for each probe, the latest history value at or before its time.

Probes and history rows are unioned and scanned in time order per key. A
single hot key (one product holding a third of all rows) would put all its
rows into one window partition, so the scan is split by key *and* time
bucket: each (key, bucket) is scanned on its own, and a probe whose bucket
holds no earlier history row takes the last value of the previous buckets.
Those carry-in values come from a table with one row per (key, bucket),
scanned per key; its size is bounded by keys × buckets, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, unit: str) -> Column:
    return F.date_trunc(unit, ts)


def as_of_join(probes: DataFrame, history: DataFrame, keys: Sequence[str], probe_time: str, hist_time: str,
               value_col: str, hist_id: str, default=None, bucket_unit: str = "day",
               out_col: str | None = None) -> DataFrame:
    """Add to each probe the ``value_col`` of the latest history row with time <= probe time.

    Among history rows at the same time the one with the highest ``hist_id``
    wins; history rows without a value are passed over. Probes without any earlier history row get ``default``.
    """
    out_col = out_col or value_col
    keys = list(keys)
    history = history.where(F.col(value_col).isNotNull())
    vtype = history.schema[value_col].dataType
    p_rows = probes.select("*", F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
                           F.lit(None).cast("long").alias("_hid"), F.lit(None).cast(vtype).alias("_v"))
    h_rows = history.select(*keys, F.col(hist_time).alias("_t"), F.lit(0).alias("_kind"),
                            F.col(hist_id).cast("long").alias("_hid"), F.col(value_col).alias("_v"))
    # Probe rows carry all their columns through the scan, so nothing has to be joined back.
    both = p_rows.unionByName(h_rows, allowMissingColumns=True).withColumn("_b", _bucket(F.col("_t"), bucket_unit))

    order = [F.col("_t"), F.col("_kind"), F.col("_hid")]
    local_w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_local", F.last(F.when(F.col("_kind") == 0, F.col("_v")), ignorenulls=True)
                              .over(local_w))

    last_per_bucket = (h_rows.withColumn("_b", _bucket(F.col("_t"), bucket_unit))
                       .groupBy(*keys, "_b").agg(F.max_by("_v", F.struct("_t", "_hid")).alias("_bv")))
    # Within a bucket the probe marker sorts before that bucket's own history value.
    carry_w = Window.partitionBy(*keys).orderBy("_b", "_ord").rowsBetween(Window.unboundedPreceding, -1)
    probe_buckets = p_rows.select(*keys, _bucket(F.col("_t"), bucket_unit).alias("_b")).distinct()
    carry = (probe_buckets.withColumn("_ord", F.lit(0))
             .unionByName(last_per_bucket.withColumn("_ord", F.lit(1)), allowMissingColumns=True)
             .withColumn("_carry", F.last("_bv", ignorenulls=True).over(carry_w))
             .where(F.col("_ord") == 0).select(*keys, "_b", "_carry"))

    return scanned.where(F.col("_kind") == 1).join(carry, [*keys, "_b"], "left").select(
        *probes.columns, F.coalesce("_local", "_carry", F.lit(default).cast(vtype)).alias(out_col))
