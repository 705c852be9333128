"""Exact order statistics without gathering a group into one task.

An exact median of a whole table normally sorts or buffers every value in
one task. Here every row gets its global position from
:func:`panier.operators.ranking.rank_with_running_totals` (a bucketed,
parallel ranking), and the median is the mean of the one or two rows at the
middle positions, taken inside the caller's ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panier.operators.ranking import rank_with_running_totals, value_bucket


def mark_median_rows(df: DataFrame, value_col: str, id_col: str, flag: str = "_is_middle") -> DataFrame:
    """Rows of ``df`` (NULL values dropped) with ``flag`` true on the one or two middle rows.

    The exact median is then ``avg(value) FILTER (flag)`` in the caller's own
    aggregate; ``id_col`` must be unique and only breaks ties.
    """
    vals = df.where(F.col(value_col).isNotNull()).withColumn("_one", F.lit(1))
    ranked = rank_with_running_totals(vals, value_col, id_col, ["_one"], rank_col="_pos")
    n = F.col("_one__total")
    lo = F.floor((n + F.lit(1)) / F.lit(2))
    hi = F.floor(n / F.lit(2)) + F.lit(1)
    return ranked.withColumn(flag, (F.col("_pos") == lo) | (F.col("_pos") == hi)).drop(
        "_one", "_one__running", "_one__total", "_pos")


def median_of_marked(value_col: str, flag: str = "_is_middle") -> Column:
    """Aggregate expression: the exact median over rows marked by :func:`mark_median_rows`."""
    return F.avg(F.when(F.col(flag), F.col(value_col)))


def group_medians(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of each group, the mean of the two middle values for an even count; NULL values don't count.

    Rows are first reduced to counts of distinct values. Counts per value bucket
    tell which bucket holds the middle, and only that bucket is put in
    order, so no task holds a whole group, however large. Groups with NULL
    keys are groups of their own.
    """
    group, value = F.struct(*keys).alias("_group"), F.col(value_col).cast("double").alias("_value")
    counts = (df.where(F.col(value_col).isNotNull()).select(group, value).groupBy("_group", "_value")
              .agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", value_bucket(F.col("_value"))))
    in_group = Window.partitionBy("_group")
    earlier = in_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("_group", "_bucket").agg(F.sum("_n").alias("_held")).select(
        "_group", "_bucket", "_held", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_held").over(in_group).alias("_total"))
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = buckets.where((F.col("_before") < high) & (F.col("_before") + F.col("_held") >= low)).drop("_held")
    up_to = Window.partitionBy("_group", "_bucket").orderBy("_value")
    placed = counts.join(middle, ["_group", "_bucket"]).withColumn("_last", F.col("_before") + F.sum("_n").over(up_to))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_n") < place) & (place <= F.col("_last")), F.col("_value")))

    return placed.groupBy("_group").agg(((at(low) + at(high)) / 2).alias(out_col)).select("_group.*", out_col)


def uniform_from_id(id_col: Column, seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) drawn from a row key and a seed.

    The draw depends only on the key and the seed, never on partitioning or
    row order, so re-running (or recomputing a lost partition) selects the
    same rows.
    """
    bits = F.xxhash64(F.lit(int(seed)), id_col).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))
