"""Shuffles into as many partitions as their rows need.

Spark cuts every shuffle of a session into the same number of partitions, so
on growing tables each task sorts and hashes more rows. Here the number of
partitions follows the number of rows, and a task's memory stays the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` shuffled by ``keys`` so that a task gets about ``ROWS_PER_TASK`` rows; unchanged when it has no more in all.

    Joins and groupings on the keys reuse the partitions. ``rows`` saves counting. As
    equal keys share a task, reduce frequent ones first, within parts (:func:`deal`).
    """
    rows = df.count() if rows is None else rows
    if rows <= ROWS_PER_TASK:
        return df
    return df.repartition(_tasks(df, rows), *keys)


def deal(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with the number of a ``part`` for each value of ``key``; a task gets exactly one part.

    Groupings on ``part`` and more columns reuse the partitions. Hashing the numbers of the parts
    instead would send several to one task and none to others. With no more than
    ``ROWS_PER_TASK`` rows in all there is one part, and no shuffle.
    """
    if rows <= ROWS_PER_TASK:
        return df.withColumn("part", F.lit(0))
    parts = _tasks(df, rows)
    return df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).repartitionById(parts, "part")


def _tasks(df: DataFrame, rows: int) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def part_of(key: str, rows: int) -> Column:
    """Column dealing the values of ``key`` to one part for every ``ROWS_PER_TASK`` rows."""
    return F.pmod(F.xxhash64(key), F.lit(math.ceil(max(rows, 1) / ROWS_PER_TASK)))
