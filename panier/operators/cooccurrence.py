"""Exact counts of item pairs held together by groups, safe for huge groups.

Counting, for every pair of items (a, b), how many groups hold both is
usually written as a self-join of the group table, or as an explosion of each
group into all its pairs. Either way a group of s items emits s(s-1)/2 rows,
so a single group holding a large share of all rows makes the job quadratic
in the data. Here groups are split by their number of items:

* a group with at most ``small_limit`` items (fewer when the tiles below
  are cheaper) emits its pairs directly through an equi-join on the group;
  a group emits at most ``small_limit * (small_limit - 1) / 2`` rows, so
  this part grows linearly with the input;
* the pairs of larger groups are counted as a product of 0/1 matrices
  (groups x items)^T (groups x items), cut into tiles. Items are hashed into
  ``blocks`` of about ``block_width`` items; tile (I, J), I <= J, receives
  the rows of blocks I and J only, split further by a hash of the group into
  chunks, and a pandas task joins the two blocks' rows on the group with
  numpy and adds the pairs into a dense count matrix of the two blocks'
  items. A large group reaches any task with at most the items of two
  blocks, so the memory of a task is bounded by the block width and its
  work by the pairs that really occur, never by the size of one group; a
  group holding most items is spread over all tiles.

Items held by fewer than ``min_count`` groups cannot be part of a pair held by
``min_count`` groups, so they are dropped first. The partial counts of both
parts are added per pair in one partially aggregated group-by, and pairs below
the minimum are dropped after the sum. Nothing is sampled or capped: every
group and every item takes part in the count. The number of tasks follows the
number of pairs, and the pairs of small groups are first added up within parts
of the groups, so a pair held by most groups is spread over several tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panier.operators.spreading import part_of, spread
from panier.session import materialize


# Pairs expanded at once inside a tile task (bounds its memory; one group of a tile
# adds at most about block_width squared).
_BATCH_PAIRS = 4_000_000
_PAIR_SCHEMA = "item_a long, item_b long, n long"


def _small_group_pairs(rows: DataFrame, n_groups: int, n_pairs: int) -> DataFrame:
    """Partial counts of the ``n_pairs`` pairs a < b of small groups (an equi-join on the group)."""
    dealt = spread(rows, "_g", rows=n_pairs)
    a = dealt.select("_g", F.col("_i").alias("item_a"))
    b = dealt.select("_g", F.col("_i").alias("item_b"))
    pairs = (a.join(b, "_g").where(F.col("item_a") < F.col("item_b"))
             .select(part_of("_g", n_groups).alias("_p"), "item_a", "item_b"))
    keys = ("_p", "item_a", "item_b")
    return spread(pairs, *keys, rows=n_pairs).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).drop("_p")


def _tile_counter(batch_pairs: int):
    """Pandas function counting the pairs of one (tile, chunk) group of rows.

    The rows of the tile's two blocks are joined on the group inside the task
    (a sparse 0/1 matrix product) and the pairs are added into a dense count
    matrix of the two blocks' items. Groups are taken in batches of about
    ``batch_pairs`` pairs, so memory stays bounded by the block width.
    """

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        ti, tj = int(pdf["_ti"].iat[0]), int(pdf["_tj"].iat[0])
        _, gidx = np.unique(pdf["_g"].to_numpy(), return_inverse=True)
        items = pdf["_i"].to_numpy(dtype=np.int64)
        blocks = pdf["_b"].to_numpy()
        left, right = blocks == ti, blocks == tj
        items_l, col_l = np.unique(items[left], return_inverse=True)
        items_r, col_r = np.unique(items[right], return_inverse=True)
        g_l, g_r = gidx[left], gidx[right]
        ol, orr = np.argsort(g_l, kind="stable"), np.argsort(g_r, kind="stable")
        g_l, col_l, g_r, col_r = g_l[ol], col_l[ol], g_r[orr], col_r[orr]
        n_groups = int(gidx.max()) + 1
        cnt_r = np.bincount(g_r, minlength=n_groups)
        first_r = np.cumsum(cnt_r) - cnt_r
        work = np.cumsum(np.bincount(g_l, minlength=n_groups) * cnt_r)
        width = len(items_r)
        acc = np.zeros(len(items_l) * width, dtype=np.int64)
        cuts = np.unique(np.searchsorted(work, np.arange(batch_pairs, work[-1] + batch_pairs, batch_pairs)) + 1)
        lo_g = 0
        for hi_g in np.minimum(cuts, n_groups):
            lo, hi = np.searchsorted(g_l, [lo_g, hi_g])
            lo_g = hi_g
            if lo == hi:
                continue
            grp, col = g_l[lo:hi], col_l[lo:hi]
            reps = cnt_r[grp]
            if not reps.sum():
                continue
            x = np.repeat(col, reps)
            offset = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
            y = col_r[np.repeat(first_r[grp], reps) + offset]
            if ti == tj:
                keep = x < y
                x, y = x[keep], y[keep]
            acc += np.bincount(x * width + y, minlength=acc.size)
        nz = np.nonzero(acc)[0]
        ia, ib = items_l[nz // width], items_r[nz % width]
        return pd.DataFrame({"item_a": np.minimum(ia, ib), "item_b": np.maximum(ia, ib), "n": acc[nz]})

    return count


def _large_group_pairs(rows: DataFrame, n_rows: int, blocks: int, rows_per_task: int) -> DataFrame:
    """Partial pair counts of large groups, one pandas task per tile and chunk."""
    # A row is copied to every tile of its block; a tile holds about 2/(blocks+1) of all rows.
    per_tile = 2.0 * n_rows / (blocks + 1)
    chunks = max(1, math.ceil(per_tile / rows_per_task))
    blk = F.pmod(F.xxhash64(F.col("_i")), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    copies = (rows.select("_g", "_i", blk.alias("_b"))
              .select("_g", "_i", "_b", other.alias("_o"))
              .select("_g", "_i", "_b", F.least("_b", "_o").alias("_ti"), F.greatest("_b", "_o").alias("_tj"),
                      F.pmod(F.xxhash64(F.col("_g"), F.lit(7)), F.lit(chunks)).alias("_c")))
    copies = spread(copies, "_ti", "_tj", "_c", rows=n_rows * blocks)
    return copies.groupBy("_ti", "_tj", "_c").applyInPandas(_tile_counter(_BATCH_PAIRS), _PAIR_SCHEMA)


def pair_counts(members: DataFrame, group_col: str, item_col: str, min_count: int = 1, small_limit: int = 32,
                block_width: int = 2048, rows_per_task: int = 2_000_000) -> DataFrame:
    """Pairs ``item_a < item_b`` held together by at least ``min_count`` groups.

    ``members`` holds one row per (group, item) membership; repeats and NULLs
    are ignored. Items must be integers. Returns ``item_a``, ``item_b`` and
    ``groups``, the number of groups holding both.

    A group of s items listed pair by pair sends about (s - 1) / 2 rows per
    membership through the shuffle; through the tiles a membership is copied
    once per item block. Groups are listed only when that is cheaper, and
    never above ``small_limit`` items; the result is the same either way.
    """
    m = max(int(min_count), 1)
    rows = members.select(F.col(group_col).alias("_g"), F.col(item_col).cast("long").alias("_i")).where(
        F.col("_g").isNotNull() & F.col("_i").isNotNull())
    rows = spread(rows, "_g", "_i").distinct()
    if m > 1:
        held = rows.groupBy("_i").agg(F.count(F.lit(1)).alias("_h")).where(F.col("_h") >= m).select("_i")
        rows = rows.join(held, "_i", "left_semi")
    sizes = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_s"))
    tagged = materialize(rows.join(sizes, "_g").select("_g", "_i", "_s"))
    limit = max(int(small_limit), 0)
    items = tagged.agg(F.approx_count_distinct("_i")).first()[0] or 0
    blocks = max(1, math.ceil(items / block_width))
    listed = min(limit, 2 * blocks + 1)
    small, pairs = F.col("_s") <= listed, (F.col("_s") - 1) / 2
    listed_groups, listed_pairs, large_rows, large_pairs = (math.ceil(n or 0) for n in tagged.agg(
        F.sum(F.when(small, 1 / F.col("_s"))), F.sum(F.when(small, pairs)), F.count(F.when(~small, 1)), F.sum(F.when(~small, pairs))).first())
    counts = _small_group_pairs(tagged.where(small), listed_groups, listed_pairs)
    if large_rows:
        counts = counts.unionByName(_large_group_pairs(tagged.where(~small).select("_g", "_i"), large_rows, blocks,
                                                       rows_per_task))
    return (spread(counts, "item_a", "item_b", rows=listed_pairs + min(large_pairs, items * items))
            .groupBy("item_a", "item_b").agg(F.sum("n").alias("groups"))
            .where(F.col("groups") >= m))
