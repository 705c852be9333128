"""Pairs of sets that share much, where most items may be common to many sets.

Sets are ordered by size and cut into blocks, and a task compares two blocks. Short
bit patterns of the sets rule out most pairs; the items of the others are compared. Time
grows with the square of the number of sets, with a small factor; a task's memory stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from panier.session import materialize

SETS_PER_BLOCK = 16_384
_WORDS = 3  # 64 bits each; up to 255 differing bits fit a byte
_PAIRS_PER_BATCH = 200_000
_SLACK = 1e-9  # a bound that is met exactly must not fail by rounding


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b, similarity) of every pair ``id_a < id_b`` with a Jaccard similarity of at least ``threshold``.

    ``sets`` has ``id``, each once, and ``items``, an array without repeats or
    NULLs. Empty sets are similar to none. ``threshold`` is above 0.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and is 1 at most")
    sized = sets.select("id", "items", F.size("items").alias("size")).where("size > 0")
    n = max(1, math.ceil(sized.count() / SETS_PER_BLOCK))
    blocks = materialize(sized.repartitionByRange(n, "size", "id").withColumn("block", F.spark_partition_id()))

    sizes = blocks.groupBy("block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    tiles = sizes.select(F.col("block").alias("small"), "most").join(
        sizes.select(F.col("block").alias("large"), "least"),
        (F.col("small") <= F.col("large")) & (F.col("most") >= threshold * F.col("least") - _SLACK))
    members = tiles.select("small", "large", F.explode(F.array_distinct(F.array("small", "large"))).alias("block"))
    found = (blocks.join(F.broadcast(members), "block").repartition(n * (n + 1), "small", "large")
             .groupBy("small", "large").applyInArrow(_comparison(threshold), StructType().add("one", sets.schema["id"].dataType)
                                                     .add("other", sets.schema["id"].dataType).add("similarity", DoubleType())))
    return found.select(F.least("one", "other").alias("id_a"), F.greatest("one", "other").alias("id_b"), "similarity")


def _comparison(threshold: float):
    """Arrow function listing the similar pairs between two blocks, or within one."""
    apart = (1 - threshold) / (1 + threshold)  # similar sets differ in at most this share of their summed sizes

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        ids, block = rows["id"].combine_chunks(), rows["block"].to_numpy()
        size = rows["size"].to_numpy().astype(np.int64)
        start = np.cumsum(size) - size
        items = pa.chunked_array([c.flatten() for c in rows["items"].chunks]).combine_chunks().dictionary_encode()
        codes, held = items.indices.to_numpy(), np.zeros(len(items.dictionary), bool)
        bits = np.zeros((_WORDS, len(size)), np.uint64)
        np.bitwise_or.at(bits, (codes // 64 % _WORDS, np.repeat(np.arange(len(size)), size)),
                         np.uint64(1) << (codes % 64).astype(np.uint64))

        order = np.argsort(size, kind="stable")
        small, large = (order[block[order] == k.as_py()] for k in key)
        size_l, start_l, bits_l = size[large], start[large], np.ascontiguousarray(bits[:, large])
        room = (apart * size_l + 1).astype(np.int32)
        first = np.searchsorted(size_l, threshold * size[small] - _SLACK)
        last = np.searchsorted(size_l, size[small] / threshold + _SLACK, side="right")
        if key[0] == key[1]:
            first = np.maximum(first, np.arange(1, len(small) + 1))

        def batch():
            one, other, similarity = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([ids.take(pa.array(one)), ids.take(pa.array(other)), pa.array(similarity)],
                                              names=["one", "other", "similarity"])

        found, pairs = [], 0
        for row, lo, hi in zip(small, first, last):
            if lo >= hi:
                continue
            differ = sum(np.bitwise_count(bits_l[w, lo:hi] ^ bits[w, row]) for w in range(_WORDS))
            near = lo + np.flatnonzero(differ <= room[lo:hi] + int(apart * size[row] + 1))
            if not len(near):
                continue
            own, sizes = codes[start[row]:start[row] + size[row]], size_l[near]
            begin = np.cumsum(sizes) - sizes
            held[own] = True
            shared = np.add.reduceat(held[codes[np.arange(sizes.sum()) + np.repeat(start_l[near] - begin, sizes)]], begin,
                                     dtype=np.int64)
            held[own] = False
            similarity = shared / (size[row] + sizes - shared)
            keep = similarity >= threshold
            found.append((np.full(keep.sum(), row), large[near[keep]], similarity[keep]))
            pairs += len(found[-1][0])
            if pairs >= _PAIRS_PER_BATCH:
                yield batch()
                found, pairs = [], 0
        if pairs:
            yield batch()

    return compare
