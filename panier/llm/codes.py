"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits and indexed by each. If two codes differ
in fewer than ``m * (r + 1)`` bits, one of their ``m`` segments differs in at most
``r``. So the search looks up segments at distance 0, then 1, and so on, and a query is
finished once its k-th verified distance is below that bound.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.session import materialize

SEGMENT_BITS = 16


def sign_code(vector: Column, dims: int) -> Column:
    """One bit for each of ``dims`` values, set where the value is above 0, as segments of 16 bits (array of int)."""
    bit = lambda i: F.when(F.get(vector, F.lit(i)) > 0, 1 << (i % SEGMENT_BITS)).otherwise(0)
    return F.array(*(sum((bit(i) for i in range(a + 1, min(a + SEGMENT_BITS, dims))), bit(a))
                     for a in range(0, dims, SEGMENT_BITS)))


def hamming_distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two codes."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _segments(codes: DataFrame, name: str) -> DataFrame:
    return codes.select(F.col("code").alias(name), F.posexplode("code").alias("segment", "value"))


def _best(rows: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    return rows.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_codes(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for each row of ``queries``, both (id, code) with codes of one length.

    Returns (id, neighbor_id, distance, rank); a row is not its own neighbour,
    ties go to the smaller id, and rows that share an id count once. Rows with a
    null id or code are left out. If the index has fewer other rows, all are returned.
    """
    keep = k + 1  # one may be the query itself
    known = index.where(F.col("id").isNotNull() & F.col("code").isNotNull()).dropDuplicates(["id"])
    # Of equal codes, only the first ids can be among the nearest.
    copies = Window.partitionBy("code").orderBy("id")
    members = materialize(known.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= keep).select("id", "code"))
    segments = materialize(_segments(members.select("code").distinct(), "code"))
    asked = materialize(queries.where(F.col("id").isNotNull() & F.col("code").isNotNull()).dropDuplicates(["id"]).select("id", "code"))
    pending = materialize(asked.select("code").distinct())
    first, everything = pending.first(), members.count()
    m, done, found = (len(first.code) if first else 0), None, None
    for radius in range(SEGMENT_BITS + 1):
        if pending.isEmpty():
            break
        masks = [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
        probes = _segments(pending, "query").withColumn("mask", F.explode(F.lit(masks))).select(
            "query", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
        met = probes.join(segments, ["segment", "value"]).select("query", "code").distinct()
        rows = met.join(members, "code").select("query", "id", hamming_distance(F.col("query"), F.col("code")).alias("distance"))
        if found is not None:
            rows = rows.unionByName(found).distinct()
        found = materialize(_best(rows, keep).select("query", "id", "distance"))
        covered = m * (radius + 1)
        state = found.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("worst"))
        nearest_known = (F.col("n") >= keep) & (F.col("worst") < covered)
        sure = state.where(nearest_known | (F.col("n") == everything)).select("query")
        if radius == SEGMENT_BITS:
            sure = pending.select(F.col("code").alias("query"))
        sure = materialize(sure)
        finished = found.join(sure, "query", "left_semi")
        done = finished if done is None else done.unionByName(finished)
        pending = materialize(pending.join(sure.withColumnRenamed("query", "code"), "code", "left_anti"))
        found = found.join(sure, "query", "left_anti")
    if done is None:
        return asked.select("id", F.col("id").alias("neighbor_id"), F.lit(0).alias("distance"), F.lit(0).alias("rank")).limit(0)
    own = asked.withColumnRenamed("id", "asked").join(done.withColumnRenamed("query", "code"), "code").where("asked <> id")
    order = Window.partitionBy("asked").orderBy("distance", "id")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("asked").alias("id"), F.col("id").alias("neighbor_id"), "distance", "rank")


def run_hamming_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by sign code of every vector whose id is divisible by 100, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codes = vectors.where(F.col("embedding").isNotNull()).select(F.col("vec_id").alias("id"),
                                                                 sign_code(F.col("embedding"), max(dims, 1)).alias("code"))
    return nearest_codes(codes.where(F.col("id") % 100 == 0), codes, 10).withColumnRenamed("id", "vec_id")
