"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned over all vectors in whole numbers, so sums from any number of
tasks give the same entries. The nearest entry is found in a geometric access
tree: split points keep the range of their distances to each subtree,
and by the triangle inequality one distance to a split point rules out whole
subtrees. Only strictly farther ones go, with bounds rounded to the safe side, and
what is left is compared in whole numbers, so ties go to the smaller entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.session import materialize

#: Squared distances of larger components could overflow 64 bits.
_LARGEST = 1 << 26
_SAFE = 1e-9
_ARITY = 4


def _squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    gap = points - entry
    return np.einsum("ij,ij->i", gap, gap)


@dataclass
class SplitNode:
    """Split points of a set of entries and, for each, a subtree of the entries nearest to it.

    ``low`` and ``high`` [i, j] bound the distances between split point i and the entries of subtree j.
    """

    splits: list[int]
    subtrees: list[SplitNode | None]
    low: np.ndarray
    high: np.ndarray


class EntryTree:
    """Nearest entries of a codebook, exact and with ties to the smaller entry number."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._build(np.arange(len(entries)))

    def _build(self, members: np.ndarray) -> SplitNode | None:
        if not len(members):
            return None
        splits, gaps = [0], [_squares(self.entries[members], self.entries[members[0]])]
        while len(splits) < min(_ARITY, len(members)):  # the entry farthest from all split points so far
            nearest = np.min(gaps, axis=0)
            nearest[splits] = -1
            splits.append(int(np.argmax(nearest)))
            gaps.append(_squares(self.entries[members], self.entries[members[splits[-1]]]))
        far, rest = np.sqrt(np.array(gaps, dtype=np.float64)), np.setdiff1d(np.arange(len(members)), splits)
        home = np.argmin(far[:, rest], axis=0)
        low, high = np.zeros((len(splits), len(splits))), np.zeros((len(splits), len(splits)))
        for j in range(len(splits)):
            own = far[:, rest[home == j]]
            if own.size:
                low[:, j], high[:, j] = own.min(axis=1) * (1 - _SAFE), own.max(axis=1) * (1 + _SAFE)
        return SplitNode(members[splits].tolist(), [self._build(members[rest[home == j]]) for j in range(len(splits))], low, high)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each point."""
        best, entry = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), dtype=np.int64)
        self._visit(self.root, points, np.arange(len(points)), best, entry)
        return entry, best

    def _visit(self, node: SplitNode | None, points: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        if node is None or not len(rows):
            return
        far = np.empty((len(rows), len(node.splits)))
        for i, split in enumerate(node.splits):
            square = _squares(points[rows], self.entries[split])
            closer = (square < best[rows]) | ((square == best[rows]) & (split < entry[rows]))
            best[rows[closer]], entry[rows[closer]] = square[closer], split
            far[:, i] = np.sqrt(square)
        for j, subtree in enumerate(node.subtrees):
            if subtree is not None:
                least = np.maximum(node.low[:, j] - far * (1 + _SAFE), far * (1 - _SAFE) - node.high[:, j]).max(axis=1)
                self._visit(subtree, points, rows[least <= np.sqrt(best[rows]) * (1 + _SAFE)], best, entry)


def whole_numbers(vector: Column, scale: int = 4096) -> Column:
    """Components times ``scale``, rounded down; null if the vector is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _parts(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors of one length as an array of (part, vector, component)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(flat) and max(-int(flat.min()), int(flat.max())) > _LARGEST:
        raise ValueError(f"components are beyond {_LARGEST} once scaled; use a smaller scale")
    return flat.reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)


def _part_sums(codebooks: list[np.ndarray]):
    """Function over Arrow batches: for each entry in use, the number of its parts and their sum, one row per component."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(c) for c in codebooks]
        total = np.zeros((len(codebooks), *codebooks[0].shape), dtype=np.int64)
        count = np.zeros(total.shape[:2], dtype=np.int64)
        for batch in batches:
            for p, points in enumerate(_parts(batch.column(0), len(codebooks))):
                entry, _ = trees[p].nearest(points)
                np.add.at(total[p], entry, points)
                count[p] += np.bincount(entry, minlength=count.shape[1])
        part, entry, place = np.nonzero(np.repeat(count[:, :, None], total.shape[2], axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(place), pa.array(total[part, entry, place]),
                                          pa.array(count[part, entry])], ["part", "entry", "place", "total", "n"])
    return sums


def fit_codebooks(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> list[np.ndarray]:
    """Codebooks (entry by component) for the parts of ``vectors``, rows of (id, vector) with whole numbers of one length.

    They start from the vectors with the smallest ids. Each round
    moves every entry to the mean of the parts nearest to it, rounded down;
    entries without parts stay. Only the codebooks and their sums reach the
    driver. Without vectors there are no codebooks.
    """
    first = vectors.where(F.col("id").isNotNull()).orderBy("id", "vector").limit(n_entries).toArrow()["vector"]
    if not len(first):
        return []
    codebooks = list(_parts(first, n_parts).copy())
    for _ in range(rounds if codebooks[0].size else 0):
        parts = vectors.select("vector").mapInArrow(_part_sums(codebooks), "part long, entry long, place long, total long, n long")
        for r in parts.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            codebooks[r.part][r.entry, r.place] = r.total // r.n
    return codebooks


def vector_code(vector: Column, codebooks: list[np.ndarray]) -> Column:
    """Struct of ``code`` (one byte for each part) and ``error`` (sum of squared distances to the entries)."""
    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        codes, error = np.zeros((len(vectors), len(codebooks)), dtype=np.uint8), np.zeros(len(vectors), dtype=np.int64)
        if len(vectors):
            for p, points in enumerate(_parts(vectors, len(codebooks))):
                codes[:, p], squares = EntryTree(codebooks[p]).nearest(points)
                error += squares
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["code", "error"])
    return encode(vector)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_parts: int = 8,
                     n_entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows of ``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    Left out are vectors that are null, hold a null or non-finite component, or
    have fewer components than the longest. Repeated rows count and
    are coded each; a null id is coded but starts no entry. At most 256
    entries fit a code. The length of vectors must be a multiple of ``n_parts``.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    kept = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"),
                          F.struct(*others).alias("row")).where("vector is not null")
    kept = materialize(kept)
    size = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    if size % n_parts:
        raise ValueError(f"vectors of {size} components can't be cut into {n_parts} equal parts")
    kept = kept.where(F.size("vector") == size)
    codebooks = fit_codebooks(kept.select("id", "vector"), n_parts, n_entries, rounds) if size else []
    if not codebooks:
        return kept.select("row.*", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")).limit(0), []
    return kept.select("row.*", vector_code(F.col("vector"), codebooks).alias("coded")).select(*others, "coded.*"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimals joined by commas, by part, entry and place."""
    return sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, with the summed error of its label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = materialize(coded)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
