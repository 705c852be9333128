"""Group documents whose word shingles are much alike, by an exact grouped prefix join.

Two sets that are similar enough share one of their rarest shingles: of ``n``
shingles, the ``n - ceil(t * n) + 1`` rarest (the prefix) hold one of any partner.
1. Shingles are counted over all documents in ranges of their hashes. Those of a
   single document can't link anything; a document with a prefix full of them is done.
2. Documents with identical sets, so with identical prefixes and sizes, become one group.
3. Groups that share a prefix shingle and whose sizes and places leave room for enough
   common shingles are candidates. Each is first compared with one central group, which
   joins large families without listing their pairs; then what is still apart under a
   shingle is compared in full.
4. Links are verified on the whole sets, and groups expand to their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.llm.words import SPACED, column_words, mix, shingles
from panier.operators.graph import connected_components
from panier.session import materialize

#: Shingles are known by 48 bits of their hash.
_KEY_BYTES = 6
_COUNTED = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("sizes", pa.binary()), ("held", pa.binary()),
                      ("keys", pa.binary())])
_SHARED = _COUNTED.append(pa.field("counts", pa.binary()))
_CHOSEN = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("prefix", pa.list_(pa.int64()))])


def _pack(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // _KEY_BYTES, 8), dtype=np.uint8)
    wide[:, :_KEY_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, _KEY_BYTES)
    return wide.view("<u8").ravel().astype(np.uint64)


def _by_range(parts: int, size: int):
    """Distinct shingles of documents, dealt out by ranges of their hashes.

    A row has the documents (as differences), their set sizes, how many shingles each
    has in the range, and these. Rows with a negative part tell the sizes alone.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            if not len(docs):
                continue
            words = column_words(batch.column(1), SPACED)
            sets = [np.unique(shingles(words.hashes[a:b], size)) for a, b in zip(words.bounds, words.bounds[1:])]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            keys, rows = np.concatenate(sets), np.repeat(np.arange(len(docs)), sizes)
            part = ((keys >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
            order = np.argsort(part.astype(np.uint32), kind="stable")
            keys, rows, bounds = keys[order], rows[order], np.searchsorted(part[order], np.arange(parts + 1))
            out = [(-1 - int(docs[0] % parts), docs, sizes, np.zeros(0, np.int64), keys[:0])]
            for k in range(parts):
                a, b = bounds[k], bounds[k + 1]
                if a < b:
                    own, held = np.unique(rows[a:b], return_counts=True)
                    out.append((k, docs[own], sizes[own], held, keys[a:b]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, *_ in out], pa.int32()),
                 pa.array([np.diff(d, prepend=0).astype("<i8").tobytes() for _, d, *_ in out], pa.binary()),
                 pa.array([s.astype("<u4").tobytes() for _, _, s, *_ in out], pa.binary()),
                 pa.array([h.astype("<u4").tobytes() for *_, h, _ in out], pa.binary()),
                 pa.array([_pack(x) for *_, x in out], pa.binary())], schema=_COUNTED)
    return deal


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """The integers of all rows of a binary column."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype=kind)


def _shared_only(parts: int):
    """Shingles of one range that several documents have, with the number of these, dealt out by document."""
    def choose(table: pa.Table) -> pa.Table:
        docs = np.concatenate([np.cumsum(np.frombuffer(x, dtype="<i8")) for x in table["docs"].to_pylist()])
        sizes, held = _joined(table, "sizes", "<u4"), _joined(table, "held", "<u4")
        keys, counts = _unpack(b"".join(table["keys"].to_pylist())), np.zeros(0, dtype="<u4")
        if table["part"][0].as_py() < 0:
            held = np.zeros(len(docs), dtype="<u4")
        else:
            ordered = np.sort(keys)
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            times = np.diff(np.append(starts, len(ordered)))
            several, times = ordered[starts[times > 1]], times[times > 1]
            if not len(several):
                return _SHARED.empty_table()
            at = np.minimum(np.searchsorted(several, keys), len(several) - 1)
            shared = several[at] == keys
            held = np.bincount(np.repeat(np.arange(len(docs)), held)[shared], minlength=len(docs))
            keys, counts = keys[shared], times[at[shared]].astype("<u4")
            some = held > 0
            docs, sizes, held = docs[some], sizes[some], held[some].astype("<u4")
        part = (mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order, by_key = np.argsort(part, kind="stable"), np.argsort(np.repeat(part, held), kind="stable")
        docs, sizes, held, keys, counts = docs[order], sizes[order], held[order], keys[by_key], counts[by_key]
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        ends = np.concatenate([[0], np.cumsum(held, dtype=np.int64)])[bounds]
        out = [(k, np.diff(docs[a:b], prepend=0).astype("<i8").tobytes(), sizes[a:b].tobytes(), held[a:b].tobytes(),
                _pack(keys[c:d]), counts[c:d].tobytes())
               for k, (a, b, c, d) in enumerate(zip(bounds, bounds[1:], ends, ends[1:])) if a < b]
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _SHARED)], schema=_SHARED)
    return choose


def _prefixes(similarity: int):
    """For each document its shared shingles and, of these, the ones in its prefix; null if it can't have a partner."""
    def choose(table: pa.Table) -> pa.Table:
        docs = np.concatenate([np.cumsum(np.frombuffer(x, dtype="<i8")) for x in table["docs"].to_pylist()])
        ids, row = np.unique(docs, return_inverse=True)
        sizes = np.zeros(len(ids), dtype=np.int64)
        np.maximum.at(sizes, row, _joined(table, "sizes", "<u4"))
        rows = np.repeat(row, _joined(table, "held", "<u4"))
        keys, counts = _unpack(b"".join(table["keys"].to_pylist())), _joined(table, "counts", "<u4")
        order = np.lexsort((keys, rows))
        rows, keys, counts = rows[order], keys[order], counts[order]
        fresh = np.ones(len(keys), dtype=bool)  # rows that share an id bring the same shingles again
        fresh[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
        rows, keys, counts = rows[fresh], keys[fresh], counts[fresh]
        bounds, sets, prefixes = np.searchsorted(rows, np.arange(len(ids) + 1)).tolist(), [], []
        for n, a, b in zip(sizes.tolist(), bounds, bounds[1:]):
            prefix = n - -(-similarity * n // 100) + 1 - (n - (b - a))
            possible = prefix > 0 and a < b
            sets.append(_pack(keys[a:b]) if possible else None)
            prefixes.append(keys[a:b][np.lexsort((keys[a:b], counts[a:b]))[:prefix]].astype(np.int64) if possible else None)
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip((ids, sizes, sets, prefixes), _CHOSEN)], schema=_CHOSEN)
    return choose


def _common(a: Column, b: Column) -> Column:
    """Number of shingles that two sets share."""
    @F.arrow_udf("long")
    def count(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(_unpack(x), _unpack(y), assume_unique=True))
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())
    return count(a, b)


def _can_link(a: str, b: str, similarity: int) -> Column:
    """Whether the postings ``a`` and ``b`` of one shingle leave room for enough common shingles.

    If it is the rarest that the sets share, all common shingles stand from here on in both.
    """
    col = lambda side, name: F.col(f"{side}.{name}")
    room = F.least(col(a, "n") - col(a, "place"), col(b, "n") - col(b, "place"))
    return room * (100 + similarity) >= similarity * (col(a, "n") + col(b, "n"))


def _with_first(postings: DataFrame, similarity: int) -> DataFrame:
    """One pair (src, dst) at most for each set: with the most ordinary set that it shares a prefix shingle with.

    The original of a family of changed copies has the fewest shingles of its own, so it is this set for all of them.
    """
    entry = F.struct("alone", "id", "n", "place", "label")
    first = materialize(postings.groupBy("key").agg(F.min(entry).alias("first"), F.count("*").alias("held"))
                        .where("held > 1").select("key", "first"))
    met = postings.select("key", entry.alias("own")).join(first, "key")
    met = met.where((F.col("own.label") != F.col("first.label")) & _can_link("own", "first", similarity))
    return met.groupBy(F.col("own.id").alias("dst")).agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("src"), "dst")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (src, dst) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("src"), F.col("n").alias("n1"), F.col("keys").alias("k1"))
    right = sets.select(F.col("id").alias("dst"), F.col("n").alias("n2"), F.col("keys").alias("k2"))
    both = pairs.join(left, "src").join(right, "dst").withColumn("common", _common(F.col("k1"), F.col("k2")))
    return both.where(100 * F.col("common") >= similarity * (F.col("n1") + F.col("n2") - F.col("common"))).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, similarity: int = 75, size: int = 5, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Shingle count and component of every document: (id, n_shingles, component_id).

    Words stand between white space, A-Z in lower case; shingles are the distinct
    runs of ``size`` words, or all words of a shorter text. Documents link if
    their sets' Jaccard similarity is at least ``similarity`` percent. The
    component is the smallest id that links lead to. Null and empty texts have no shingles and no
    links; rows with a null id are left out; rows that share an id must be copies and give one row.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    packed = "part int, docs binary, sizes binary, held binary, keys binary"
    shared = texts.mapInArrow(_by_range(parts, size), packed).groupBy("part").applyInArrow(
        _shared_only(parts), f"{packed}, counts binary")
    chosen = materialize(shared.groupBy("part").applyInArrow(_prefixes(similarity), "doc long, n long, keys binary, prefix array<long>"))

    # Only a set without shingles of its own can have copies.
    linked = chosen.where(F.col("keys").isNotNull())
    whole = F.octet_length("keys") == _KEY_BYTES * F.col("n")
    members = linked.select("doc", F.when(whole, F.sha2("keys", 256)).otherwise(F.col("doc").cast("string")).alias("copy"))
    groups = materialize(members.groupBy("copy").agg(F.min("doc").alias("id")))
    copies = materialize(members.join(groups, "copy").select("doc", "id"))
    sets = linked.withColumnRenamed("doc", "id").join(groups.select("id"), "id", "left_semi")
    sets = materialize(sets)
    shared_by_set = (F.octet_length("keys") / _KEY_BYTES).cast("long")
    postings = materialize(sets.select("id", "n", (F.col("n") - shared_by_set).alias("alone"), F.posexplode("prefix"))
                           .select("id", "n", "alone", (F.col("alone") + F.col("pos")).alias("place"), F.col("col").alias("key")))

    links, labels, apart = None, sets.select("id", F.col("id").alias("label")), postings.withColumn("label", F.col("id"))
    for last in (False, False, True):
        if last:
            a, b = apart.alias("a"), apart.alias("b")
            pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.label") < F.col("b.label"))
                           & _can_link("a", "b", similarity)).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct()
        else:
            pairs = _with_first(apart, similarity)
        found = materialize(_verified(pairs, sets, similarity))
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links, sets.select("id"))
        if not last:  # shingles whose sets are all linked by now need no further look
            labelled = postings.join(labels, "id")
            mixed = materialize(labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                                .where("low < high").select("key"))
            apart = materialize(labelled.join(mixed, "key", "left_semi"))
    grouped = copies.join(labels, "id").select("doc", "label")
    return chosen.join(grouped, "doc", "left").select(
        F.col("doc").alias("id"), F.col("n").alias("n_shingles"), F.coalesce("label", "doc").alias("component_id"))


def run_ngram_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
