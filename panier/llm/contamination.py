"""Find short test items inside long documents.

Items are partitioned by their number of shingles. Each keeps its smallest
shingle hashes (a MinHash sketch), as many as its partition needs: an item can
miss so few shingles at the wanted containment that one of the sketch is
always in the document. Documents are streamed past the sketches, and items met are
verified by exact containment of their shingles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.llm.words import ALPHANUMERIC, HashSet, column_shingles, column_words, shingles

#: Items are searched for in blocks of about so many characters, which bounds what a task holds.
BLOCK_CHARS = 8_000_000
FOUND = "array<struct<item_id:long,containment:double>>"


@dataclass
class ItemSketches:
    """Sketches of the items whose shingles have ``size`` words."""

    size: int
    ids: list[int]
    sets: list[np.ndarray]
    keys: HashSet
    items_of_key: list[list[int]]


def sketch_length(n: int, containment: float) -> int:
    """How many shingles the items of a size partition keep; partitions end at powers of two."""
    largest = 1 << (n - 1).bit_length()
    return math.floor((1 - containment) * largest) + 1


def sketch_items(ids: list[int], texts: list[str | None], size: int, containment: float) -> list[ItemSketches]:
    """Sketches of all items with words; items with fewer than ``size`` words are one shingle of all their words."""
    words, by_size = column_words(pa.array(texts, pa.string()), ALPHANUMERIC), defaultdict(list)
    for i, item in enumerate(ids):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        if len(own) and item is not None:
            by_size[min(size, len(own))].append((item, np.unique(shingles(own, size))))
    out = []
    for n, items in by_size.items():
        kept = defaultdict(list)
        for k, (_, hashes) in enumerate(items):
            for h in hashes[:sketch_length(len(hashes), containment)].tolist():
                kept[h].append(k)
        keys = HashSet(np.array(list(kept), dtype=np.uint64))
        out.append(ItemSketches(n, [i for i, _ in items], [s for _, s in items], keys, [kept[h] for h in keys.hashes.tolist()]))
    return out


def _search(texts: pa.Array, sketches: list[ItemSketches], containment: float) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    words = column_words(texts, ALPHANUMERIC)
    for items in sketches:
        hashes, rows = column_shingles(words, items.size)
        places, keys = items.keys.find(hashes)
        met = defaultdict(set)
        for row, key in zip(rows[places].tolist(), keys.tolist()):
            met[row].update(items.items_of_key[key])
        for row, candidates in met.items():
            low, high = np.searchsorted(rows, [row, row + 1])
            inside = np.unique(hashes[low:high])
            for k in sorted(candidates):
                share = np.isin(items.sets[k], inside, assume_unique=True).mean()
                if share >= containment:
                    found[row].append({"item_id": items.ids[k], "containment": float(share)})
    return found


def contained_items(text: Column, sketches: list[ItemSketches], containment: float) -> Column:
    """The items of one block that each text contains."""
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        return pa.array(_search(texts, sketches, containment), kind)
    return search(text)


def with_contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.75, size: int = 5, text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``found_items``: every item of which at least ``containment`` of the shingles are in the text.

    Shingles are runs of ``size`` words of letters and digits, A-Z in lower
    case. Null or empty documents contain nothing; items without id or words are
    in no document; an item that is listed twice is found twice. ``found_items``
    replaces an input column of that name.
    """
    items = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    found = F.array().cast(FOUND)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow().to_pydict()
        found = F.concat(found, contained_items(F.col(text_col), sketch_items(block["item"], block["text"], size, containment),
                                                containment))
    return docs.withColumn("found_items", found)


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no item; options as for ``with_contained_items``."""
    return with_contained_items(docs, items, **options).where(F.size("found_items") == 0).select(*docs.columns)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item's shingles that the document holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_contained_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("found_items").alias("found")).select("doc_id", "found.item_id", "found.containment")
