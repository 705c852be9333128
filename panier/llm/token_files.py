"""Token id files: documents encoded by a tokenizer, packed by a grammar and readable from any position.

Documents are sorted by id and their ids written in blocks of about a million.
Re-Pair packs a block: pairs of neighbouring symbols that occur often become new
symbols (rules), over and over, until that hardly shortens the block. Each rule
keeps the number of ids it stands for, so a range of ids is found and decoded
without unpacking the rest. All symbols of a block fit in 16 bits.

A file set is a Parquet folder with one row per block: ``shard``, ``first`` (ids
of the shard before the block), ``doc_ids``, ``ends`` (where each document's ids
end in the block), ``rules`` (pairs of symbols), ``lengths`` (ids per rule) and
``symbols``. Integers are little-endian.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.session import scratch_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1_000_000
SYMBOLS = 1 << 16
BLOCK_SCHEMA = ("shard int, first long, doc_ids array<long>, ends array<long>, base int, rules binary, lengths binary, "
                "symbols binary")

# The tokenizer drops white space and never joins over it, so words are encoded
# one by one and kept. These separators are white space to Python alone, and
# lower case of these letters depends on their place or takes two characters.
_SPECIAL = "\x1c\x1d\x1e\x1fΣİ"
_SIGNS = ".,;:!?#%&*"
_CACHED_WORDS = 500_000
_CACHED_LENGTH = 40


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else the next from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordIds(dict):
    """Maps lower-case words to their ids as 16-bit integers, and keeps the short ones."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def pack_letters(self, word: str) -> bytes:
        """As ``pack``, for a word of composed lower-case letters: the tokenizer leaves it whole, so its model will do."""
        if not word.isascii():
            word = "".join(map(self.letters.__getitem__, word.encode()))
        return b"".join([t.id.to_bytes(2, "little") for t in self.tokenize(word)])

    def pack(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) < "\u0250"):
            ids = self.pack_letters(word)
        elif (letters := word.rstrip(_SIGNS)).isalpha():  # the tokenizer parts letters from signs
            ids = self[letters] + self[word[len(letters):]]
        else:
            ids = self.pack(word)
        if len(word) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _SPECIAL):
            return self.pack(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _frequent_pairs(pairs: np.ndarray, free: int, min_count: int) -> np.ndarray:
    """The pairs that occur ``min_count`` times at least, most frequent first; as many as there are free symbols."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero(counts >= min_count)
    return ordered[starts[often[np.argsort(-counts[often], kind="stable")[:free]]]]


def compress(ids: np.ndarray, base: int, min_count: int = 16, min_gain: float = 0.04) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids below ``base`` into (rules, symbols); rule k is symbol ``base + k`` and stands for two symbols.

    Each round replaces all frequent pairs at once; where two overlap, the more
    frequent one wins. Rounds go on while one shortens the sequence by ``min_gain``.
    """
    symbols, rules = ids.astype(np.uint16), [np.zeros((0, 2), dtype=np.uint16)]
    slot = lambda pair: (pair * np.uint32(0x9E3779B1)) >> np.uint32(14)
    made = 0
    while len(symbols) > 1 and base + made < SYMBOLS:
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        frequent = _frequent_pairs(pairs, SYMBOLS - base - made, min_count)
        if not len(frequent):
            break
        # A table by hash finds each position's pair; of two pairs in one slot the more frequent stays.
        table, place = np.zeros(1 << 18, dtype=np.uint32), np.zeros(1 << 18, dtype=np.int32)
        back = frequent[::-1]
        table[slot(back)] = back
        place[slot(back)] = np.arange(1, len(back) + 1)
        at = slot(pairs)
        rank = np.where(table[at] == pairs, place[at], 0)
        before, after = np.concatenate([[0], rank[:-1]]), np.concatenate([rank[1:], [0]])
        chosen = np.flatnonzero((rank > before) & (rank >= after))
        if not len(chosen):
            break
        uses = np.bincount(rank[chosen], minlength=len(back) + 1) > 0
        used, name = back[uses[1:]], np.cumsum(uses) - 1
        rules.append(np.stack([used >> np.uint32(16), used & np.uint32(0xFFFF)], axis=1).astype(np.uint16))
        symbols = symbols.copy()
        symbols[chosen] = base + made + name[rank[chosen]]
        made += len(used)
        keep = np.ones(len(symbols), dtype=bool)
        keep[chosen + 1] = False
        symbols = symbols[keep]
        if len(chosen) < min_gain * (len(symbols) + len(chosen)):
            break
    return np.concatenate(rules), symbols


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    size = lambda symbol: 1 if symbol < base else lengths[symbol - base]
    for a, b in rules.tolist():
        lengths.append(size(a) + size(b))
    return np.array(lengths, dtype=np.uint32)


def decode_range(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, base: int, start: int, stop: int) -> np.ndarray:
    """Ids from ``start`` to ``stop`` of a block; only the symbols that cover them are unpacked."""
    sizes = np.ones(SYMBOLS, dtype=np.int64)
    sizes[base:base + len(lengths)] = lengths
    ends = np.cumsum(sizes[symbols])
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    part, skipped = symbols[low:high], start - (ends[low - 1] if low else 0)
    while len(packed := np.flatnonzero(part >= base)):
        width = np.ones(len(part), dtype=np.int64)
        width[packed] = 2
        at = np.cumsum(width) - width
        wide = np.repeat(part, width)
        pair = rules[part[packed].astype(np.int64) - base]
        wide[at[packed]], wide[at[packed] + 1] = pair[:, 0], pair[:, 1]
        part = wide
    return part[skipped:skipped + stop - start]


def _block(shard: int, first: int, docs: list[int | None], rows: list[bytes], base: int) -> dict:
    rules, symbols = compress(np.frombuffer(b"".join(rows), dtype="<u2"), base)
    return {"shard": shard, "first": first, "doc_ids": docs, "ends": (np.cumsum([len(r) for r in rows]) // 2).tolist(),
            "base": base, "rules": rules.astype("<u2").tobytes(), "lengths": rule_lengths(rules, base).astype("<u4").tobytes(),
            "symbols": symbols.astype("<u2").tobytes()}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to the folder ``path`` in ascending id order.

    Null and empty texts consist of the end id alone. Null ids come first; rows
    that share an id are all written. ``path`` must be readable by every machine.
    """
    schema = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("base", pa.int32()), ("rules", pa.binary()),
                        ("lengths", pa.binary()), ("symbols", pa.binary())])
    end = np.array([end_id], dtype="<u2").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = _word_ids(vocabulary), TaskContext.get().partitionId()
        base = words.tokenizer.get_vocab_size()
        first, held, ids, rows = 0, 0, [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(words.encode(text.as_py() or "") + end)
                ids.append(doc)
                held += len(rows[-1]) // 2
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block(shard, first, ids, rows, base)], schema)
                    first, held, ids, rows = first + held, 0, [], []
        if rows:
            yield pa.RecordBatch.from_pylist([_block(shard, first, ids, rows, base)], schema)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    (ordered.repartitionByRange("doc").sortWithinPartitions("doc").mapInArrow(pack, BLOCK_SCHEMA)
     .write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: (doc_id, start, ids).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n"))  # one row per file
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                rules = np.frombuffer(block["rules"], dtype="<u2").reshape(-1, 2)
                lengths, symbols = (np.frombuffer(block[k], dtype=t) for k, t in (("lengths", "<u4"), ("symbols", "<u2")))
                ends = np.array([0, *block["ends"]], dtype=np.int64)
                ids = decode_range(rules, lengths, symbols, block["base"], 0, int(ends[-1])).astype("<u4").tobytes()
                documents = pa.array([ids[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())
                starts = pa.array(ends[:-1] + block["first"] + block["before"])
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), starts, documents],
                                                 ["doc_id", "start", "ids"])
    return blocks.join(before, "shard").mapInArrow(unpack, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, then read them back: position, count and checksum per document."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
