"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every byte prefix of a piece of text exactly one token can be the last one
of the prefix's encoding. Storing it for each prefix encodes a piece in one
pass from left to right, whatever its length; more bytes can be appended without
starting again, and after an edit only the prefixes near it are worked out anew.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table

#: How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# No piece holds white space after other characters, so a text may be cut before
# white space first. These runs repeat more often than texts do and are cached.
_RUNS = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
_OTHER_SPACE = "\x0b\x0c\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SIGNS = ".,;:!?#%&*"
_CACHED_RUNS = 500_000
_CACHED_LENGTH = 48


class _Neighbours(dict):
    """For two token ids, packed in one integer: whether they can stand side by side in an encoding."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: int) -> bool:
        before, token = (self.encoder.token_bytes[i] for i in divmod(pair, 1 << 32))
        if len(self) > 500_000:
            self.clear()
        self[pair] = fit = self.encoder.merge(before + token) == [before, token]
        return fit


class PrefixEncoder:
    """Encodes single pieces (no splitting) with the ranks of a vocabulary.

    ``last`` lists hold, for each prefix of the piece, the id of its last token,
    or None where it isn't known yet; the first entry, for the empty prefix, is -1.
    """

    #: Pieces of up to so many bytes are solved from their end, which skips most prefixes.
    SHORT = 64

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        #: Tokens that merging can make.
        self.made = {token: rank for token, rank in ranks.items() if self.merge(token) == [token]}
        self.longest = max(map(len, self.made))
        self.reach = [0] * 256  # by last byte, the length of the longest token
        for token in self.made:
            self.reach[token[-1]] = max(self.reach[token[-1]], len(token))
        self.neighbours = _Neighbours(self)

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the adjacent parts with the lowest rank until none can be joined. For short data."""
        parts, get, none = [data[i:i + 1] for i in range(len(data))], self.ranks.get, len(self.ranks)
        joined = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (best := min(joined)) < none:
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = get(parts[i] + parts[i + 1], none)
        return parts

    def last_token(self, data: bytes, end: int, last: list[int | None]) -> int:
        """The last token of the encoding of ``data[:end]``; stores it and those of the prefixes it needs."""
        get, neighbours = self.made.get, self.neighbours
        for start in range(max(0, end - self.reach[data[end - 1]]), end):
            token = get(data[start:end])
            if token is None:
                continue
            if start:
                before = last[start]
                if before is None:
                    before = self.last_token(data, start, last)
                if not neighbours[before << 32 | token]:
                    continue
            last[end] = token
            return token
        raise ValueError("the vocabulary lacks a single byte")

    def extend(self, data: bytes, last: list[int | None]) -> None:
        """Store the last tokens of the prefixes of ``data`` that ``last``, of an earlier part of it, is too short for."""
        for end in range(len(last), len(data) + 1):
            last.append(None)
            self.last_token(data, end, last)

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` by ``new``; prefixes beyond the edit are reused once they agree again.

        A prefix's last token depends on the last tokens and bytes of the
        longest token's length before it. When so many in a row are as before,
        the rest is too. ``last`` must be complete, as from ``extend``.
        """
        changed, moved = data[:start] + new + data[stop:], start + len(new) - stop
        fresh, same = last[:start + 1], 0
        while len(fresh) <= len(changed) and same < 2 * self.longest:
            at = len(fresh)
            self.extend(changed[:at], fresh)
            same = same + 1 if at - moved > stop and fresh[at] == last[at - moved] else 0
        return changed, fresh + last[len(fresh) - moved:]

    def tokens(self, last: list[int | None]) -> list[int]:
        """Ids of the encoding that ``last`` describes."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        last: list[int | None] = [-1]
        if len(piece) <= self.SHORT:
            last += [None] * len(piece)
            self.last_token(piece, len(piece), last)
        else:
            self.extend(piece, last)
        return self.tokens(last)


class TextEncoder(dict):
    """Maps runs of text to their ids as little-endian 32-bit integers, and keeps the short ones."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, run: str) -> bytes:
        word = run.rstrip(_SIGNS)
        if len(word) < len(run) and word[-1:].isalpha():  # a piece ends between the two
            ids = self[word] + self[run[len(word):]]
        else:
            encode = self.encoder.encode
            ids = np.array([i for piece in self.pieces(run) for i in encode(piece.encode())], dtype="<i4").tobytes()
        if len(run) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_RUNS:
                self.clear()
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        runs = self.pieces(text) if any(c in text for c in _OTHER_SPACE) else _RUNS.findall(text)
        return b"".join(map(self.__getitem__, runs))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _text_encoder(path: str) -> TextEncoder:
    return TextEncoder(PrefixEncoder(read_ranks(path)))


def _integer_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))


def decode_ids(ids: bytes, token_bytes: dict[int, bytes]) -> bytes:
    """The bytes that little-endian 32-bit token ids stand for."""
    return b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, dtype="<i4").tolist()))


def default_vocabulary(name: str = VOCABULARY) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` of the whole text and ``decoded``, the bytes they stand for.

    Null and empty texts have no ids. The new columns replace input columns of these names.
    ``vocabulary`` is a path that every machine can read.
    """
    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def code(texts: pa.Array) -> pa.Array:
        encoder = _text_encoder(vocabulary)
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        decoded = pa.array([decode_ids(row, encoder.encoder.token_bytes) for row in ids], pa.binary())
        return pa.StructArray.from_arrays([_integer_lists(ids), decoded], ["token_ids", "decoded"])
    coded = code(F.col(text_col))  # one call gives both columns, so a task needs one Python worker
    return docs.withColumns({"token_ids": coded["token_ids"], "decoded": coded["decoded"]})


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, default_vocabulary()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
