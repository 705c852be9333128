"""Drop lines that many documents repeat, keeping each in one document.

Lines are exploded, normalised and hashed; documents are counted per hash; the
lines over the threshold go and the rest of each text is put together again in
order. Only long lines are hashed and only hashes are shuffled to be counted.
"""

from __future__ import annotations

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.session import materialize

BLANKS = b" \t\n\x0b\x0c\r"


def line_fingerprint(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key has fewer than ``min_chars`` characters.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    if len(line) < min_chars:
        return None
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def _fingerprints(min_chars: int):
    @F.pandas_udf("array<binary>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({line_fingerprint(x, min_chars) for x in t.encode().split(b"\n")} - {None}))
    return distinct


def _without(min_chars: int):
    @F.pandas_udf("text string, n_dropped long")
    def drop(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost, strict=True):
            if keys is None:
                rows.append((None, 0))
                continue
            gone, lines = set(keys), text.encode().split(b"\n")
            kept = [x for x in lines if line_fingerprint(x, min_chars) not in gone]
            rows.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_dropped"])
    return drop


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with repeated lines taken out of their text, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and that at least
    ``min_docs`` documents hold stays only in the document with the largest id.
    Texts without such lines come back unchanged. A null text counts as one
    empty line and becomes empty; rows that share an id count as one document;
    rows with a null id lose nothing and count nowhere. ``n_lines`` (before
    dropping) and ``n_dropped`` replace input columns of these names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = materialize(docs.where(F.col(id_col).isNotNull())
                       .select(F.col(id_col).alias("doc"), F.explode(_fingerprints(min_chars)(text)).alias("key")))
    repeated = materialize(held.distinct().groupBy("key").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
                           .where(F.col("docs") >= min_docs).select("key", "keeper"))
    losses = (held.join(repeated, "key").where(F.col("doc") != F.col("keeper"))
              .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("key").alias("__lost")))

    out = docs.join(losses, F.col(id_col) == F.col("__doc"), "left")
    lost = F.col("__lost").isNotNull()
    out = out.withColumn("__left", _without(min_chars)(F.when(lost, text), F.col("__lost")))
    new = {text_col: F.when(lost, F.col("__left.text")).otherwise(text),
           "n_lines": (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
           "n_dropped": F.col("__left.n_dropped")}
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return out.select(*(new.get(c, F.col(c)).alias(c) for c in columns))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
