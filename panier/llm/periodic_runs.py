"""Find stretches of text that repeat themselves with a fixed period, and leave one period of each.

Words are read in order, and a diagonal stands for a lag: it grows by one with
each word that equals the word so many places earlier. Diagonals are sparse: a
lag only becomes active where the last words stood before, and a diagonal that ends
long enough is a run. One word can have a great many earlier
occurrences, so periods are searched in classes: for periods up to k words, the
place where the same k words last stood gives the one lag that can belong to a
run. That keeps every text, even one word repeated throughout, at n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 21
_RUNS = pa.struct([("n_words", pa.int64()),
                   ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                   ("collapsed", pa.large_string())])


def find_runs(words: np.ndarray, min_length: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Maximal runs of a sequence of word numbers as rows (start, length, smallest period), by start and period.

    A run has at least ``min_length`` words and ``min_repeats`` (3 or more) times its period.
    """
    if min_repeats < 3:
        raise ValueError("a run needs three periods at least")
    found, size = [], 1
    at, names = np.arange(len(words)), words  # where ``size`` words end that may stand elsewhere too, and their number
    while len(at):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[1:][again]] = (at[order[1:]] - at[order[:-1]])[again]
        lag[(lag > size) | (2 * lag <= size)] = 0  # longer and shorter periods have their own class
        grows = (lag[1:] == lag[:-1]) & (np.diff(at) == 1)
        first = np.flatnonzero((lag > 0) & np.concatenate([[True], ~grows]))
        last = np.flatnonzero((lag > 0) & np.concatenate([~grows, [True]]))
        start = at[first] - size + 1 - lag[first]
        found.append(np.stack([start, at[last] + 1 - start, lag[first]], axis=1))

        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        rank = np.zeros(len(at), dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(~again)])
        at, rank = at[repeated], rank[repeated]
        before = np.searchsorted(at, at - size)
        whole = np.flatnonzero(at[before] == at - size) if len(at) else at
        names = rank[before[whole]] * (len(words) + 1) + rank[whole]
        at, size = at[whole], 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Numbers for the words of several texts: equal words of one text share one, different texts share none."""
    numbers, used = [], 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words)) + used)
        used += len(seen)
    return np.concatenate(numbers)


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with what follows the first period of a run left out."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of texts in blocks of about two megabytes."""
    block, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        block.append(data.split())  # bytes part at the space and the controls from tab to carriage return only
        size += len(data)
        if size >= _BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def periodic_runs(text: Column, min_length: int = 24, min_repeats: int = 3) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` for each text.

    Words stand between ASCII white space and count from 0. ``runs`` lists
    (start, length, period) of every stretch with a smallest period that repeats at least
    ``min_repeats`` times over ``min_length`` words and that neither neighbouring
    word continues. ``collapsed`` has the words that no run repeats,
    joined by single spaces. Null and empty texts have no words, no runs and an
    empty collapsed text. Rows are independent, so repeated rows get equal results.
    """
    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for block in _blocks(texts):
            bounds = np.cumsum([0, *map(len, block)])
            runs = find_runs(_numbered(block), min_length, min_repeats)
            of_text = np.searchsorted(runs[:, 0], bounds)
            for i, words in enumerate(block):
                own = runs[of_text[i]:of_text[i + 1]] - [bounds[i], 0, 0]
                rows = [tuple(r) for r in own.tolist()]
                out.append({"n_words": len(words), "collapsed": _collapse(words, rows).decode(),
                            "runs": [{"start": s, "length": n, "period": p} for s, n, p in rows]})
        return pa.array(out, _RUNS)
    return search(text)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; ties go to
    the smaller start, then the smaller period. Without runs its columns are null.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), periodic_runs(F.col(text_col)).alias("r")).select("doc_id", "r.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
