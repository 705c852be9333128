"""Periodic runs against a plain search over all periods, on texts that are made up for these tests."""

from __future__ import annotations

import random

from panier.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words, min_length=24, min_repeats=3):
    """Every maximal stretch for every period, with its smallest period."""
    found, n = {}, len(words)
    for period in range(1, n // min_repeats + 1):
        i = period
        while i < n:
            end = i
            while end < n and words[end] == words[end - period]:
                end += 1
            if end > i and end - i + period >= max(min_length, min_repeats * period):
                found.setdefault((i - period, end - i + period), period)
            i = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _words(rng):
    words = [rng.choice("abcdefghi"[:rng.choice([1, 2, 3, 9])]) for _ in range(rng.randrange(150))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        for i in range(max(start, period), min(len(words), start + rng.randrange(90))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a " * 500, "a b " * 12, "é x É " * 9, *(" ".join(_words(rng)) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for r in docs.select("text", periodic_runs(docs.text).alias("found")).collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = plain_runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.found.runs] == runs and r.found.n_words == len(words)
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(digests) == len(texts) and digests[0].start is None and digests[0].collapsed_sha256 == digests[1].collapsed_sha256
    assert (digests[3].start, digests[3].length, digests[3].period, digests[3].exponent_milli) == (0, 500, 1, 500_000)
    assert run_digests(docs.limit(0)).count() == 0


def test_one_word_throughout_a_long_text_stays_fast():
    import numpy as np
    assert find_runs(np.zeros(300_000, dtype=np.int64)).tolist() == [[0, 300_000, 1]]
