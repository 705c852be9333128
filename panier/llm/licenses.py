"""Find licence texts and notices in documents.

A generalised suffix automaton holds every run of words of the licence texts.
Reading a document through it tells, at each word, the longest run ending there
that some licence has too (matching statistics). Long runs are chained in order
into spans of a licence text; a span that covers most of the text is a find, so
small changes don't hide it. Short phrases are found at all their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.llm.words import ALPHANUMERIC, HashSet, column_words, shingles

#: (label, phrase)
DEFAULT_PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
_SPAN = "struct<label:string,start:long,end:long,coverage:double>"
SCAN = f"struct<n_words:long,phrases:array<struct<label:string,start:long>>,spans:array<{_SPAN}>>"


#: Texts from this many words on are looked for by longer runs, as short ones of theirs are in any document.
LONG_TEXT, LONG_RUN = 500, 8


def read_license_texts(folder: str | Path = Path(__file__).parent / "license_texts") -> list[tuple[str, str]]:
    """(label, text) of each paragraph of each file, and of each file in the folder ``whole``; the file's name is the label."""
    notices = [(path.stem, text) for path in sorted(Path(folder).glob("*.txt"))
               for text in path.read_text(encoding="utf-8").split("\n\n") if text.strip()]
    return notices + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(Path(folder).glob("whole/*.txt"))]


class SuffixAutomaton:
    """All runs of words of some texts. State 0 is the empty run; ``length`` and ``link`` are as usual."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (text, words up to here) of each place where the state's runs end
        for text, words in enumerate(texts):
            last = 0
            for n, word in enumerate(words, 1):
                last = self._append(last, word)
                self.ends[last].append((text, n))
        sizes, ordered = [len(words) for words in texts], sorted(range(1, len(self.next)), key=self.length.__getitem__)
        #: Whole texts that a run in this state ends with, unless the run is shorter than the text.
        self.finished = [[text for text, n in places if n == sizes[text]] for places in self.ends]
        for state in ordered:
            self.finished[state] += self.finished[self.link[state]]
        for state in reversed(ordered):
            self.ends[self.link[state]] += self.ends[state]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the run ``before`` + ``word``, apart from longer runs that it may have shared a state with."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        own = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = own
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matching_statistics(self, words: Iterable[int]) -> list[tuple[int, int]]:
        """For each word, the length and state of the longest known run that ends there."""
        state, length, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append((length, state))
        return out


class LicenseScanner:
    """Licence texts and phrases as an automaton. A phrase has two words at least."""

    def __init__(self, texts: list[tuple[str, str]], phrases: list[tuple[str, str]], min_run: int = 3, max_gap: int = 12,
                 min_coverage: float = 0.75):
        self.labels = [label for label, _ in [*texts, *phrases]]
        self.n_texts, self.min_run, self.max_gap, self.min_coverage = len(texts), min_run, max_gap, min_coverage
        words = column_words(pa.array([text for _, text in [*texts, *phrases]]), ALPHANUMERIC)
        rows = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        self.sizes = [len(r) for r in rows]
        if min(self.sizes[self.n_texts:], default=2) < 2:
            raise ValueError("a phrase has fewer than two words")
        self.shortest = min([min_run, *self.sizes[self.n_texts:]])
        self.known = HashSet(np.concatenate([shingles(r, self.shortest) for r in rows if len(r) >= self.shortest]))
        self.automaton = SuffixAutomaton([r.tolist() for r in rows])

    def scan(self, words: np.ndarray) -> tuple[list[dict], list[dict]]:
        """Phrases and spans of licence texts in the words of one document."""
        phrases, runs = [], defaultdict(list)
        if len(words) < self.shortest:
            return phrases, []
        known, _ = self.known.find(shingles(words, self.shortest))
        # Any run that counts consists of known shingles; the rest of the document needs no look at all.
        for part in np.split(known, np.flatnonzero(np.diff(known) > 1) + 1):
            if len(part):
                self._walk(int(part[0]), words[part[0]:part[-1] + self.shortest].tolist(), phrases, runs)
        spans = [span for text in sorted(runs) for span in self._chain(text, runs[text])]
        return phrases, spans

    def _walk(self, first: int, words: list[int], phrases: list[dict], runs: dict[int, list]) -> None:
        found = self.automaton.matching_statistics(words)
        for at, (length, state) in enumerate(found):
            for text in self.automaton.finished[state]:
                if text >= self.n_texts and self.sizes[text] <= length:
                    phrases.append({"label": self.labels[text], "start": first + at + 1 - self.sizes[text]})
            if length >= self.min_run and (at + 1 == len(found) or found[at + 1][0] <= length):
                for text, end in self.automaton.ends[state]:
                    if text < self.n_texts:
                        runs[text].append((first + at + 1 - length, end - length, length))

    def _chain(self, text: int, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Join runs that follow each other both in the document and in the licence text; keep well covered spans.

        For each run, the best covered chain that ends with it is known from those of the runs before.
        """
        runs, size = sorted(set(runs)), self.sizes[text]
        if sum(length for _, _, length in runs) < self.min_coverage * size:
            return []
        chains: list[tuple[int, int, int]] = []  # words covered, start, end
        for n, (at, place, length) in enumerate(runs):
            covered, start = length, at
            for before in range(n - 1, -1, -1):
                first, first_place, words = runs[before]
                if at - first > self.max_gap + size:
                    break
                over = max(0, first + words - at, first_place + words - place)  # words that the chain has already
                if over < length and at - first - words <= self.max_gap:
                    covered, start = max((covered, start), (chains[before][0] + length - over, chains[before][1]))
            chains.append((covered, start, at + length))
        spans: list[dict] = []
        for covered, start, end in sorted(chains, key=lambda c: (-c[0], c[1])):
            if covered < self.min_coverage * size:
                break
            if all(end <= s["start"] or start >= s["end"] for s in spans):
                spans.append({"label": self.labels[text], "start": start, "end": end, "coverage": covered / size})
        return sorted(spans, key=lambda s: s["start"])


def scan_licenses(text: Column, *scanners: LicenseScanner) -> Column:
    """Struct of ``n_words``, all places of phrases, and licence spans (word positions from 0, ``end`` exclusive)."""
    run = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])

    @F.arrow_udf(SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        words = column_words(texts, ALPHANUMERIC)
        found = []
        for a, b in zip(words.bounds, words.bounds[1:]):
            phrases, spans = zip(*(scanner.scan(words.hashes[a:b]) for scanner in scanners))
            found.append((list(chain(*phrases)), list(chain(*spans))))
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.bounds)), pa.array([p for p, _ in found], pa.list_(place)),
             pa.array([s for _, s in found], pa.list_(run))], ["n_words", "phrases", "spans"])
    return scan(text)


def with_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None, phrases: list[tuple[str, str]] | None = None,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``licenses`` (see ``scan_licenses``), which replaces one of that name.

    Words are runs of letters and digits with A-Z in lower case. Null and empty texts have no words and no finds.
    """
    long, short = [], []
    for label, text in read_license_texts() if texts is None else texts:
        (long if len(text.split()) >= LONG_TEXT else short).append((label, text))
    scanners = [LicenseScanner(short, DEFAULT_PHRASES if phrases is None else phrases)]
    if long:
        scanners.append(LicenseScanner(long, [], min_run=LONG_RUN))
    return docs.withColumn("licenses", scan_licenses(F.col(text_col), *scanners))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the known phrases."""
    docs = with_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases, spans = F.col("licenses.phrases"), F.col("licenses.spans")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select(
        "doc_id", "licenses.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"), joined(F.concat(phrases["label"], spans["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0))).alias("score"))
