"""Tell the language of texts in two steps: first the language family, then the language within it.

Every decision is a linear support vector machine between two classes: between two
families, or between two languages of one family, which is where texts are
easily confused and need weights of their own. A text is described by the share of each
three-letter sequence, so a machine is one table of weights and a text's
margin is the mean weight of its sequences, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.fitting import fit_in_task
from panier.llm.tables import read_table
from panier.llm.words import text_buffers

#: Closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNKNOWN = "und"
_CODES = 1 << 18
_DROPPED = 255
_BLOCK = 1 << 20


def _letter_codes() -> np.ndarray:
    """Code of each UTF-8 byte: 0 between words, 1 to 26 for a to z, 27 to 58 for what tells other letters apart.

    Capital and small accented Latin letters differ only in a bit that is left out.
    """
    table = np.zeros(256, dtype=np.uint8)
    for i in range(26):
        table[[65 + i, 97 + i]] = i + 1
    table[0x80:0xC0] = 27 + np.arange(64) % 32
    table[0xC0:] = _DROPPED
    return table


_LETTERS = _letter_codes()


def sequences(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all three-letter sequences of the texts between ``ends``, and the first place of each text.

    What is no letter counts once between words and at both ends of a text.
    """
    codes = np.insert(_LETTERS[raw], np.repeat(ends[:-1], 2), 0)  # two marks keep a text's sequences out of the next one
    starts = ends[:-1] + 2 * np.arange(len(ends) - 1)
    kept = codes != _DROPPED
    before = np.zeros(len(codes) + 1, dtype=np.int64)
    np.cumsum(kept, out=before[1:])
    starts, codes = before[starts], codes[kept].astype(np.int32)
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    new[starts] = new[starts + 1] = True
    before = np.zeros(len(codes) + 1, dtype=np.int64)
    np.cumsum(new, out=before[1:])
    starts, codes = before[starts], np.append(codes[new], [0, 0]).astype(np.int32)
    return (codes[:-2] << 12) | (codes[1:-1] << 6) | codes[2:], starts


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sequences of texts in blocks of about a megabyte, with the numbers of the first text and of the one after the last."""
    ends, raw = text_buffers(texts)
    row = 0
    while row < len(ends) - 1:
        last = min(max(row + 1, int(np.searchsorted(ends, ends[row] + _BLOCK, side="right")) - 1), len(ends) - 1)
        yield row, last, *sequences(raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row])
        row = last


@dataclass
class Profiles:
    """Share of each sequence in each text, in rows of sparse columns."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> Profiles:
        at = np.concatenate([np.arange(self.bounds[r], self.bounds[r + 1]) for r in rows])
        return Profiles(self.columns[at], self.values[at], np.cumsum([0, *np.diff(self.bounds)[rows]]))

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * w[self.columns], self.bounds[:-1])

    def transposed_times(self, v: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * np.repeat(v, np.diff(self.bounds)), size)


def fit_machine(x: Profiles, y: np.ndarray, size: int, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps with conjugate gradients.

    Both classes weigh the same. ``y`` has 1 and -1; there is no bias: every text shares out a weight of 1.
    """
    weight = cost * np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    w = np.zeros(size)
    for _ in range(20):
        slack = 1 - y * x.times(w)
        active = np.where(slack > 0, weight, 0.0)
        gradient = w - x.transposed_times(active * slack * y, size)
        step, rest = np.zeros(size), -gradient
        way, square = rest.copy(), float(rest @ rest)
        goal = 1e-2 * square  # early steps need no exact solution
        for _ in range(40):
            if square <= goal or square < 1e-18:
                break
            bent = way + x.transposed_times(active * x.times(way), size)
            length = square / float(way @ bent)
            step += length * way
            rest -= length * bent
            square, before = float(rest @ rest), square
            way = rest + square / before * way
        w += step
        if np.abs(step).max() < 1e-3 * max(1.0, np.abs(w).max()):
            break
    return w


@dataclass
class LanguageModel:
    """Families with their languages, and the weights of one machine (column) for each pair of families or of languages of one family."""

    families: list[list[str]]
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean weight of the sequences of each text, for each machine."""
        out = np.zeros((len(texts), self.weights.shape[1]))
        for row, last, codes, starts in _blocks(texts):
            n = np.diff(np.append(starts, len(codes)))[:, None]
            for m in range(self.weights.shape[1]):
                out[row:last, m] = (np.add.reduceat(self.weights[codes, m], starts)[:, None] / n)[:, 0]
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language of each text, and how clear the least clear decision that led to it was (0.5 to 1)."""
        margins, used = self.margins(texts), len(self.families) * (len(self.families) - 1) // 2
        family, sure = _duel(margins[:, :used], len(self.families))
        language = np.empty(len(texts), dtype=object)
        for f, members in enumerate(self.families):
            pairs = len(members) * (len(members) - 1) // 2
            mine = family == f
            winner, clear = _duel(margins[mine, used:used + pairs], len(members))
            language[mine] = np.array(members, dtype=object)[winner]
            sure[mine] = np.minimum(sure[mine], clear)
            used += pairs
        return language, 1 / (1 + np.exp(-3 * np.minimum(sure, 10)))


def _duel(margins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most of its pairs (ties: by the sum of its margins), and its smallest margin, 0 at least."""
    wins, least = np.zeros((len(margins), n)), np.full((len(margins), n), np.inf)
    for m, (a, b) in enumerate(combinations(range(n), 2)):
        for k, margin in ((a, margins[:, m]), (b, -margins[:, m])):
            wins[:, k] += (margin > 0) + np.tanh(margin) / (2 * n)
            least[:, k] = np.minimum(least[:, k], margin)
    best = np.argmax(wins, axis=1)
    return best, np.maximum(least[np.arange(len(margins)), best], 0)


def text_profile(text: Column) -> Column:
    """Share of each sequence that a text has; its size is bounded, however long the text is."""
    @F.arrow_udf("array<struct<code:int,share:double>>")
    def profile(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, codes, starts in _blocks(texts):
            for own in np.split(codes, starts[1:]):
                known, n = np.unique(own, return_counts=True)
                out.append(pa.StructArray.from_arrays([pa.array(known, pa.int32()), pa.array(n / len(own))], ["code", "share"]))
        entries = pa.concat_arrays(out) if out else pa.array([], pa.struct([("code", pa.int32()), ("share", pa.float64())]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, out)]), pa.int32()), entries)
    return profile(text)


def fit_languages(labelled: pa.Table) -> LanguageModel:
    """Learn from rows of (lang, profile). The families are those of ``FAMILIES`` that occur; other languages stand alone."""
    languages = labelled["lang"].to_pylist()
    of = {language: family for family, members in FAMILIES.items() for language in members}
    groups: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        groups.setdefault(of.get(language, f"only {language}"), []).append(language)
    families = list(groups.values())
    machines = []
    if len(set(languages)) > 1:
        profiles = labelled["profile"].combine_chunks()
        code, share = (a.to_numpy() for a in profiles.flatten().flatten())
        known, columns = np.unique(code, return_inverse=True)
        scale = 1 / np.sqrt(np.bincount(columns, share) / len(languages) + 1e-4)  # a rare sequence can tell as much as a common one
        x = Profiles(columns, share * scale[columns], np.cumsum([0, *profiles.value_lengths().to_pylist()]))
        number = {language: (f, i) for f, members in enumerate(families) for i, language in enumerate(members)}
        place = np.array([number[language] for language in languages])
        duels = [(place[:, 0] == a, place[:, 0] == b) for a, b in combinations(range(len(families)), 2)]
        duels += [((place[:, 0] == f) & (place[:, 1] == a), (place[:, 0] == f) & (place[:, 1] == b))
                  for f, members in enumerate(families) for a, b in combinations(range(len(members)), 2)]
        for one, other in duels:
            chosen = np.flatnonzero(one | other)
            table = np.zeros(_CODES, dtype=np.float32)
            table[known] = scale * fit_machine(x.take(chosen), np.where(one[chosen], 1.0, -1.0), len(known))
            machines.append(table)
    return LanguageModel(families, np.stack(machines, axis=1) if machines else np.zeros((_CODES, 0), dtype=np.float32))


def train_on_documents(docs: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` texts of each language (all, if there are no more), chosen by a hash of the id.

    Rows whose text, language or id is null, or whose text has no letter, teach nothing.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("id").isNotNull() & F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("n") < per_language)
    profiles = sample.select("lang", "id", text_profile(F.col("text")).alias("profile"))
    return fit_in_task(profiles, lambda t: fit_languages(t.sort_by([("lang", "ascending"), ("id", "ascending")])))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def text_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) of each text.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if the
    model knows no language. Each row stands for itself, so repeated rows get the same language.
    """
    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        language, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)], ["language", "score"])
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), predict(text)).otherwise(unknown) if model.families else unknown


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_on_documents(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), text_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
