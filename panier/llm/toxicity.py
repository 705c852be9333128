"""Score the toxicity of texts with a support vector machine on a subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share; gaps
count less the wider they are, so an insult with letters or signs put in still
resembles itself. Nyström landmarks (words of labelled texts) turn the kernel
into a space of fixed size, where a linear machine learns which words make a
text toxic. Its decision is linear in the subsequences too, so it folds into one
table of weights, and scoring takes a few table look-ups a letter at any size of corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.fitting import fit_in_task
from panier.llm.tables import read_table
from panier.llm.words import text_buffers

#: (place of the second letter, place of the third letter, weight) after the first letter.
_PATTERNS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25)]
_CODES = 1 << 15
_DROPPED = 255
_LOOK_ALIKE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "$": "s", "@": "a"}
_CHUNK = 1 << 20


def _letter_codes() -> np.ndarray:
    """Code of each UTF-8 byte: 0 between words, 1 to 26 for letters, 27 to 31 for parts of other characters."""
    table = np.full(256, _DROPPED, dtype=np.uint8)
    table[[0x20, *range(0x09, 0x0E), *b",;:!?()[]{}/|\"<>&"]] = 0
    for i in range(26):
        table[[65 + i, 97 + i]] = i + 1
    for sign, letter in _LOOK_ALIKE.items():
        table[ord(sign)] = ord(letter) - 96
    table[0x80:0xC0] = 27 + np.arange(64) % 5
    return table


_LETTERS = _letter_codes()


@dataclass
class WordCodes:
    """Letters of texts as codes, with a 0 before each word and after the last; ``rows`` has each word's text."""

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def word_codes(raw: np.ndarray, ends: np.ndarray) -> WordCodes:
    """Words of the texts between ``ends``. White space, brackets and the marks between clauses part words.

    Other signs inside words are left out, and letters that stand alone in a row are one word.
    """
    codes = _LETTERS[raw]
    kept = np.flatnonzero(codes != _DROPPED)
    at = np.flatnonzero(codes[kept])
    if not len(at):
        return WordCodes(np.zeros(1, dtype=np.uint8), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    rows = np.searchsorted(ends, kept[at], side="right") - 1
    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(rows) > 0)])
    begin = np.flatnonzero(new)
    single = np.diff(np.append(begin, len(at))) == 1
    joined = np.concatenate([[False], single[1:] & single[:-1] & (np.diff(rows[begin]) == 0)])
    begin = begin[~joined]
    out = np.zeros(len(at) + len(begin) + 1, dtype=np.uint8)
    word = np.zeros(len(at), dtype=np.int64)
    word[begin] = 1
    out[np.arange(len(at)) + np.cumsum(word)] = codes[kept[at]]
    return WordCodes(out, (begin + np.arange(len(begin))).astype(np.int32), rows[begin].astype(np.int32))  # a block is short


def _subsequences(words: WordCodes):
    """For each pattern: first letters' places, subsequence codes, weight. The marks around a word count as letters."""
    codes = words.codes.astype(np.int32)
    marks = np.cumsum(codes == 0)
    for second, third, weight in _PATTERNS:
        n = len(codes) - third
        if n > 0:
            at = np.flatnonzero(marks[third - 1:third - 1 + n] == marks[:n])
            yield at, (codes[at] << 10) | (codes[at + second] << 5) | codes[at + third], weight


def _norms(words: WordCodes) -> np.ndarray:
    """Length of each word's vector in the kernel's space, as if no subsequence came twice."""
    size = np.diff(np.append(words.starts, len(words.codes) - 1)) + 1
    return np.sqrt(sum(weight ** 2 * np.maximum(size - third, 0) for _, third, weight in _PATTERNS) + 1e-9)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, WordCodes]]:
    """Words of texts in blocks of about a megabyte, each with the number of its first text."""
    ends, raw = text_buffers(texts)
    row = 0
    while row < len(ends) - 1:
        last = min(max(row + 1, int(np.searchsorted(ends, ends[row] + _CHUNK, side="right")) - 1), len(ends) - 1)
        yield row, word_codes(raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row])
        row = last


def word_scores(words: WordCodes, weights: np.ndarray) -> np.ndarray:
    """Decision of the machine on each word."""
    if not len(words.starts):
        return np.zeros(0)
    total = np.zeros(len(words.codes))
    for at, code, weight in _subsequences(words):
        total[at] += weight * weights[code]
    return np.add.reduceat(total[:-1], words.starts) / _norms(words)


def _listed(words: list[bytes]) -> WordCodes:
    """Words given by their codes, as if they were one text."""
    return WordCodes(np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8),
                     np.cumsum([0, *[len(w) + 1 for w in words[:-1]]]), np.zeros(len(words), dtype=np.int64))


def _vectors(words: list[bytes]) -> np.ndarray:
    """Words as unit vectors over all subsequences."""
    listed = _listed(words)
    out, word = np.zeros((len(words), _CODES), dtype=np.float32), np.cumsum(listed.codes == 0) - 1
    for at, code, weight in _subsequences(listed):
        np.add.at(out, (word[at], code), weight)
    out /= _norms(listed)[:, None].astype(np.float32)
    return out


def _project(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """Words in the space whose axes are the columns of ``table`` (a row for each subsequence)."""
    out = np.empty((len(words), table.shape[1]), dtype=np.float32)
    for i in range(0, len(words), 250):
        listed = _listed(words[i:i + 250])
        total = np.zeros((len(listed.codes), table.shape[1]), dtype=np.float32)
        for at, code, weight in _subsequences(listed):
            total[at] += np.float32(weight) * table[code]
        out[i:i + 250] = np.add.reduceat(total[:-1], listed.starts) / _norms(listed)[:, None].astype(np.float32)
    return out


@dataclass
class LandmarkSpace:
    """Nyström space that landmark words span; ``axes`` has a row for each landmark.

    Landmarks are always taken in blocks, as their vectors over all subsequences are long.
    """

    words: list[bytes]
    axes: np.ndarray

    @staticmethod
    def blocks(words: list[bytes], size: int = 200) -> Iterator[tuple[slice, np.ndarray]]:
        for i in range(0, len(words), size):
            yield slice(i, i + size), _vectors(words[i:i + size])

    @classmethod
    def span(cls, words: list[bytes]) -> LandmarkSpace:
        kernel = np.empty((len(words), len(words)))
        for rows, vectors in cls.blocks(words):
            kernel[:, rows] = _project(words, np.ascontiguousarray(vectors.T))
        values, axes = np.linalg.eigh(kernel)
        good = values > 1e-3
        return cls(words, (axes[:, good] / np.sqrt(values[good])).astype(np.float32))

    def coordinates(self, words: list[bytes]) -> np.ndarray:
        """Words as points of the space."""
        out = np.zeros((len(words), self.axes.shape[1]), dtype=np.float32)
        for rows, vectors in self.blocks(self.words):
            table = np.ascontiguousarray(vectors.T)
            for i in range(0, len(words), 2000):
                out[i:i + 2000] += _project(words[i:i + 2000], table) @ self.axes[rows]
        return out

    def subsequence_weights(self, w: np.ndarray) -> np.ndarray:
        """What a linear machine with weights ``w`` on the coordinates gives each subsequence."""
        of_landmark = self.axes @ w.astype(np.float32)
        return sum(vectors.T @ of_landmark[rows] for rows, vectors in self.blocks(self.words)).astype(np.float64)


def _decisions(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1].astype(np.float32) + w[-1]


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 25) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton's method; the last weight is the bias.

    Examples are taken in blocks, so that little is held beside them.
    """
    w, ridge = np.zeros(x.shape[1] + 1), np.eye(x.shape[1] + 1)
    ridge[-1, -1] = 1e-3
    active = np.ones(len(x), dtype=bool)
    for _ in range(steps):
        system, right = ridge.copy(), np.zeros(len(w))
        for i in range(0, len(x), 2048):
            rows = i + np.flatnonzero(active[i:i + 2048])
            block = np.hstack([x[rows], np.ones((len(rows), 1), dtype=np.float32)])
            weighted = block * cost[rows, None].astype(np.float32)
            system += weighted.T @ block
            right += weighted.T @ y[rows]
        w = np.linalg.solve(system, right)
        now = y * _decisions(x, w) < 1
        if (now == active).all():
            break
        active = now
    return w


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the line that turns a text's highest word score into log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def highest(self, blocks: Iterable[tuple[int, WordCodes]], n: int) -> tuple[np.ndarray, list[bytes]]:
        """The highest word score of each of ``n`` texts, -2 without words, and the words that have them."""
        best, words = np.full(n, -2.0), []
        for row, block in blocks:
            if len(block.starts):
                scores = word_scores(block, self.weights) + self.bias
                order = np.lexsort((scores, block.rows))
                top = order[np.append(np.diff(block.rows[order]) > 0, True)]
                best[block.rows[top] + row] = scores[top]
                stops = np.append(block.starts[1:], len(block.codes) - 1)
                words += [block.codes[a + 1:b].tobytes() for a, b in zip(block.starts[top], stops[top])]
        return best, words

    def probability(self, texts: pa.Array) -> np.ndarray:
        best, _ = self.highest(text_blocks(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.offset, -30, 30)))


def _document_counts(blocks: list[tuple[int, WordCodes]]) -> Counter:
    """In how many texts each word is."""
    counts: Counter = Counter()
    for _, block in blocks:
        data, stops = block.codes.tobytes(), np.append(block.starts[1:], len(block.codes) - 1)
        counts.update(w for w, _ in {(data[a:b], r) for a, b, r in
                                     zip((block.starts + 1).tolist(), stops.tolist(), block.rows.tolist())})
    return counts


def _with_a_letter(word: bytes) -> list[bytes]:
    """The word with a letter put in at each place from the third on."""
    return [word[:i] + bytes([1 + (7 * i + sum(word)) % 26]) + word[i:] for i in range(2, len(word))]


def fit_toxicity(toxic: list[str | None], clean: list[str | None], share: float, landmarks: int = 700, rounds: int = 4,
                 negatives: int = 12_000, spread: int = 60, cost: float = 100.0) -> ToxicityModel:
    """Learn from labelled texts; ``share`` is the share of toxic texts where the model will be used.

    A toxic text is taken to hold a toxic word at least, a clean one none but for
    words whose counts in toxic and clean texts say otherwise. The machine starts
    from words that stand out in toxic texts, the first ``spread`` of them also with
    a letter put in, and from about ``negatives`` words of clean texts. Each round then
    adds the highest words of toxic texts and those of clean texts as examples.
    """
    if not toxic or not clean:
        odds = 4.0 if toxic else -4.0
        return ToxicityModel(np.zeros(_CODES), 0.0, 0.0, odds)
    blocks = [list(text_blocks(pa.array(texts, pa.string()))) for texts in (toxic, clean)]
    counts = [_document_counts(b) for b in blocks]
    odds = {w: n * np.log((n + 0.5) / len(toxic) / ((counts[1][w] + 0.5) / len(clean))) for w, n in counts[0].items()}
    chance = np.log(20 * len(odds))  # with so many words, some stand out by chance
    standing_out = sorted((w for w, v in odds.items() if v > chance and counts[0][w] > 20 * counts[1][w] * len(toxic) / len(clean)),
                          key=lambda w: (-odds[w], w))[:4 * landmarks]
    common = sorted(counts[1], key=lambda w: (-counts[1][w], w))
    step = max(1, len(common) // negatives)
    # A quote or a wrong label in a few clean texts doesn't make a word harmless that toxic texts hold far more often.
    often = min(max((1 - share) / share, 2), 20) * len(toxic) / len(clean)
    insults = {w for w, v in odds.items() if v > chance and counts[0][w] > often * counts[1][w] > 0}
    positive = dict.fromkeys(standing_out)
    # The clearest insults with a letter put in, which clean texts don't hold.
    gapped = {v: counts[0][w] for w in standing_out[:spread] for v in _with_a_letter(w) if v not in counts[1]}
    positive |= dict.fromkeys(gapped)
    negative = dict.fromkeys(w for w in [*common[:negatives // 4], *common[::step]] if w not in insults)
    if not positive:
        return ToxicityModel(np.zeros(_CODES), 0.0, 0.0, float(np.log(share / (1 - share))))
    chosen = standing_out[:landmarks * 2 // 3]
    marks = dict.fromkeys([*chosen, *common[:landmarks - len(chosen)]])
    in_texts = counts[0]
    del counts, odds, common  # all words of the sample, much more than what follows needs
    for _ in range(rounds):
        x = None  # the one of the round before
        space = LandmarkSpace.span(list(marks))
        words, y = [*positive, *negative], np.repeat([1.0, -1.0], [len(positive), len(negative)])
        x = space.coordinates(words)
        held = np.power([max(1, in_texts[w], gapped.get(w, 0) / 4) for w in positive], 0.75)  # a word that many toxic texts hold weighs more
        w = _fit_svm(x, y, cost * np.concatenate([held, np.ones(len(negative))]))
        model = ToxicityModel(space.subsequence_weights(w[:-1]), float(w[-1]), 1.0, 0.0)
        (in_toxic, toxic_words), (in_clean, clean_words) = (model.highest(b, len(t)) for b, t in zip(blocks, (toxic, clean)))
        positive |= dict.fromkeys(w for w, v in zip(toxic_words, in_toxic[in_toxic > -2]) if v > 0)
        negative |= dict.fromkeys(w for w, v in zip(clean_words, in_clean[in_clean > -2]) if v > -0.7 and w not in insults)
        for word in negative:
            positive.pop(word, None)
        # Where the machine is least sure, the space needs more landmarks.
        margin = dict(zip(words, y * _decisions(x, w)))
        marks |= dict.fromkeys(sorted(margin, key=lambda v: (margin[v], v))[:landmarks // 3])
    # Logistic regression of the label on the highest word score, weighted to the share of toxic texts.
    best = np.concatenate([in_toxic, in_clean])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weight = np.where(y > 0, share / len(toxic), (1 - share) / len(clean)) * len(y)
    x, line = np.stack([best, np.ones(len(best))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ x + 1e-2 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, x.T @ (weight * (y - p)) - 1e-2 * line), -2, 2)
    return ToxicityModel(model.weights, model.bias, float(line[0]), float(line[1]))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_per_label: int = 3000, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``max_per_label`` toxic and as many clean texts, chosen by a hash of the id.

    The sample is learned from in one task, so the driver only holds the model. Rows with a null label or id teach nothing.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_per_label) for label in (1, 0)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    share = (sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + sizes.get(1, 0) + 1)

    def fit(sample: pa.Table) -> ToxicityModel:
        toxic, clean = (sorted(sample.filter(pc.equal(sample["label"], label))["text"].to_pylist()) for label in (1, 0))
        return fit_toxicity(toxic, clean, share)

    return fit_in_task(texts.join(F.broadcast(chosen[0].unionByName(chosen[1]).distinct()), "id").select("text", "label"), fit)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts have one too."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(texts))
    return score(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that is kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_tables(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model from the labelled documents of a folder that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return train_on_labels(read_table(spark, folder, "documents"), labels)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), train_on_tables(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
