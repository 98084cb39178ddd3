"""Toxicity scores from a support vector machine with a gapped subsequence kernel.

Two words are alike if they share subsequences of ``PART`` letters, gaps lowering
the weight; so ``id-xiot`` stays close to the insult it hides. The machine is
trained on words of labelled texts in the space that a few landmark words span
(Nystroem's method). Its decision is then a sum over a word's subsequences, so one
table of weights scores any text in one pass.

Insults make a text toxic wherever they stand. Other words do so only where they are
frequent; they are known by how they begin, as their endings vary. A text's score comes
from its worst word and from its share of words with such beginnings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored

PART = 4  # letters of a subsequence, word ends included
GAPS = 2  # letters it may leave out
DECAY = 0.8  # weight of a subsequence for each letter left out
SYMBOLS = 28  # word end, a-z, other letters
TOGETHER = 128  # texts scored at once
BEGINNINGS = range(3, 9)  # letters of a word's beginning
FEW = 20  # added to each text's number of words, so that one marked word says little in a short text
CLEAR = 6.0  # standard deviations by which a telling beginning stands out; shuffled labels reach 5.4
#: Ways to leave out letters: distances from the first letter to the others.
STEPS = [(*inner, last) for last in range(PART - 1, PART + GAPS) for inner in combinations(range(1, last), PART - 2)]

#: Code of each character: 0 ends a word, 255 is passed over. Digits count as the letters they are written for.
_CODES = np.full(0x110000, 255, np.uint8)
_READY: list[bool] = []


def _codes() -> np.ndarray:
    if not _READY:
        for c in range(0x110000):
            if chr(c).isalpha():
                _CODES[c] = 27
            elif chr(c).isspace():
                _CODES[c] = 0
        for k in range(26):
            _CODES[[97 + k, 65 + k]] = k + 1
        for sign, letter in zip("013457@", "oieasta"):
            _CODES[ord(sign)] = ord(letter) - 96
        _READY.append(True)
    return _CODES


def spelled(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words as codes with a 0 before and after each, and the text that each 0 opens a word of.

    Letters standing alone in a row (``i d i o t``) are read as one word.
    """
    joined = "\n".join(["", *texts, ""])
    codes = _codes()[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
    text = np.repeat(np.arange(-1, len(texts) + 1), [1, *(len(t) + 1 for t in texts), 0])
    text[:1] = 0
    kept = codes != 255
    codes, text = codes[kept], text[kept]
    kept = (codes != 0) | (np.append(1, codes[:-1]) != 0)
    codes, text = codes[kept], text[kept]
    ends = np.flatnonzero(codes == 0)
    alone = np.diff(ends) == 2
    inner = ends[1:-1][alone[:-1] & alone[1:] & (text[ends[1:-1] - 1] == text[ends[1:-1] + 1])]
    kept = np.ones(len(codes), bool)
    kept[inner] = False
    codes, text = codes[kept], text[kept]
    return codes, np.append(text[1:], len(texts))[codes == 0]


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to leave out letters: where subsequences start, their numbers and their weight."""
    wide = codes.astype(np.int32)
    to_end = np.full(len(codes), len(codes))
    ends = np.flatnonzero(codes == 0)
    to_end[:ends[-1] if len(ends) else 0] = np.repeat(ends[1:], np.diff(ends)) if len(ends) > 1 else 0
    room = to_end - np.arange(len(codes))
    for steps in STEPS:
        start = np.flatnonzero(room[:len(codes) - steps[-1]] >= steps[-1]) if len(codes) > steps[-1] else ends[:0]
        number = wide[start]
        for step in steps:
            number = number * SYMBOLS + wide[start + step]
        yield start, number, DECAY ** (steps[-1] - PART + 1)


def _norms(letters: np.ndarray) -> np.ndarray:
    """The length of a word's vector of subsequences, from its number of letters."""
    total = sum(DECAY ** (2 * (s[-1] - PART + 1)) * np.maximum(0, letters + 2 - s[-1]) for s in STEPS)
    return np.sqrt(np.maximum(total, 1.0))


def word_sums(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word of ``codes``, the weights of its subsequences over its length as a vector."""
    ends = np.flatnonzero(codes == 0)
    if len(ends) < 2:
        return np.zeros(0)
    total = np.zeros(len(codes))
    for start, number, weight in _subsequences(codes):
        total[start] += weight * weights[number]
    return np.add.reduceat(total[:ends[-1]], ends[:-1]) / _norms(np.diff(ends) - 1)


def _table(word: str) -> np.ndarray:
    """A word's own vector of subsequences at length one, as a table of weights."""
    codes = spelled([word])[0]
    table = np.zeros(SYMBOLS ** PART, np.float32)
    for _, number, weight in _subsequences(codes):
        np.add.at(table, number, weight)
    return table / _norms(np.array([len(codes) - 2]))[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words with their weights, beginnings of marked words, and the log odds over a text's findings and 1."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    beginnings: tuple[str, ...]
    line: tuple[float, float, float]

    @cached_property
    def table(self) -> np.ndarray:
        return sum((w * _table(word) for word, w in zip(self.landmarks, self.weights)),
                   np.zeros(SYMBOLS ** PART, np.float32)).astype(np.float32)

    def findings(self, texts: list[str]) -> np.ndarray:
        """For each text the score of its worst word and its marked words in a hundred; 0 without words."""
        codes, text = spelled(texts)
        sums = word_sums(codes, self.table)
        text = text[:len(sums)]
        worst = np.zeros(len(texts))
        np.maximum.at(worst, text, sums)
        first, marked = np.flatnonzero(codes == 0)[:len(sums)] + 1, np.zeros(len(sums), bool)
        for beginning in self.beginnings:
            at = np.arange(len(sums))
            for k, code in enumerate(spelled([beginning])[0][1:-1]):  # a shorter word ends in a 0, which differs
                at = at[codes[first[at] + k] == code]
            marked[at] = True
        share = np.bincount(text[marked], minlength=len(texts)) / (np.bincount(text, minlength=len(texts)) + FEW)
        return np.stack([worst, 100 * share], 1)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.findings(texts) @ self.line[:2] + self.line[2], -50, 50)))


def _distinct_words(text: str) -> set[str]:
    """The words of a text as they are spelled, with ``ø`` for all letters but a to z."""
    codes = spelled([text])[0]
    spelling = bytes(np.where(codes == 27, 26 + 97, codes + 96).astype(np.uint8)).decode("ascii")
    return set(spelling.replace("{", "ø").split("`")) - {""}


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text with its label."""
    for batch in batches:
        words, toxic = [], []
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = _distinct_words(text)
            words += found
            toxic += [label] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())],
                                         names=["word", "toxic"])


def _beginnings(insults: set[str]) -> Callable:
    """The distinct beginnings of words of each text without ``insults``, with its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _distinct_words(text)
                if words.isdisjoint(insults):
                    found = list({w[:n] for w in words for n in BEGINNINGS if n <= len(w)})
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()),
                                                      pa.array([label] * len(found), pa.int32())],
                                                     names=["word", "toxic"])

    return run


def _counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic texts, and in how many at all, each ``word`` occurs."""
    return labelled.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))


def _telling_beginnings(chosen: DataFrame, p: float, insults: list[str], most: int) -> tuple[str, ...]:
    """Beginnings found mostly in toxic texts, the clearest first, none of which begins another.

    Only texts without insults count, so insults frequent in one language do not hide the words of another.
    """
    counts = _counts(chosen.mapInArrow(_beginnings(set(insults)), "word string, toxic int"))
    z = (F.col("t") - p * F.col("n")) / F.sqrt(p * (1 - p) * (F.col("n") + 1))
    found: list[str] = []
    for row in counts.where((2 * F.col("t") > F.col("n")) & (z >= CLEAR)) \
            .orderBy(F.desc(z), F.desc(F.length("word")), "word").limit(100 * most).collect():
        if len(found) < most and not any(row.word.startswith(f) or f.startswith(row.word) for f in found):
            found.append(row.word)
    return tuple(found)


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 400) -> np.ndarray:
    """Weights of a linear machine without offset: squared hinge loss, both classes of equal weight."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * cost
    step = 1 / (1 + 2 * cost * (x ** 2).sum(1).max(initial=1))
    w = last = np.zeros(x.shape[1])
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - last)
        short = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - step * (ahead - 2 * (share * short * y) @ x)
    return w


def _line(findings: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of the log odds over findings and 1, by Newton's method with smoothed targets (Platt)."""
    positive, negative = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.column_stack([findings, np.ones(len(findings))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * w), -5, 5)
    return tuple(w.tolist())


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, landmarks: int = 64,
                   clean_words: int = 40_000) -> ToxicityModel:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks with 1 or 0.

    Uses at most ``sample`` labels, chosen by a hash of their id, and equal texts once. Toxic words are those whose
    share of toxic texts stands out most, marked words those whose beginnings do so in texts
    without these. Up to ``clean_words`` words of clean texts stand against the toxic ones, those first that the
    machine would take for toxic. With one label only, every text gets that label's share as its score.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    chosen = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")
                    .groupBy("text").agg(F.max("toxic").alias("toxic")))
    n = {r.toxic: r.n for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    positive, total = n.get(1, 0), max(1, sum(n.values()))
    p = positive / total
    if p in (0.0, 1.0):
        return ToxicityModel((), (), (), (0.0, 0.0, 5.0 if p else -5.0))
    counts = _counts(chosen.mapInArrow(_words, "word string, toxic int"))
    stands_out = (F.col("t") - p * F.col("n")) / F.sqrt(p * (1 - p) * (F.col("n") + 1))
    leading = counts.select("word", stands_out.alias("z")).orderBy(F.desc("z"), "word").limit(landmarks).collect()
    bad = [r.word for r in leading if r.z >= 0.6 * leading[0].z] or [leading[0].word]
    clean = [r.word for r in counts.where("n > t").orderBy(F.xxhash64("word")).limit(clean_words).collect()]
    clean = sorted(set(clean) - set(bad))

    spread = clean[::max(1, len(clean) // landmarks)][:landmarks]
    chosen_landmarks = tuple(dict.fromkeys(bad + spread))
    tables = [_table(w) for w in chosen_landmarks]
    hidden = [w[:k] + c + w[k:] for w in bad for k in range(1, len(w)) for c in (w[k], "x", "e")]  # insults in disguise
    codes = spelled(bad + hidden + clean)[0]
    kernel = np.stack([word_sums(codes, t) for t in tables], 1)
    own = np.stack([word_sums(spelled(list(chosen_landmarks))[0], t) for t in tables], 1)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    x, y = kernel @ whiten, np.where(np.arange(len(kernel)) < len(bad + hidden), 1.0, -1.0)
    used = np.append(np.flatnonzero(y > 0), np.flatnonzero(y < 0)[::20])
    for _ in range(3):  # each time with the clean words that come out worst
        w = _svm(x[used], y[used])
        worst = np.argsort(-(x @ w) * (y < 0))[:500]
        used = np.union1d(used, worst[y[worst] < 0])
    model = ToxicityModel(chosen_landmarks, tuple((whiten @ _svm(x[used], y[used])).tolist()),
                          _telling_beginnings(chosen, p, bad, landmarks), (0.0, 0.0, 0.0))

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst, marked = model.findings(batch.column(0).to_pylist()).T
            yield pa.RecordBatch.from_arrays([pa.array(worst), pa.array(marked), batch.column(1)],
                                             names=["worst", "marked", "toxic"])

    seen = chosen.mapInArrow(findings, "worst double, marked double, toxic int").toPandas()
    return replace(model, line=_line(seen[["worst", "marked"]].to_numpy(), seen["toxic"].to_numpy(float)))


def _scorer(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                score = model.probabilities([t or "" for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(score)], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half) for every row of ``docs(doc_id, text)``.

    Null, empty and wordless texts get the score of a text without any toxic word. Rows are treated
    one by one: repeated rows and null ids come back as they are, other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scorer(model), "doc_id long, score double") \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
