"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound by
multiplying its letters' vectors, each rotated by its place; a text is the sum
of its n-grams, a language the sum of its texts at length one. A text has the
language whose vector lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1024  # dimensions
NGRAM = 3
TOGETHER = 64  # texts bundled at once
MANY = 4096  # n-grams bound at once
_CODES = 1 << 21  # more than there are characters

_letters: dict[int, np.ndarray] = {}
_is_letter = np.zeros(0, bool)


def _letter(code: int) -> np.ndarray:
    if code not in _letters:
        _letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.float32), SIZE)
    return _letters[code]


def letters_of(text: str) -> np.ndarray:
    """Characters of a text in lower case; each run of other characters than letters is one 0, ends included."""
    global _is_letter
    if not len(_is_letter):
        _is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.concatenate([[0], np.where(_is_letter[codes], codes, 0), [0]]).astype(np.int64)
    return codes[(codes > 0) | (np.diff(codes, prepend=1) != 0)]


def _bound(grams: np.ndarray) -> np.ndarray:
    """One vector for each n-gram, given as a number of ``NGRAM`` characters."""
    vectors = np.ones((len(grams), SIZE), np.float32)
    for place in range(NGRAM):
        codes, which = np.unique((grams >> (21 * place)) & (_CODES - 1), return_inverse=True)
        vectors *= np.stack([np.roll(_letter(int(c)), place) for c in codes])[which]
    return vectors


def text_vectors(texts: list[str]) -> np.ndarray:
    """The vector of each text at length one; zero for a text without letters."""
    bundled = np.zeros((len(texts), SIZE), np.float32)
    rows, grams = [], []
    for row, text in enumerate(texts):
        codes = letters_of(text)
        if len(codes) >= NGRAM:
            n = len(codes) - NGRAM + 1
            grams.append(sum(codes[k:k + n] << (21 * k) for k in range(NGRAM)))
            rows.append(np.full(n, row))
    if not grams:
        return bundled
    distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.bincount(np.concatenate(rows) * len(distinct) + which, minlength=len(texts) * len(distinct)) \
        .reshape(len(texts), -1).astype(np.float32)
    for at in range(0, len(distinct), MANY):
        bundled += counts[:, at:at + MANY] @ _bound(distinct[at:at + MANY])
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed vector for each language of a partition."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            some = batch.slice(at, TOGETHER)
            for lang, vector in zip(some.column(0).to_pylist(), text_vectors(some.column(1).to_pylist())):
                total[lang] = total.get(lang, 0) + vector.astype(float)
    for lang, vector in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * SIZE), pa.array(range(SIZE), pa.int32()),
                                          pa.array(vector, pa.float64())], names=["lang", "at", "x"])


def language_profiles(labelled: DataFrame, sample: int | None = 20_000) -> dict[str, np.ndarray]:
    """A vector at length one for each language of ``labelled(lang, text)``.

    Learns from about ``sample`` rows drawn at random, from all if there are fewer or ``sample`` is None.
    """
    chosen = labelled.where("lang is not null and text is not null").select("lang", "text")
    if sample is not None:
        chosen = chosen.where(F.rand(17) <= min(1.0, sample / max(1, chosen.select("lang").count())))
    found: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(_sums, "lang string, at int, x double").groupBy("lang", "at") \
            .agg(F.sum("x").alias("x")).collect():  # SIZE rows for each language
        found.setdefault(row.lang, np.zeros(SIZE))[row.at] = row.x
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def _predictor(profiles: dict[str, np.ndarray]) -> Callable:
    names = np.array([*profiles, "und"], dtype=object)
    matrix = np.stack([*profiles.values(), np.zeros(SIZE)]).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                vectors = text_vectors([t or "" for t in some.column(some.num_columns - 1).to_pylist()])
                cosines = vectors @ matrix[:-1].T if len(matrix) > 1 else np.zeros((len(vectors), 0))
                best = np.where(vectors.any(1), cosines.argmax(1) if cosines.shape[1] else len(matrix) - 1,
                                len(matrix) - 1)
                score = np.clip(np.append(cosines, np.zeros((len(vectors), 1)), 1)[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:-1], pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    names=[*some.schema.names[:-1], "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine to that language, to the columns ``keep`` of ``docs``.

    Reads the whole ``text`` and nothing else. A null text, one without a letter
    and every text if nothing was learned are ``und`` with score 0. Ties go to
    the language first in the alphabet. Rows are treated one by one, so repeated
    rows and nulls in ``keep`` come back as they are.
    """
    kinds = dict(docs.dtypes)
    return docs.select(*keep, F.col("text")).mapInArrow(
        _predictor(profiles), ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "lang_pred string, score double"]))
