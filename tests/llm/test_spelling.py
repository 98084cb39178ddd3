"""Spelling variants against plain edit distances, with odd rows and groups cut into blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarterlake.llm import spelling
from quarterlake.llm.spelling import latin_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(n: dict[str, int]) -> list[tuple]:
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("block", [1 << 16, 60])
def test_equals_plain_distances(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    n = {"".join(rng.choices("ab", k=rng.randint(6, 8))): rng.choice([5, 6, 25, 30, 150, 800]) for _ in range(90)}
    n |= {"aaaaaaaaaa": 5, "aaaaaaaaaaé": 25, "aaaaaaaaaaéa": 125, "x" * 4000: 6, "x" * 4001: 31, "\U0001f600bcdefg": 7, "bcdefg": 7}
    counted = spark.createDataFrame([(w, k, 0) for w, k in n.items()] + [("abab", 9, 0), ("zzzzzz", 4, 0), (None, 9, 0)], "word string, k int, n int")
    rows = counted.withColumn("i", F.explode(F.sequence(F.lit(1), "k")))
    got = sorted(map(tuple, spelling_variants(rows).collect()), key=lambda r: r[0])
    assert got == plain(n)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    alone = spark.createDataFrame([("single",)] * 5, "word string")
    assert [tuple(r) for r in spelling_variants(alone).collect()] == [("single", None, "single", 5, 0, None)]


def test_latin_words(spark):
    rows = spark.createDataFrame([("Ärger, ÀB-Cd x2yĀz",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(latin_words(F.col("text"))).collect()] == [["Ärger", "Àb", "cd", "x", "y", "z"], [], None]
