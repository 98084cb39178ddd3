"""Counts against plain Python, and verdicts on made-up texts that do or don't read like their language."""

from __future__ import annotations

import collections
import random
import re

import pytest

from quarterlake.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, words string"
COMMON = "the of and to in is that it for was on are with as his they at be this from have or by one had not".split()


def sentences(seed: int, n: int) -> str:
    """Made-up prose: every other word is a common one, with sentences of ten words."""
    rng = random.Random(seed)
    words = [rng.choices(COMMON, range(len(COMMON), 0, -1))[0] if k % 2 else "".join(rng.choices("aeiourstln", k=6)) for k in range(n)]
    return " ".join(w.capitalize() if k % 10 == 0 else w + "." if k % 10 == 9 else w for k, w in enumerate(words))


def counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(runs)
    again = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
            len(words) < 10 or 100 * len(again) > 20 * len(words))


@pytest.fixture(scope="module")
def prose():
    return [(i, sentences(i, 30 + 10 * (i % 40)), "en", "x") for i in range(200)]


def test_counts(spark, prose):
    base = prose[30][1]
    texts = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "a " * 40, f"{base}\n{base}", "x\n\nx\n x\nx", "### a|b <c>",
             "é ü \x0b z", " ".join(f"w{k % 3000}" for k in range(9000)), base + " " + base[:100]]
    rows = [(1000 + i, t, None, "x") for i, t in enumerate(texts)]
    rows += [rows[7], (None, base, "en", None)]
    got = collections.Counter(tuple(r)[:7] for r in judge_quality(spark.createDataFrame(prose + rows, DOCS)).collect())
    assert got == collections.Counter((r[0], *counts(r[1])) for r in prose + rows)


def test_verdicts(spark, prose):
    rng = random.Random(9)
    junk = [" ".join(w + rng.choice(["###", "$$$", "&&&"]) for w in prose[39][1].split()), prose[38][1].upper(),
            " | ".join("".join(rng.choices("aeiourstln", k=7)) for _ in range(400))]
    rows = prose + [(1000 + i, text, "en", "x") for i, text in enumerate(junk)] + [(2000, sentences(500, 300), None, "x")]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect() if r.kept}
    assert kept == {*range(200), 2000}


def test_without_a_language(spark):
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0
    row = judge_quality(spark.createDataFrame([(1, sentences(1, 100), None, "x")], DOCS)).first()
    assert row.kept and row.word_distance is None
