"""Groups of spelling variants: words one edit apart, each with its commonest neighbour.

One edit leaves the first or the second half of a word as it is. Words are
therefore gathered by either half, and those of a half stand together in a tile:
a matrix of code points, padded to one width, of which each row is compared with
each later one. Two words are one edit apart if the lengths of their common
prefix and suffix add up to the longer word's length less one.

A half that very many words share is cut into blocks, and each tile then holds two
of them, so no tile outgrows a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored

BLOCK = 1 << 16  # code points of words in a block
CELLS = 1 << 22  # code points compared at once
FOUND = "word string, near long, best struct<less:long,word:string>"


def latin_words(text: Column) -> Column:
    """Runs of Latin letters of a text, with A-Z as a-z."""
    runs = F.regexp_extract_all(text, F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))
    small = lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(runs, lambda run: F.when(run.rlike("[A-Z]"), small(run)).otherwise(run))


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows, in how many columns they agree before the first in which they don't."""
    differ = a != b
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def near_pairs(words: list[str], ends: np.ndarray, blocks: np.ndarray, short: int, heads: np.ndarray) -> np.ndarray:
    """Pairs of places of words one edit apart, the shorter of them ``short`` long.

    ``ends`` has for each word where its tile ends. Words of the same block are
    only compared where ``blocks`` is -1 for both, or differs. Where ``heads`` is
    false, pairs that share their first half are left to the tiles of first halves.
    """
    width = short + 1
    points = [np.frombuffer(w.encode("utf-32-le", "surrogatepass"), np.uint32) for w in words]
    left, right = np.zeros((2, len(words), width), np.uint32)
    for at, p in enumerate(points):
        left[at, :len(p)] = right[at, width - len(p):] = p
    longer = np.array([len(p) for p in points]) > short
    partners = ends - np.arange(len(words)) - 1
    found, start, before = [np.zeros((2, 0), np.int64)], 0, np.concatenate([[0], np.cumsum(partners)])
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(before, before[start] + max(1, CELLS // width), "right")) - 1)
        a = np.repeat(np.arange(start, stop), partners[start:stop])
        b = a + 1 + np.arange(len(a)) - (before[a] - before[start])
        use = ~(longer[a] & longer[b]) & ((blocks[a] != blocks[b]) | (blocks[a] < 0))
        a, b = a[use], b[use]
        prefix = _alike(left[a], left[b])
        use = heads[a] | (prefix < short // 2)
        a, b, prefix = a[use], b[use], prefix[use]
        suffix = _alike(right[a][:, ::-1], right[b][:, ::-1])
        near = prefix + suffix >= short + (longer[a] | longer[b]) - 1
        found.append(np.stack([a[near], b[near]]))
        start = stop
    return np.concatenate(found, 1)


def _compared(tiles: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of each tile with neighbours: their number and the best of them."""
    for frame in tiles:
        for short, some in frame.groupby("short"):
            sizes = some["words"].map(len).to_numpy()
            rows = [row for tile in some["words"] for row in tile]
            words, counts = [r["word"] for r in rows], np.array([r["n"] for r in rows])
            pairs = near_pairs(words, np.repeat(np.cumsum(sizes), sizes), np.array([r["block"] for r in rows]), int(short),
                               np.repeat(some["head"].to_numpy(), sizes))
            if not pairs.shape[1]:
                continue
            one, other = np.concatenate([pairs, pairs[::-1]], 1)
            order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
            rank, best = np.empty(len(words), np.int64), np.full(len(words), len(words))
            rank[order] = np.arange(len(words))
            np.minimum.at(best, one, rank[other])
            have = np.flatnonzero(best < len(words))
            yield pd.DataFrame({
                "word": [words[i] for i in have], "near": np.bincount(one, minlength=len(words))[have],
                "best": [{"less": -int(counts[i]), "word": words[i]} for i in order[best[have]]]})


def neighbours(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words(word, n)`` with a neighbour: how many it has, and the commonest."""
    length = F.char_length("word")

    def halves(short: Column) -> Column:
        half = F.floor(short / 2).cast("int")
        return F.array(F.struct(short.alias("short"), F.lit(True).alias("head"), F.left("word", half).alias("half")),
                       F.struct(short.alias("short"), F.lit(False).alias("head"), F.right("word", short - half).alias("half")))

    # A word is the shorter one of a pair, or as long, or one longer.
    keys = ["short", "head", "half"]
    placed = words.select("word", "n", F.explode(F.concat(halves(length), halves(length - 1))).alias("key")).select("word", "n", "key.*")
    sizes = placed.groupBy(keys).agg(F.sum(length).alias("size")).where(F.col("size") > BLOCK)
    placed = placed.join(sizes, keys, "left").withColumn("blocks", F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1)).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiles = placed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("a", F.least("own", "with")).withColumn("b", F.greatest("own", "with"))
    block = F.when(F.col("a") == F.col("b"), -1).otherwise(F.col("own"))
    tiles = tiles.groupBy(*keys, "a", "b").agg(F.collect_list(F.struct("word", "n", block.alias("block"))).alias("words")) \
        .where(F.size("words") > 1).select("short", "head", "words")
    return tiles.mapInPandas(_compared, FOUND).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The form that each word of ``words(word)``, a row for each occurrence, is a variant of.

    Words of at least ``least_length`` code points and ``least_count`` occurrences
    take part; others, and nulls, are left out. Returns ``word``, ``form``,
    ``root``, ``n`` (occurrences), ``n_near`` (words one inserted, deleted or
    replaced code point away) and ``form_n``. The form is the commonest of those,
    ties to the first in code-point order, if it occurs at least ``times`` as often
    as the word; else null. The root is where following forms ends: the word itself
    if it has none. An empty table gives no rows.
    """
    counted = stored(words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least_count))
    fits = -F.col("best.less") >= times * F.col("n")
    formed = stored(counted.join(neighbours(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(fits, F.col("best.word")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n")))
    # Each step to a form multiplies the count, so the commonest word bounds the steps; every round doubles those taken.
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, max(2, times)))))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
