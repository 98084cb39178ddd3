"""Hard negatives for contrastive training, scored exactly by table lookups.

An anchor's components are taken in groups of eight, and the sums of all 256
subsets of each group are written down once. A candidate is cut into bit planes:
bit ``p`` of eight of its components is one byte, which names the subset that
they pick. One lookup a group and plane, with the planes shifted and added up,
gives the inner product of whole numbers without a single multiplication.

A first search finds each anchor's best rows of its own label; a second one the
best rows of other labels whose score lies in a band below each of those.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored
from quarterlake.llm.vectors import meet, ranked

TOGETHER = 64  # anchors whose tables are held at once
STRIP = 2048  # candidates scored at once, so that sums stay in the processor's cache


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, with zeros behind those that are shorter."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """For each bit, lowest first, and each group of eight columns: the rows' bits as one byte. The last bit is the sign."""
    bits = max(int(rows.max(initial=0)), ~int(rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(bits)])


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of eight columns: the sums of all its subsets, for every anchor."""
    groups = np.zeros((-(-anchors.shape[1] // 8) * 8, len(anchors)), kind)
    groups[:anchors.shape[1]] = anchors.T
    groups = groups.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scored(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all candidates (columns)."""
    n, anchors = planes.shape[2], sums.shape[2]
    found = np.empty((anchors, n), sums.dtype)
    for start in range(0, n, STRIP):
        strip = planes[:, :, start:start + STRIP]
        total, looked_up = np.zeros((2, strip.shape[2], anchors), sums.dtype)
        for p in reversed(range(len(strip))):
            total += total
            for table, bytes_ in zip(sums, strip[p]):
                np.take(table, bytes_, axis=0, out=looked_up, mode="clip")
                total += looked_up
            if p == len(strip) - 1:
                np.negative(total, out=total)
        found[:, start:start + STRIP] = total.T
    return found


def _in_blocks(candidates: pd.DataFrame, anchors: pd.DataFrame):
    """The scores of all candidates for each row of ``anchors``, one row after the other."""
    width = max(map(len, [*candidates["vector"], *anchors["vector"]]), default=0)
    rows, points = padded(candidates["vector"], width), padded(anchors["vector"], width)
    # Sums that don't fit 64 bits wrap around and come back, as long as the score itself fits.
    most = float(np.abs(rows.astype(float)).max(initial=0)) * float(np.abs(points.astype(float)).sum(1).max(initial=0))
    planes = bit_planes(rows)
    for start in range(0, len(points), TOGETHER):
        sums = subset_sums(points[start:start + TOGETHER], np.int32 if 4 * most < 2 ** 31 else np.int64)
        for at, scores in enumerate(scored(planes, sums), start):
            yield anchors.iloc[at], scores


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        top = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        top = np.arange(len(scores))
    return top[np.lexsort((ids[top], ~scores[top]))][:k]


def _positives(k: int):
    def search(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        ids, found = candidates["vec_id"].to_numpy(), [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for anchor, scores in _in_blocks(candidates, anchors) if len(ids) else ():
            others = np.flatnonzero(ids != anchor["query_id"])
            best = others[first(ids[others], scores[others], k)]
            found.append(pd.DataFrame({"query_id": anchor["query_id"], "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    return search


def _negatives(k: int, low: int, high: int):
    def search(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "positive_score": []})]
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        for anchor, scores in _in_blocks(candidates, anchors) if len(ids) else ():
            others = np.flatnonzero(labels != anchor["label"])
            scores = scores[others]
            for positive in map(int, anchor["positive_scores"]):
                band = np.flatnonzero((scores >= -(-positive * low // 100)) & (scores <= positive * high // 100))
                best = band[first(ids[others[band]], scores[band], k)]
                found.append(pd.DataFrame({"query_id": anchor["query_id"], "vec_id": ids[others[best]],
                                           "score": scores[best], "positive_score": positive}))
        return pd.concat(found)

    return search


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor's best positives, the best rows of other labels that score a little less.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; anchors are the rows
    for which ``is_anchor``, a condition on ``vec_id``, holds. Components become
    ``floor(scale * x)``; a score is the inner product with the anchor, exactly.
    An anchor's positives are the ``positives`` highest-scoring other rows of its
    label. A negative has another label and from ``low`` to ``high`` per cent of
    the positive's score; each positive gets the ``negatives`` highest. Ties go to
    the smaller id; where there are fewer rows, all are taken. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``; a positive without negatives has no row.

    Rows with a null id, label or vector or a null or non-finite component take no
    part. Missing components of shorter vectors count as 0. Of rows that share an
    id, the one with the smallest vector counts. An empty table gives no rows.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()).where(~bad)
                  .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(x, "label")).alias("row"))
                  .select("vec_id", F.transform("row.embedding", lambda v: F.floor(scale * v.cast("double"))).alias("vector"),
                          "row.label"))
    # Columns of their own, so that both sides of a search can be told apart.
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"),
                                           F.col("label").alias("label"))

    def sizes(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        count = lambda side, name: side.groupBy("cell").agg(F.count("*").alias(name))
        return count(candidates, "n").join(count(queries, "q"), "cell")

    same = [side.withColumn("cell", F.col("label")) for side in (rows, anchors)]
    best = stored(ranked(meet(*same, sizes(*same), _positives(positives), "long"), positives, F.desc("score"))
                  .select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    wanted = best.groupBy("query_id").agg(F.collect_set("positive_score").alias("positive_scores"))
    every = [side.withColumn("cell", F.lit(0)) for side in (rows, anchors.join(wanted, "query_id"))]
    # All are in one cell here, so the sizes are a single row.
    found = meet(*every, F.broadcast(sizes(*every)), _negatives(negatives, low, high), "long, positive_score long")
    order = Window.partitionBy("query_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.join(best, ["query_id", "positive_score"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
