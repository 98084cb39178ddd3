"""Exact top-k search by inner product in buckets of vectors of like length.

A query's score cannot exceed its length times the vector's. The k-th best
score against the longest vectors gives each query a threshold, which rules out
whole buckets of shorter ones. In the others it becomes a cosine that a vector
must reach at least. Where that is low, vectors are ruled out by length alone;
where it is high, also by the query's largest coordinate, which a vector at that
cosine cannot miss by far. The products of what remains are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored
from quarterlake.llm.vectors import matrix, meet, ranked, usable

STEP = 1.1  # a bucket's longest vector is at most so many times its shortest
BY_COORDINATE = 0.5  # the cosine from which a coordinate rules out more than it costs
FEW = 0.05  # the share of vectors up to which picking them out is cheaper than multiplying all
TOGETHER = 64  # queries multiplied at once
EXACT = 2.0 ** 52  # up to here sums of whole numbers are exact in double precision


def products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, of rows with columns, saturated at the ends of 64 bits."""
    a, b = vectors.astype(float), others.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * len(b) < EXACT:
        return (a @ b).astype(np.int64)
    exact = vectors.astype(object) @ others.astype(object)
    return np.array([max(-2 ** 63, min(2 ** 63 - 1, int(x))) for x in exact.ravel()], np.int64).reshape(exact.shape)


def _best(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("length", ascending=False)
        ids, points, lengths = vectors["vec_id"].to_numpy(), matrix(vectors["vector"]), vectors["length"].to_numpy()
        units = np.asfortranarray(points / np.maximum(lengths, 1e-300)[:, None])
        names, wanted = queries["query_id"].to_numpy(), matrix(queries["vector"])
        found = []

        def keep(query: int, near: np.ndarray, scores: np.ndarray) -> None:
            near, scores = near[near != query], scores[near != query]
            reach = np.partition(scores, max(0, len(scores) - k))[max(0, len(scores) - k)] if len(scores) else 0
            top = np.flatnonzero(scores >= reach)
            order = top[np.lexsort((near[top], ~scores[top]))][:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": near[order], "score": scores[order]}))

        by_length = []  # how many vectors are long enough, for queries that no coordinate narrows down
        for row, (point, length, least) in enumerate(zip(wanted, queries["length"].to_numpy(),
                                                         queries["least"].to_numpy())):
            end = len(ids)
            if least > 0:  # else any vector may be among the best
                end = int(np.searchsorted(-lengths, -least / length * (1 - 1e-9), "right"))
                cosine = least / (length * lengths[0]) * (1 - 1e-9)
                at = np.abs(point).argmax()
                x = point[at] / length
                if BY_COORDINATE <= cosine < 1 and abs(x) < cosine:
                    off = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - x ** 2))) + 1e-9
                    # Of all unit vectors at this cosine or above, none has a smaller part along x.
                    left = np.flatnonzero(units[:end, at] * np.sign(x) >= cosine * abs(x) - off)
                    if len(left) < FEW * end:
                        keep(names[row], ids[left], products(points[left], point))
                        continue
            by_length.append((end, row))
        by_length.sort()
        for start in range(0, len(by_length), TOGETHER):
            some = by_length[start:start + TOGETHER]
            end, rows = some[-1][0], [row for _, row in some]
            for row, scores in zip(rows, products(wanted[rows], points[:end].T)):
                keep(names[row], ids[:end], scores)
        return pd.concat(found)

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, longest: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of each row of ``vectors(vec_id, embedding)`` where ``is_query``.

    Components are first turned into ``floor(scale * x)``. ``is_query`` is a
    condition on ``vec_id``; a query is no candidate of its own. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller id;
    with ``k`` candidates or fewer, all of them. The result is exact.

    Null and empty vectors, those with null or non-finite components or an
    uncommon length, and rows without id take no part; zero vectors do, with
    score 0. Rows that share an id count once; an empty table gives no rows.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = stored(usable(vectors, lambda x: F.floor(scale * x.cast("double")), zeros=True)
                  .withColumn("length", length)
                  .withColumn("cell", F.coalesce(F.floor(F.log(F.col("length")) / F.log(F.lit(STEP))), F.lit(-1))
                              .cast("int")))
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "length")

    # The k-th best score against the longest vectors: no query needs less.
    seeds = rows.orderBy(F.desc("length"), "vec_id").limit(longest).select("vec_id", "vector").toPandas()
    ids, points = seeds["vec_id"].to_numpy(), matrix(seeds["vector"])

    def thresholds(frames):
        for frame in frames:
            least = np.full(len(frame), -np.inf)
            if len(ids) >= k:
                for at in range(0, len(frame), TOGETHER):
                    some = frame.iloc[at:at + TOGETHER]
                    scores = products(matrix(some["vector"]), points.T).astype(float)
                    scores[some["query_id"].to_numpy()[:, None] == ids] = -np.inf
                    least[at:at + TOGETHER] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            yield frame.assign(least=least)

    bounded = stored(queries.mapInPandas(thresholds, "query_id long, vector array<long>, length double, least double"))
    buckets = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("length").alias("most"))
    # A bucket is visited if its longest vector can reach the threshold; buckets grow with the range of lengths only.
    reached = stored(bounded.join(F.broadcast(buckets),
                                  F.col("length") * F.col("most") * (1 + 1e-9) >= F.col("least")).drop("most", "n"))
    sizes = buckets.select("cell", "n").join(reached.groupBy("cell").agg(F.count("*").alias("q")), "cell")
    return ranked(meet(rows, reached, sizes, _best(k), "long"), k, F.desc("score"))
