"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised on their own, so k centroids a half
divide the space into k * k cells. A query visits the cells in order of the
summed distances to their two centroids, taken from a heap, until they hold the
wanted share of all vectors; the vectors of those cells are ranked by their
exact distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored
from quarterlake.llm.vectors import as_matrix, in_arrow, matrix, meet, ranked, usable

ROUNDS = 12


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def centroids(points: np.ndarray, k: int) -> np.ndarray:
    """k-means over the rows of ``points``; with fewer rows than ``k``, the rows themselves."""
    centres = points[:k].copy()
    for _ in range(ROUNDS):
        nearest = _squares(points, centres).argmin(1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(0)
    return centres


def cells_in_order(first: np.ndarray, second: np.ndarray):
    """Pairs of centroids by the sum of a query's distances to them, one by one."""
    a, b = first.argsort(), second.argsort()
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]) * len(second) + int(b[j])
        for i2, j2 in ((i + 1, j), (i, j + 1)):
            if i2 < len(a) and j2 < len(b) and (i2, j2) not in seen:
                seen.add((i2, j2))
                heapq.heappush(heap, (first[a[i2]] + second[b[j2]], i2, j2))


def _nearest(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            ids, points = vectors["vec_id"].to_numpy(), matrix(vectors["vector"])
            for query, point in zip(queries["query_id"].to_numpy(), matrix(queries["vector"])):
                apart = np.sqrt(((points - point) ** 2).sum(1))
                apart[ids == query] = np.inf
                near = np.flatnonzero(apart <= np.partition(apart, min(k, len(apart)) - 1)[min(k, len(apart)) - 1])
                near = near[np.lexsort((ids[near], apart[near]))][:k]
                near = near[ids[near] != query]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": apart[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, per_half: int = 16,
                       visited: float = 0.65, sample: int = 8192) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors(vec_id, embedding)`` where ``is_query``.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance in double precision, ties
    to the smaller id. All vectors are indexed; only the ``per_half`` centroids
    of each half come from a sample of at most ``sample`` rows. A query visits
    the nearest cells up to the share ``visited`` of all vectors: on vectors
    without clusters 0.65 finds 95 of 100 true neighbours, 1.0 finds all.

    Null, empty and zero vectors, those with null or non-finite components or
    an uncommon length, and rows without id take no part; rows that share an
    id count once. With too few vectors the index has fewer cells, and an empty
    table gives no rows.
    """
    rows = stored(usable(vectors, lambda x: x.cast("double"), zeros=False))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    points = matrix(chosen["vector"])
    half = points.shape[1] // 2
    halves = (slice(0, half), slice(half, None))
    centres = [centroids(points[:, h], per_half) for h in halves]

    def cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = as_matrix(batch.column(1))
        a, b = (_squares(x[:, h], c).argmin(1) for h, c in zip(halves, centres))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(a * len(centres[1]) + b, pa.int32())],
                                          names=["vec_id", "vector", "cell"])

    indexed = stored(rows.mapInArrow(in_arrow(cells), "vec_id long, vector array<double>, cell int"))
    sizes = {r.cell: r.n for r in indexed.groupBy("cell").agg(F.count("*").alias("n")).collect()}  # k * k at most
    wanted = visited * sum(sizes.values())

    def routes(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = as_matrix(batch.column(1))
        first, second = (_squares(x[:, h], c) for h, c in zip(halves, centres))
        row, cell = [], []
        for i in range(len(x)):
            held = 0
            for c in cells_in_order(first[i], second[i]):
                if c in sizes:
                    row.append(i)
                    cell.append(c)
                    held += sizes[c]
                    if held >= wanted and held > k:
                        break
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                           pa.array(cell, pa.int32())], names=["query_id", "vector", "cell"])

    queries = stored(rows.where(is_query).mapInArrow(in_arrow(routes),
                                                     "query_id long, vector array<double>, cell int"))
    counts = indexed.groupBy("cell").agg(F.count("*").alias("n")) \
        .join(queries.groupBy("cell").agg(F.count("*").alias("q")), "cell")
    return ranked(meet(indexed, queries, counts, _nearest(k), "double"), k, F.col("score"))
