"""What the two vector searches share: usable vectors, and a search in blocks that meet."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192  # candidates, or queries, that meet in one group


def usable(vectors: DataFrame, number: Callable[[Column], Column], zeros: bool) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be searched, each component passed through ``number``.

    Left out are rows without id, null or empty vectors, those with a null or
    non-finite component, all-zero ones unless ``zeros``, and vectors that are
    not of the commonest length. Rows that share an id count once.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0)).where(~bad)
    if not zeros:
        rows = rows.where(F.exists(x, lambda v: v != 0))
    common = rows.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(common.select("n")), F.size(x) == F.col("n"), "left_semi") \
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector")) \
        .select("vec_id", F.transform("vector", number).alias("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def as_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_arrow(run: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """A function over the batches of a partition from one over a batch that has rows."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and (made := run(batch)) is not None:
                yield made

    return over


def meet(candidates: DataFrame, queries: DataFrame, sizes: DataFrame, search: Callable, score: str) -> DataFrame:
    """Run ``search(candidates, queries)`` wherever both have the same ``cell``.

    ``sizes(cell, n, q)`` has the rows of a cell on either side. A cell with
    more than ``BLOCK`` of them is cut into blocks by id, and each block of
    candidates meets each block of queries once, so no group outgrows a task.
    """
    cut = sizes.select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("nb"),
                       F.ceil(F.col("q") / BLOCK).cast("int").alias("qb"))
    # A cell's own block by a hash of the id, every block of the other side.
    own = lambda name, blocks: F.pmod(F.xxhash64(name), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    left = candidates.join(cut, "cell").withColumn("a", own("vec_id", "nb")).withColumn("b", every("qb")) \
        .drop("nb", "qb")
    right = queries.join(cut, "cell").withColumn("b", own("query_id", "qb")).withColumn("a", every("nb")) \
        .drop("nb", "qb")
    keys = ["cell", "a", "b"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        search, f"query_id long, vec_id long, score {score}")


def ranked(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The first ``k`` of each query by ``order``, ties to the smaller id."""
    best = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
