"""Hard negatives against a plain search over small vectors, with ties, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterlake.llm.hard_negatives import bit_planes, mine_hard_negatives, scored, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.mark.parametrize("kind, most", [(np.int32, 300), (np.int64, 2 ** 28)])
def test_lookups_equal_products(kind, most):
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-most, most, (5, 13)), rng.integers(-most, most, (40, 13))
    assert (scored(bit_planes(rows), subset_sums(anchors, kind)) == anchors @ rows.T).all()


def plain(rows, every: int) -> list[tuple]:
    """The same selection by sorting all scores of each anchor."""
    points = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows}
    labels, found = {i: label for i, _, label in rows}, []
    for a in (i for i in points if i % every == 0):
        score = {i: sum(x * y for x, y in zip(points[a], points[i])) for i in points if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fit[:3])]
    return sorted(found)


def test_equals_plain_search(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 10))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + centres[0] + rng.normal(size=10) * .7], i % 3) for i in range(120)]
    rows += [(200 + i, rows[7][1], i % 2) for i in range(12)]  # equal vectors of two labels: ties
    odd = [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")] * 10, 1), (None, [1.0] * 10, 1), (303, [1.0] * 10, None), rows[7]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows, 10) and len(got) > 50


def test_few_rows_and_short_vectors(spark):
    is_anchor = F.col("vec_id") == 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), is_anchor).count() == 0
    table = spark.createDataFrame([(0, [1.0, 1.0], 1, "x"), (1, [1.0, 1.0, 5.0], 1, "x"), (2, [1.5], 2, "x")], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(table, is_anchor).collect()] == [(0, 1, 1, 2, 131072, 98304)]
