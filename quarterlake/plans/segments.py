"""Districts in groups of like spending and app use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.schemas import NATIONAL

FIGURES = ["transactions_per_user", "amount_per_transaction", "opens_per_user"]
SETTLED = 0.001  # the share of districts that may still change sides at the end
ROUNDS = 200


def district_figures(dtxn: DataFrame, dusers: DataFrame) -> DataFrame:
    """Spending and app use of each district that has transactions and registered users."""
    def sums(table: DataFrame, *names: str) -> DataFrame:
        return table.where((F.col("state") != NATIONAL) & F.col("district").isNotNull()) \
            .groupBy("state", "district").agg(*[F.sum(n).alias(n) for n in names])

    both = sums(dtxn, "count", "amount").join(sums(dusers, "registered_users", "app_opens"), ["state", "district"])
    return both.where((F.col("count") > 0) & (F.col("registered_users") > 0)
                      & F.col("amount").isNotNull() & F.col("app_opens").isNotNull()) \
        .select("state", "district", (F.col("count") / F.col("registered_users")).alias(FIGURES[0]),
                (F.col("amount") / F.col("count")).alias(FIGURES[1]), (F.col("app_opens") / F.col("registered_users")).alias(FIGURES[2]))


def _nearest(point: list[Column], centres: list[list[float]]) -> Column:
    """Distance (squared) and place of the nearest centre."""
    away = [sum(((x - c) * (x - c) for x, c in zip(point, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("away"), F.lit(i).alias("at")) for i, d in enumerate(away)]))


def district_segments(dtxn: DataFrame, dusers: DataFrame, k: int = 4) -> DataFrame:
    """Every district's figures and its segment, 1 to ``k``.

    Districts join the segment whose mean is nearest, and the means follow, until
    hardly any district changes sides. Figures are first divided by their standard
    deviation; constant ones don't count. A segment left empty restarts at the
    district farthest from its own mean, so all ``k`` are used if so many districts
    differ. Each round is one pass that returns a row for each segment.

    Segments start from districts ordered by the sum of their scaled figures and
    cut into equal parts: the same input gives the same segments.
    """
    figures = district_figures(dtxn, dusers)
    spread = figures.agg(*[F.stddev(f).alias(f) for f in FIGURES]).first()
    used = [f for f in FIGURES if spread[f]]
    if not used:  # no districts, or all alike
        return figures.withColumn("segment", F.lit(1))
    scaled = [F.col(f) / spread[f] for f in used]
    points = figures.select(*[x.alias(f"x{i}") for i, x in enumerate(scaled)]).persist()
    point = [F.col(f"x{i}") for i in range(len(used))]
    total = sum(point[1:], point[0])
    cuts = points.agg(F.percentile_approx(total, [i / k for i in range(1, k)])).first()[0] if k > 1 else []
    part = sum((F.when(total > c, 1).otherwise(0) for c in cuts), F.lit(0))
    centres = [list(r)[1:] for r in points.groupBy(part.alias("part")).agg(*[F.avg(x) for x in point]).orderBy("part").collect()]
    before = None
    for _ in range(ROUNDS):
        moved = F.count_if(_nearest(point, before)["at"] != F.col("near.at")) if before else F.count("*")
        found = points.withColumn("near", _nearest(point, centres)).groupBy("near.at").agg(
            F.array(*[F.avg(x) for x in point]).alias("mean"), F.count("*").alias("n"), moved.alias("moved"),
            F.max(F.struct(F.col("near.away"), F.array(*point).alias("point"))).alias("far")).orderBy("at").collect()
        apart = sorted((r["far"] for r in found if r["far"]["away"] > 0), reverse=True)
        fresh = [list(r["point"]) for r in apart[:k - len(found)]]
        if before and not fresh and sum(r["moved"] for r in found) <= SETTLED * sum(r["n"] for r in found):
            break
        before = None if fresh or len(found) < len(centres) else centres
        centres = [list(r["mean"]) for r in found] + fresh
    points.unpersist()
    return figures.withColumn("segment", (_nearest(scaled, centres)["at"] + 1).cast("int"))
