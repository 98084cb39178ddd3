"""Growth, seasonality and compound-growth metrics over transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import growth_pct, guarded_ratio
from quarterlake.operators.filters import Slice, slice_filter
from quarterlake.plans.transactions import state_quarter_trends


def yoy_growth(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Yearly amount and count with growth against the previous year present.

    The ordered window runs over the yearly aggregate, one row per year.
    """
    flt = (flt or Slice()).only("states")
    yearly = (slice_filter(txn, flt).groupBy("year")
              .agg(F.sum("amount").alias("total_amount"), F.sum("count").alias("total_transactions")))
    w = Window.orderBy("year")
    return (yearly
            .withColumn("amount_growth", growth_pct(F.col("total_amount"), F.lag("total_amount").over(w)))
            .withColumn("txn_growth", growth_pct(F.col("total_transactions"), F.lag("total_transactions").over(w)))
            .orderBy("year"))


def seasonality_index(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Each state-quarter amount over the mean of that state-year's quarters present.

    The window is partitioned by (state, year), so it spreads across tasks.
    """
    series = state_quarter_trends(txn, flt).select("state", "year", "quarter", "total_amount")
    year_avg = F.avg("total_amount").over(Window.partitionBy("state", "year"))
    return (series.withColumn("year_avg", year_avg)
            .withColumn("seasonality_idx", guarded_ratio(F.col("total_amount"), F.col("year_avg"))))


def state_cagr_share(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Compound annual growth from a state's first to last year, and its latest share.

    ``m = max(1, years present - 1)``; the share divides each state's own
    latest yearly amount by the sum of those amounts over all states, taken
    as a scalar subquery so no single-partition window is needed.
    """
    flt = (flt or Slice()).only("states")
    yearly = slice_filter(txn, flt).groupBy("state", "year").agg(F.sum("amount").alias("total"))
    per_state = yearly.groupBy("state").agg(
        F.min_by("total", "year").alias("first"),
        F.max_by("total", "year").alias("last"),
        F.count("year").alias("years"))
    m = F.greatest(F.lit(1), F.col("years") - 1)
    raw = (F.pow(F.try_divide(F.col("last"), F.col("first")), 1.0 / m) - 1) * 100
    cagr = (F.when(F.col("first") == 0, F.lit(0.0))
            .when(F.isnan(raw) | (F.abs(raw) == float("inf")), F.lit(None))
            .otherwise(raw))
    total = per_state.agg(F.sum("last")).scalar()
    share = F.when(F.col("last").isNull(), F.lit(None)).when(total == 0, F.lit(0.0)).otherwise(100.0 * F.col("last") / total)
    return per_state.select("state", cagr.alias("cagr_pct"), F.col("last").alias("latest_amount"),
                            share.alias("latest_share_pct"))


YOY_GROWTH_SQL = """
WITH y AS (SELECT year, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions
           FROM aggregated_transaction GROUP BY year)
SELECT year, total_amount, total_transactions,
       (total_amount / nullif(lag(total_amount) OVER (ORDER BY year), 0) - 1) * 100 AS amount_growth,
       (total_transactions / nullif(lag(total_transactions) OVER (ORDER BY year), 0) - 1) * 100 AS txn_growth
FROM y
"""

SEASONALITY_INDEX_SQL = """
WITH q AS (SELECT state, year, quarter, sum(amount) AS total_amount
           FROM aggregated_transaction GROUP BY state, year, quarter),
     a AS (SELECT *, avg(total_amount) OVER (PARTITION BY state, year) AS year_avg FROM q)
SELECT state, year, quarter, total_amount, year_avg,
       CASE WHEN year_avg = 0 THEN 0.0 ELSE total_amount / year_avg END AS seasonality_idx
FROM a
"""

STATE_CAGR_SHARE_SQL = """
WITH y AS (SELECT state, year, sum(amount) AS total FROM aggregated_transaction GROUP BY state, year),
     s AS (SELECT state, arg_min(total, year) AS first, arg_max(total, year) AS last, count(*) AS years
           FROM y GROUP BY state),
     c AS (SELECT *, (pow(last / first, 1.0 / greatest(1, years - 1)) - 1) * 100 AS raw FROM s)
SELECT state,
       CASE WHEN first = 0 THEN 0.0 WHEN isnan(raw) OR isinf(raw) THEN NULL ELSE raw END AS cagr_pct,
       last AS latest_amount,
       CASE WHEN last IS NULL THEN NULL WHEN (SELECT sum(last) FROM s) = 0 THEN 0.0
            ELSE 100.0 * last / (SELECT sum(last) FROM s) END AS latest_share_pct
FROM c
"""
