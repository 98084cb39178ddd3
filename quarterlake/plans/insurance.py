"""Insurance metrics over ``aggregated_insurance``, alone and beside transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import growth_pct, guarded_ratio, period_label, top_k
from quarterlake.operators.filters import Slice, slice_filter


def insurance_state_totals(ins: DataFrame) -> DataFrame:
    """Insurance amount and count per state over all quarters and types."""
    return (ins.groupBy("state")
            .agg(F.sum("amount").alias("total_insurance_amount"),
                 F.sum("count").alias("total_insurance_count")))


def insurance_trends(ins: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Insurance totals per year and quarter in time order (state filter)."""
    flt = (flt or Slice()).only("states")
    return (slice_filter(ins, flt).groupBy("year", "quarter")
            .agg(F.sum("amount").alias("total_amount"), F.sum("count").alias("total_count"))
            .withColumn("period", period_label()).orderBy("year", "quarter"))


def insurance_state_quarter(ins: DataFrame) -> DataFrame:
    """Insurance amount per state and quarter."""
    return ins.groupBy("state", "year", "quarter").agg(F.sum("amount").alias("total_amount"))


def top_insurance_states(ins: DataFrame, flt: Slice | None = None, k: int = 10) -> DataFrame:
    """The ``k`` states with the largest insurance amount."""
    flt = (flt or Slice()).only("year", "quarter", "states")
    per_state = (slice_filter(ins, flt).groupBy("state")
                 .agg(F.sum("amount").alias("insurance_amount"), F.sum("count").alias("insurance_count")))
    return top_k(per_state, "insurance_amount", ["state"], k)


def insurance_yoy(ins: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Insurance amount per year with growth against the previous year present.

    The window runs over the yearly aggregate (one row per year).
    """
    flt = (flt or Slice()).only("states")
    yearly = slice_filter(ins, flt).groupBy("year").agg(F.sum("amount").alias("total_amount"))
    prev = F.lag("total_amount").over(Window.orderBy("year"))
    return yearly.withColumn("yoy_pct", growth_pct(F.col("total_amount"), prev)).orderBy("year")


def insurance_penetration(txn: DataFrame, ins: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Insurance amount as a fraction of transaction amount per state.

    Both sides are aggregated per state before the join (one row per state
    each), so the join moves only those small aggregates. Empty when either
    filtered input has no rows.
    """
    flt = (flt or Slice()).only("year", "quarter", "states")
    t_rows = slice_filter(txn, flt)
    i_rows = slice_filter(ins, flt)
    t = t_rows.groupBy("state").agg(F.sum("amount").alias("txn_amount"))
    i = i_rows.groupBy("state").agg(F.sum("amount").alias("_ins"))
    out = (t.join(i, "state", "left")
           .select("state", "txn_amount", F.coalesce("_ins", F.lit(0.0)).alias("insurance_amount")))
    out = out.withColumn("penetration", guarded_ratio(F.col("insurance_amount"), F.col("txn_amount")))
    return (out.where(t_rows.exists() & i_rows.exists())
            .orderBy(F.desc_nulls_last("penetration"), "state"))


def top_states_vs_insurance(txn: DataFrame, ins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest states by transaction amount beside their insurance amount."""
    t = txn.groupBy("state").agg(F.sum("amount").alias("transaction_amount"))
    chosen = top_k(t, "transaction_amount", ["state"], k)
    i = (ins.join(F.broadcast(chosen.select("state")), "state", "left_semi")
         .groupBy("state").agg(F.sum("amount").alias("_ins")))
    return (chosen.join(i, "state", "left")
            .select("state", "transaction_amount", F.coalesce("_ins", F.lit(0.0)).alias("insurance_amount"))
            .orderBy(F.desc_nulls_first("transaction_amount"), "state"))


INSURANCE_STATE_TOTALS_SQL = """
SELECT state, sum(amount) AS total_insurance_amount, CAST(sum(count) AS BIGINT) AS total_insurance_count
FROM aggregated_insurance GROUP BY state
"""

INSURANCE_TRENDS_SQL = """
SELECT year, quarter, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_count,
       CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period
FROM aggregated_insurance GROUP BY year, quarter
"""

INSURANCE_STATE_QUARTER_SQL = """
SELECT state, year, quarter, sum(amount) AS total_amount
FROM aggregated_insurance GROUP BY state, year, quarter
"""

TOP_INSURANCE_STATES_SQL = """
SELECT state, sum(amount) AS insurance_amount, CAST(sum(count) AS BIGINT) AS insurance_count
FROM aggregated_insurance GROUP BY state
ORDER BY insurance_amount DESC NULLS FIRST, state LIMIT 10
"""

INSURANCE_YOY_SQL = """
WITH y AS (SELECT year, sum(amount) AS total_amount FROM aggregated_insurance GROUP BY year)
SELECT year, total_amount,
       (total_amount / nullif(lag(total_amount) OVER (ORDER BY year), 0) - 1) * 100 AS yoy_pct
FROM y
"""

INSURANCE_PENETRATION_SQL = """
WITH t AS (SELECT state, sum(amount) AS txn_amount FROM aggregated_transaction GROUP BY state),
     i AS (SELECT state, sum(amount) AS ins FROM aggregated_insurance GROUP BY state)
SELECT t.state, txn_amount, coalesce(i.ins, 0) AS insurance_amount,
       CASE WHEN txn_amount = 0 THEN 0.0 ELSE coalesce(i.ins, 0) / txn_amount END AS penetration
FROM t LEFT JOIN i ON t.state = i.state
WHERE EXISTS (SELECT 1 FROM aggregated_transaction) AND EXISTS (SELECT 1 FROM aggregated_insurance)
"""

TOP_STATES_VS_INSURANCE_SQL = """
WITH t AS (SELECT state, sum(amount) AS transaction_amount FROM aggregated_transaction GROUP BY state
           ORDER BY transaction_amount DESC NULLS FIRST, state LIMIT 10),
     i AS (SELECT state, sum(amount) AS ins FROM aggregated_insurance GROUP BY state)
SELECT t.state, transaction_amount, coalesce(i.ins, 0) AS insurance_amount
FROM t LEFT JOIN i ON t.state = i.state
"""
