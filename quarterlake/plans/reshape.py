"""Matrices (pivots) and long forms over the transaction metrics.

Pivot columns are fixed lists (the five transaction types, a year list),
so every result has a stable schema whatever the data holds. Cells are
conditional sums, which Spark computes in the same single aggregation as a
``pivot`` with explicit values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import guarded_ratio, top_k
from quarterlake.operators.filters import Slice
from quarterlake.plans.growth import seasonality_index
from quarterlake.plans.transactions import transaction_mix, type_quarter_trend
from quarterlake.schemas import TYPE_COLUMNS

DEFAULT_YEARS = (2018, 2019, 2020, 2021, 2022, 2023, 2024)


def _type_cells(type_col: str, value_col: str) -> list:
    """One summed cell per transaction type (absent or NULL as 0)."""
    return [F.coalesce(F.sum(F.when(F.col(type_col) == t, F.col(value_col))), F.lit(0.0)).alias(name)
            for name, t in TYPE_COLUMNS]


def period_type_pivot(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Amount by quarter label (rows) and transaction type (columns)."""
    trend = type_quarter_trend(txn, flt)
    return (trend.groupBy("period").agg(*_type_cells("transaction_type", "total_amount"))
            .orderBy("period"))


def year_type_pivot(txn: DataFrame) -> DataFrame:
    """Amount by year (rows) and transaction type (columns), national rows included."""
    return txn.groupBy("year").agg(*_type_cells("transaction_type", "amount")).orderBy("year")


def state_year_pivot(txn: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Amount by state (rows) and year (one column per listed year)."""
    cells = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("amount"))), F.lit(0.0)).alias(str(y))
             for y in years]
    return txn.groupBy("state").agg(*cells)


def mix_share_matrix(txn: DataFrame, flt: Slice | None = None, k: int = 5) -> DataFrame:
    """Each type's share of the state's amount, for the ``k`` largest states."""
    mix = transaction_mix(txn, flt, k)
    total = F.coalesce(F.sum("total_amount"), F.lit(0.0))
    sums = mix.groupBy("state").agg(total.alias("_total"), *_type_cells("transaction_type", "total_amount"))
    return sums.select("state", *[F.when(F.col("_total") != 0, F.col(n) / F.col("_total")).alias(n)
                                  for n, _ in TYPE_COLUMNS])


def seasonality_matrix(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """A state's mean seasonality index per quarter of the year (quarters 1-4)."""
    idx = seasonality_index(txn, flt).where(F.col("quarter").between(1, 4))
    cells = [F.coalesce(F.avg(F.when(F.col("quarter") == q, F.col("seasonality_idx"))), F.lit(0.0)).alias(f"q{q}")
             for q in (1, 2, 3, 4)]
    return idx.groupBy("state").agg(*cells)


def type_share_series(txn: DataFrame, flt: Slice | None = None, k: int = 6) -> DataFrame:
    """Per quarter label, each of the ``k`` leading types' share of the quarter's amount.

    Shares are taken over all types; the ``k`` types with the largest total
    are kept. The dense (period x kept type) grid is made by exploding the
    ``k`` kept types, delivered as one small scalar array, beside each
    period, then left-joined to the shares.
    """
    trend = type_quarter_trend(txn, flt).withColumn("_amt", F.coalesce("total_amount", F.lit(0.0)))
    per_period = trend.groupBy("period", "transaction_type").agg(F.sum("_amt").alias("_amt"))
    period_total = F.sum("_amt").over(Window.partitionBy("period"))
    shares = per_period.withColumn("share", guarded_ratio(F.col("_amt"), period_total))
    type_tot = per_period.groupBy("transaction_type").agg(F.sum("_amt").alias("_tot"))
    kept = (type_tot.orderBy(F.desc_nulls_first("_tot"), F.asc_nulls_last("transaction_type")).limit(k)
            .agg(F.collect_list(F.struct("transaction_type")).alias("types")))
    grid = (per_period.select("period").distinct()
            .select("period", F.explode(kept.scalar()).alias("_t"))
            .select("period", F.col("_t.transaction_type").alias("transaction_type")))
    cond = (grid.period == shares.period) & grid.transaction_type.eqNullSafe(shares.transaction_type)
    return (grid.join(shares, cond, "left")
            .select(grid.period, grid.transaction_type, F.coalesce(shares.share, F.lit(0.0)).alias("share"))
            .orderBy("period", F.asc_nulls_last("transaction_type")))


_CELLS_SQL = ",\n".join(
    f"       coalesce(sum(CASE WHEN transaction_type = '{t}' THEN {{v}} END), 0.0) AS {n}"
    for n, t in TYPE_COLUMNS)

PERIOD_TYPE_PIVOT_SQL = f"""
WITH t AS (SELECT CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period, transaction_type,
                  sum(amount) AS total_amount
           FROM aggregated_transaction GROUP BY year, quarter, transaction_type)
SELECT period,
{_CELLS_SQL.format(v='total_amount')}
FROM t GROUP BY period
"""

YEAR_TYPE_PIVOT_SQL = f"""
SELECT year,
{_CELLS_SQL.format(v='amount')}
FROM aggregated_transaction GROUP BY year
"""

STATE_YEAR_PIVOT_SQL = "SELECT state,\n" + ",\n".join(
    f"       coalesce(sum(CASE WHEN year = {y} THEN amount END), 0.0) AS \"{y}\"" for y in DEFAULT_YEARS
) + "\nFROM aggregated_transaction GROUP BY state"

MIX_SHARE_MATRIX_SQL = """
WITH chosen AS (
  SELECT state FROM aggregated_transaction WHERE state <> 'All'
  GROUP BY state ORDER BY sum(amount) DESC NULLS FIRST, state LIMIT 5),
 mix AS (SELECT state, transaction_type, sum(amount) AS total_amount FROM aggregated_transaction
         WHERE state IN (SELECT state FROM chosen) GROUP BY state, transaction_type),
 s AS (SELECT state, coalesce(sum(total_amount), 0.0) AS tot,
""" + _CELLS_SQL.format(v="total_amount") + """
       FROM mix GROUP BY state)
SELECT state,
       CASE WHEN tot <> 0 THEN p2p / tot END AS p2p,
       CASE WHEN tot <> 0 THEN merchant / tot END AS merchant,
       CASE WHEN tot <> 0 THEN recharge_bill / tot END AS recharge_bill,
       CASE WHEN tot <> 0 THEN financial_services / tot END AS financial_services,
       CASE WHEN tot <> 0 THEN others / tot END AS others
FROM s
"""

SEASONALITY_MATRIX_SQL = """
WITH q AS (SELECT state, year, quarter, sum(amount) AS total_amount
           FROM aggregated_transaction GROUP BY state, year, quarter),
     a AS (SELECT *, avg(total_amount) OVER (PARTITION BY state, year) AS year_avg FROM q),
     i AS (SELECT state, quarter,
                  CASE WHEN year_avg = 0 THEN 0.0 ELSE total_amount / year_avg END AS idx
           FROM a WHERE quarter BETWEEN 1 AND 4)
SELECT state,
       coalesce(avg(CASE WHEN quarter = 1 THEN idx END), 0.0) AS q1,
       coalesce(avg(CASE WHEN quarter = 2 THEN idx END), 0.0) AS q2,
       coalesce(avg(CASE WHEN quarter = 3 THEN idx END), 0.0) AS q3,
       coalesce(avg(CASE WHEN quarter = 4 THEN idx END), 0.0) AS q4
FROM i GROUP BY state
"""

TYPE_SHARE_SERIES_SQL = """
WITH t AS (SELECT CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period, transaction_type,
                  coalesce(sum(amount), 0.0) AS amt
           FROM aggregated_transaction GROUP BY year, quarter, transaction_type),
     p AS (SELECT period, transaction_type, sum(amt) AS amt FROM t GROUP BY period, transaction_type),
     s AS (SELECT *, CASE WHEN sum(amt) OVER (PARTITION BY period) = 0 THEN 0.0
                          ELSE amt / sum(amt) OVER (PARTITION BY period) END AS share FROM p),
     k AS (SELECT transaction_type FROM p GROUP BY transaction_type
           ORDER BY sum(amt) DESC NULLS FIRST, transaction_type NULLS LAST LIMIT 6),
     g AS (SELECT DISTINCT p.period, k.transaction_type FROM p, k)
SELECT g.period, g.transaction_type, coalesce(s.share, 0.0) AS share
FROM g LEFT JOIN s ON g.period = s.period AND g.transaction_type IS NOT DISTINCT FROM s.transaction_type
"""
