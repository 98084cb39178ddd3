"""Column helpers shared by the metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """Quarter label such as ``2021-Q3`` (``0-Q2`` when the year is unknown)."""
    return F.concat(_col(year).cast("string"), F.lit("-Q"), _col(quarter).cast("string"))


def quarter_start(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """First day of the quarter, or NULL when year is 0 or quarter is not 1-4."""
    y, q = _col(year), _col(quarter)
    valid = q.between(1, 4) & (y != 0)
    return F.when(valid, F.make_date(y, q * 3 - 2, F.lit(1)))


def quarter_end(start: Column) -> Column:
    """Last day of the quarter that begins on ``start``."""
    return F.last_day(F.add_months(start, 2))


def guarded_ratio(num: Column, den: Column, zero_value: float = 0.0) -> Column:
    """``num / den``; ``zero_value`` when den is 0; NULL when either is NULL."""
    return F.when((den == 0) & num.isNotNull(), F.lit(zero_value)).otherwise(F.try_divide(num, den))


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change; NULL when either is NULL or the previous value is 0."""
    return (F.try_divide(current.cast("double"), previous.cast("double")) - 1) * 100


def top_k(df: DataFrame, measure: str, keys: list[str], k: int,
          nulls_first: bool = True) -> DataFrame:
    """First ``k`` rows by ``measure`` descending, ties by ``keys`` ascending.

    Spark plans this as a distributed top-k (per-partition heaps merged on
    one task), so no full sort of the input happens.
    """
    order = F.desc_nulls_first(measure) if nulls_first else F.desc_nulls_last(measure)
    return df.orderBy(order, *[F.asc_nulls_last(k_) for k_ in keys]).limit(k)


def amount_sum(col: str = "amount") -> Column:
    """Sum of a money column; NULLs ignored, NULL when all are NULL."""
    return F.sum(col)
