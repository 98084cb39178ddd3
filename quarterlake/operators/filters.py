"""Dashboard filters over fact tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.schemas import NATIONAL


@dataclass(frozen=True)
class Slice:
    """Filter choice of the dashboard; ``None`` (or an empty list) means no filter.

    ``states`` is a list of exact state values; ``'All'`` (the national
    marker) is an ordinary value there. ``include_national=False`` removes
    the national rows, which otherwise sit beside the state rows so that
    unfiltered totals count every figure twice.
    """

    year: int | None = None
    quarter: int | None = None
    states: tuple[str, ...] = field(default_factory=tuple)
    transaction_type: str | None = None
    include_national: bool = True

    def only(self, *names: str) -> "Slice":
        """The same slice keeping only the named filters (others cleared); national rows stay in or out."""
        keep = set(names)
        return Slice(
            year=self.year if "year" in keep else None,
            quarter=self.quarter if "quarter" in keep else None,
            states=self.states if "states" in keep else (),
            transaction_type=self.transaction_type if "transaction_type" in keep else None,
            include_national=self.include_national,
        )

    def with_states(self, states) -> "Slice":
        return replace(self, states=tuple(states or ()))


def slice_filter(df: DataFrame, flt: Slice | None = None, type_column: str = "transaction_type") -> DataFrame:
    """Rows of a fact table meeting every filter of ``flt``.

    Equality is exact; a NULL in a filtered column never matches. The
    predicates are plain column comparisons, so Spark pushes them into the
    Parquet scan (and prunes partitions when the table is partitioned).
    """
    flt = flt or Slice()
    cond = F.lit(True)
    if flt.year is not None:
        cond = cond & (F.col("year") == F.lit(int(flt.year)))
    if flt.quarter is not None:
        cond = cond & (F.col("quarter") == F.lit(int(flt.quarter)))
    if flt.states:
        cond = cond & F.col("state").isin(list(flt.states))
    if flt.transaction_type is not None:
        cond = cond & (F.col(type_column) == F.lit(flt.transaction_type))
    if not flt.include_national:
        cond = cond & (F.col("state") != F.lit(NATIONAL))
    return df.where(cond)


def distinct_states(txn: DataFrame) -> DataFrame:
    """Distinct state values, the national marker included, sorted."""
    return txn.select("state").distinct().orderBy(F.asc_nulls_last("state"))
