"""District and pincode metrics (``map_transaction``, ``top_transaction``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import top_k
from quarterlake.operators.filters import Slice, slice_filter


def district_totals(dtxn: DataFrame) -> DataFrame:
    """Amount and count per (state, district); namesakes in different states stay apart."""
    return (dtxn.groupBy("state", "district")
            .agg(F.sum("amount").alias("total_amount"), F.sum("count").alias("total_count")))


def top_districts(dtxn: DataFrame, flt: Slice | None = None, k: int = 10) -> DataFrame:
    """Largest districts grouped on the name alone, so namesakes merge."""
    flt = (flt or Slice()).only("year", "quarter", "states")
    per_name = (slice_filter(dtxn, flt).groupBy("district")
                .agg(F.sum("amount").alias("total_amount"), F.sum("count").alias("total_transactions")))
    return top_k(per_name, "total_amount", ["district"], k)


def top_state_districts(dtxn: DataFrame, k: int = 10) -> DataFrame:
    """Largest (state, district) pairs by amount."""
    per_pair = dtxn.groupBy("state", "district").agg(F.sum("amount").alias("total_amount"))
    return top_k(per_pair, "total_amount", ["state", "district"], k)


def pincode_totals(ttxn: DataFrame) -> DataFrame:
    """Transaction amount per pincode over the periods in which a top-ten list named it."""
    return (ttxn.where(F.col("entity_type").ilike("%pincode%"))
            .groupBy(F.col("entity_name").alias("pincode")).agg(F.sum("amount").alias("total_amount")))


def top_pincodes(ttxn: DataFrame, k: int = 10) -> DataFrame:
    """Largest pincodes of the top-ten lists, summed over the periods they were listed."""
    return top_k(pincode_totals(ttxn), "total_amount", ["pincode"], k)


def district_concentration(dtxn: DataFrame, k: int = 10) -> DataFrame:
    """Share of each state's amount in a quarter that its ``k`` largest districts hold.

    Districts without any amount count in ``districts`` only. The share is
    NULL where the state's total is NULL or 0.
    """
    period = ["state", "year", "quarter"]
    per_district = dtxn.groupBy(*period, "district").agg(F.sum("amount").alias("amount"))
    rank = F.row_number().over(Window.partitionBy(*period).orderBy(F.desc_nulls_last("amount")))
    return (per_district.withColumn("rank", rank).groupBy(*period)
            .agg(F.count("*").alias("districts"), F.sum("amount").alias("total_amount"),
                 F.sum(F.when(F.col("rank") <= k, F.col("amount"))).alias("top_amount"))
            .withColumn("top_share", F.try_divide("top_amount", "total_amount")))


def expansion_targets(tusers: DataFrame, ttxn: DataFrame) -> DataFrame:
    """Places among a state's top registered users that its top transactions of the quarter don't list.

    Where a state has no transaction list of that kind for the quarter, nothing is
    known about spending, so its places give no row. Repeated rows change nothing;
    rows that name no place are left out.
    """
    kind = ["state", "year", "quarter", "entity_type"]
    places = tusers.where(F.col("entity_name") != "Unknown").groupBy(*kind, "entity_name") \
        .agg(F.max("registered_users").alias("registered_users"))
    listed = ttxn.select(*kind, "entity_name").distinct()
    return places.join(listed, [*kind, "entity_name"], "left_anti").join(listed.select(*kind), kind, "left_semi") \
        .select(*kind, "entity_name", "registered_users")


DISTRICT_TOTALS_SQL = """
SELECT state, district, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_count
FROM map_transaction GROUP BY state, district
"""

TOP_DISTRICTS_SQL = """
SELECT district, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions
FROM map_transaction GROUP BY district ORDER BY total_amount DESC NULLS FIRST, district LIMIT 10
"""

TOP_STATE_DISTRICTS_SQL = """
SELECT state, district, sum(amount) AS total_amount
FROM map_transaction GROUP BY state, district
ORDER BY total_amount DESC NULLS FIRST, state, district LIMIT 10
"""

TOP_PINCODES_SQL = """
SELECT entity_name AS pincode, sum(amount) AS total_amount
FROM top_transaction WHERE entity_type ILIKE '%pincode%'
GROUP BY entity_name ORDER BY total_amount DESC NULLS FIRST, pincode LIMIT 10
"""

EXPANSION_TARGETS_SQL = """
SELECT state, year, quarter, entity_type, entity_name, max(registered_users) AS registered_users
FROM top_user u
WHERE entity_name <> 'Unknown'
  AND EXISTS (SELECT 1 FROM top_transaction t WHERE (t.state, t.year, t.quarter, t.entity_type) = (u.state, u.year, u.quarter, u.entity_type))
  AND NOT EXISTS (SELECT 1 FROM top_transaction t WHERE (t.state, t.year, t.quarter, t.entity_type, t.entity_name)
                  = (u.state, u.year, u.quarter, u.entity_type, u.entity_name))
GROUP BY ALL
"""
