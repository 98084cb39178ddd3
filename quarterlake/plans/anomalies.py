"""District quarters whose figures depart from what is usual for the district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def transaction_anomalies(dtxn: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Quarters in which a district's value per transaction or share of its state's transactions stands out.

    Each signal is compared with the district's own median over time, in units
    of the median distance from it, so a few odd quarters don't hide each other.
    Double-loaded rows count once. A district whose signal hardly ever moves has a
    spread of 0 and gives no row, nor do quarters without a signal.

    The rows are shuffled once, by district: removing double loads, summing and
    both medians all work on that partitioning. A median covers one district's
    quarters, so no task holds more than it would for one of them.
    """
    valid = (F.col("year") != 0) & F.col("quarter").between(1, 4) & F.col("district").isNotNull()
    once = dtxn.where(valid).repartition("state", "district").dropDuplicates()
    sums = once.groupBy("state", "district", "year", "quarter").agg(F.sum("count").alias("count"), F.sum("amount").alias("amount"))
    states = sums.groupBy("state", "year", "quarter").agg(F.sum("count").alias("state_count"))
    # A quotient by 0 is a missing signal, as is one of a missing figure.
    signals = sums.join(states, ["state", "year", "quarter"]).select(
        "state", "district", "year", "quarter", F.try_divide("amount", "count").alias("value"),
        F.try_divide(F.col("count"), F.col("state_count")).alias("share"))
    long = signals.unpivot(["state", "district", "year", "quarter"], ["value", "share"], "signal", "observed") \
        .where(F.col("observed").isNotNull())
    district = Window.partitionBy("state", "district", "signal")
    away: Column = F.abs(F.col("observed") - F.col("usual"))
    return (long.withColumn("usual", F.median("observed").over(district))
            .withColumn("spread", F.median(away).over(district)).where(F.col("spread") > 0)
            .withColumn("score", away / F.col("spread")).where(F.col("score") > threshold)
            .select("state", "district", "year", "quarter", "signal", "observed", "usual", "score"))


TRANSACTION_ANOMALIES_SQL = """
WITH sums AS (
    SELECT state, district, year, quarter, sum(count) AS count, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM map_transaction WHERE year <> 0 AND quarter BETWEEN 1 AND 4 AND district IS NOT NULL)
    GROUP BY ALL
), signals AS (
    SELECT *, 'value' AS signal, amount / nullif(count, 0) AS observed FROM sums
    UNION ALL
    SELECT *, 'share', count / nullif(sum(count) OVER (PARTITION BY state, year, quarter), 0) FROM sums
), usual AS (
    SELECT *, median(observed) OVER (PARTITION BY state, district, signal) AS usual FROM signals WHERE observed IS NOT NULL
), spread AS (
    SELECT *, median(abs(observed - usual)) OVER (PARTITION BY state, district, signal) AS spread FROM usual
)
SELECT state, district, year, quarter, signal, observed, usual, abs(observed - usual) / spread AS score
FROM spread WHERE spread > 0 AND abs(observed - usual) / spread > 5
"""
