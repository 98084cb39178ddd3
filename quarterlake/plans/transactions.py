"""Transaction metrics over ``aggregated_transaction``.

Every function takes the fact table (and a :class:`Slice` where the metric
is filterable) and returns a lazy DataFrame. Sums ignore NULLs and are NULL
when every value is NULL; repeated rows count each time; national rows
(state ``'All'``) take part unless a filter removes them.

Each ``*_SQL`` constant states the same result in plain SQL over the table
(with no filter and default parameters); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import guarded_ratio, period_label, quarter_start, top_k
from quarterlake.operators.filters import Slice, slice_filter
from quarterlake.schemas import MERCHANT, NATIONAL, P2P


def _sums(amount_name: str = "total_amount", count_name: str = "total_transactions"):
    return [F.sum("amount").alias(amount_name), F.sum("count").alias(count_name)]


def _row_value() -> F.Column:
    """Per-row amount per transaction, NULL where count is 0 or NULL."""
    return F.when(F.col("count") != 0, F.col("amount") / F.col("count"))


def period_columns(txn: DataFrame) -> DataFrame:
    """Every row with its quarter label and the quarter's first day."""
    return txn.withColumn("period", period_label()).withColumn("period_start", quarter_start())


def summary_metrics(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """One KPI row: total amount, transactions, distinct states, mean row amount."""
    return slice_filter(txn, flt).agg(
        *_sums(),
        F.countDistinct("state").alias("total_states"),
        F.avg("amount").alias("avg_transaction_value"),
    )


def top_states(txn: DataFrame, flt: Slice | None = None, k: int = 10) -> DataFrame:
    """The ``k`` largest states by amount (NULL first, ties by state)."""
    per_state = slice_filter(txn, flt).groupBy("state").agg(*_sums())
    return top_k(per_state, "total_amount", ["state"], k)


def state_totals(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Amount and count per state (year and quarter filters)."""
    flt = (flt or Slice()).only("year", "quarter")
    return slice_filter(txn, flt).groupBy("state").agg(*_sums(count_name="total_count"))


def quarterly_trends(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Totals per year and quarter in time order, with the quarter label."""
    flt = (flt or Slice()).only("year", "states", "transaction_type")
    return (slice_filter(txn, flt).groupBy("year", "quarter").agg(*_sums())
            .withColumn("period", period_label()).orderBy("year", "quarter"))


def type_breakdown(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Totals per transaction type (year, quarter and state filters)."""
    flt = (flt or Slice()).only("year", "quarter", "states")
    return (slice_filter(txn, flt).groupBy("transaction_type").agg(*_sums())
            .orderBy(F.desc_nulls_first("total_amount"), F.asc_nulls_last("transaction_type")))


def type_avg_value(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Unweighted mean of per-row amount/count per type; groups with transactions only."""
    flt = (flt or Slice()).only("year", "quarter")
    return (slice_filter(txn, flt).groupBy("transaction_type")
            .agg(*_sums(), F.avg(_row_value()).alias("avg_value"))
            .where(F.col("total_transactions") > 0))


def quarter_pattern(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Mean fact-row amount and count per quarter of the year."""
    flt = (flt or Slice()).only("year")
    return (slice_filter(txn, flt).groupBy("quarter")
            .agg(F.avg("amount").alias("avg_amount"), F.avg("count").alias("avg_transactions"))
            .orderBy("quarter"))


def type_quarter_trend(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Amount per year, quarter and type: one series per type."""
    flt = (flt or Slice()).only("year", "states")
    return (slice_filter(txn, flt).groupBy("year", "quarter", "transaction_type")
            .agg(F.sum("amount").alias("total_amount"))
            .withColumn("period", period_label()))


def state_quarter_trends(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Amount and count per state and quarter: one series per state."""
    flt = (flt or Slice()).only("year", "states")
    return (slice_filter(txn, flt).groupBy("state", "year", "quarter")
            .agg(*_sums(count_name="total_count")))


def merchant_p2p_share(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Merchant versus peer-to-peer amount per state and their shares of the two."""
    flt = (flt or Slice()).only("year", "states")
    t = F.col("transaction_type")
    m = F.coalesce(F.sum(F.when(t == MERCHANT, F.col("amount"))), F.lit(0.0))
    p = F.coalesce(F.sum(F.when(t == P2P, F.col("amount"))), F.lit(0.0))
    out = slice_filter(txn, flt).groupBy("state").agg(m.alias("merchant_amt"), p.alias("p2p_amt"))
    share = guarded_ratio(F.col("merchant_amt"), F.col("merchant_amt") + F.col("p2p_amt"))
    return out.withColumn("merchant_share", share).withColumn("p2p_share", 1 - F.col("merchant_share"))


def merchant_p2p_long(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """The two shares of :func:`merchant_p2p_share` in long form, two rows per state."""
    wide = merchant_p2p_share(txn, flt)
    return wide.unpivot("state", ["merchant_share", "p2p_share"], "type", "share")


def state_volatility(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Mean, sample deviation and coefficient of variation of a state's quarter totals."""
    series = state_quarter_trends(txn, flt)
    out = series.groupBy("state").agg(F.avg("total_amount").alias("mean_amount"),
                                      F.stddev_samp("total_amount").alias("std_amount"))
    cv = (F.when(F.col("mean_amount") == 0, F.lit(0.0))
          .otherwise(F.try_divide(F.col("std_amount"), F.col("mean_amount"))))
    return out.withColumn("cv", cv)


def state_type_avg_value(txn: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Weighted value per transaction (sum amount / sum count) per state and type."""
    flt = (flt or Slice()).only("year", "states")
    out = (slice_filter(txn, flt).groupBy("state", "transaction_type")
           .agg(F.sum("amount").alias("total_amount"), F.sum("count").alias("total_count")))
    return out.withColumn("avg_value", guarded_ratio(F.col("total_amount"), F.col("total_count")))


def type_value_distribution(txn: DataFrame, flt: Slice | None = None, accuracy: int = 1000) -> DataFrame:
    """Exact min, quartiles and max of state-level average values per type.

    A sketch of fixed size first gives bounds between which each quartile must lie,
    a few thousandths of the states apart. Values below are only counted; those
    between are counted value by value, and the one at the wanted rank is the
    quartile. So no task holds or sorts all values of a type.
    """
    vals = state_type_avg_value(txn, flt).select(F.col("transaction_type").alias("type"), F.col("avg_value").alias("v"))
    parts, slack = (0.25, 0.5, 0.75), 2 / accuracy
    bounds = F.percentile_approx("v", [x for p in parts for x in (p - slack, p + slack)], accuracy)
    types = vals.groupBy("type").agg(F.count("v").alias("states"), F.min("v").alias("min"), bounds.alias("b"), F.max("v").alias("max"))
    few = F.col("states") <= 2 * accuracy  # then the bounds may miss by a place, and all values fit a task
    # The two values on either side of a quartile, which lies (n - 1) * p places above the smallest.
    wanted = types.where("states > 0").select("type", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), ((F.col("states") - 1) * p).alias("place"),
                 F.when(few, F.col("min")).otherwise(F.col("b")[2 * i]).alias("low"), F.when(few, F.col("max")).otherwise(F.col("b")[2 * i + 1]).alias("high"))
        for i, p in enumerate(parts)])).alias("w")).select(F.col("type").alias("of"), "w.*")
    near = vals.join(wanted, F.col("type").eqNullSafe(F.col("of")) & (F.col("v") <= F.col("high"))) \
        .groupBy("of", "part", "place", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("of", "part").orderBy(F.asc_nulls_first("v")))  # all below come first, as one row
    at = lambda rank: F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank), F.col("v")))
    share = F.col("place") - F.floor("place")
    found = near.withColumn("upto", upto).groupBy("of", "part", "place").agg(at(F.floor("place")).alias("a"), at(F.ceil("place")).alias("b")) \
        .withColumn("q", F.col("a") * (1 - share) + F.col("b") * share)
    quartiles = found.groupBy("of").agg(*[F.max(F.when(F.col("part") == i, F.col("q"))).alias(f"q{i + 1}") for i in range(3)])
    return types.join(quartiles, F.col("type").eqNullSafe(F.col("of")), "left").select(
        F.col("type").alias("transaction_type"), "states", "min", "q1", F.col("q2").alias("median"), "q3", "max")


def approx_type_value_distribution(txn: DataFrame, flt: Slice | None = None,
                                   accuracy: int = 10000) -> DataFrame:
    """As :func:`type_value_distribution` with sketch-based quartiles.

    ``percentile_approx`` keeps a fixed-size summary per group, so the
    memory per type does not grow with the number of states; the rank error
    is at most ``1/accuracy`` of the group size.
    """
    vals = state_type_avg_value(txn, flt)
    v = F.col("avg_value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (vals.groupBy("transaction_type")
            .agg(F.count(v).alias("states"), F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
            .select("transaction_type", "states", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))


def transaction_mix(txn: DataFrame, flt: Slice | None = None, k: int = 5) -> DataFrame:
    """Per-type amounts of the ``k`` largest states, national rows excluded.

    The table is aggregated once per (state, type); the state ranking is
    taken from that small aggregate and applied with a semi join against a
    ``k``-row side, so the fact rows are scanned once.
    """
    flt = (flt or Slice()).only("year", "quarter")
    rows = slice_filter(txn, flt).where(F.col("state") != NATIONAL)
    mix = rows.groupBy("state", "transaction_type").agg(F.sum("amount").alias("total_amount"))
    totals = mix.groupBy("state").agg(F.sum("total_amount").alias("state_amount"))
    chosen = top_k(totals, "state_amount", ["state"], k).select("state")
    return (mix.join(F.broadcast(chosen), "state", "left_semi")
            .orderBy("state", F.desc_nulls_first("total_amount"), F.asc_nulls_last("transaction_type")))


def state_rankings(txn: DataFrame, flt: Slice | None = None, k: int = 15) -> DataFrame:
    """The ``k`` largest states with transactions, with mean per-row value and rank."""
    flt = (flt or Slice()).only("year", "quarter")
    per_state = (slice_filter(txn, flt).groupBy("state")
                 .agg(*_sums(), F.avg(_row_value()).alias("avg_transaction_value"))
                 .where(F.col("total_transactions") > 0))
    best = top_k(per_state, "total_amount", ["state"], k)
    # The window runs over at most k rows left by the top-k.
    w = Window.orderBy(F.desc_nulls_first("total_amount"), F.asc_nulls_last("state"))
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def top_bottom_states(txn: DataFrame, flt: Slice | None = None, k: int = 5) -> DataFrame:
    """The ``k`` largest and ``k`` smallest states, labelled; a state in both is 'Top 5'.

    Both ends come from distributed top-k selections (no global sort or
    single-partition window over all states); only the 2k survivors meet.
    """
    flt = (flt or Slice()).only("year", "quarter")
    per_state = (slice_filter(txn, flt).where(F.col("state") != NATIONAL)
                 .groupBy("state").agg(F.sum("amount").alias("total_amount")))
    top = top_k(per_state, "total_amount", ["state"], k).withColumn("category", F.lit("Top 5"))
    bottom = (per_state.orderBy(F.asc_nulls_last("total_amount"), F.asc_nulls_last("state")).limit(k)
              .join(top.select("state"), "state", "left_anti")
              .withColumn("category", F.lit("Bottom 5")))
    return top.unionByName(bottom).orderBy(F.desc_nulls_first("total_amount"), "state")


def national_reconciliation(txn: DataFrame) -> DataFrame:
    """National figures against the sum of state figures per quarter and type.

    Exposes the double counting of unfiltered totals and quarters where the
    national and state deliveries disagree.
    """
    national = F.col("state") == NATIONAL
    return (txn.groupBy("year", "quarter", "transaction_type")
            .agg(F.sum(F.when(national, F.col("amount"))).alias("national_amount"),
                 F.sum(F.when(~national, F.col("amount"))).alias("states_amount"),
                 F.countDistinct(F.when(~national, F.col("state"))).alias("states"))
            .withColumn("difference", F.col("national_amount") - F.col("states_amount"))
            .select("year", "quarter", "transaction_type", "national_amount", "states_amount",
                    "difference", "states"))


# --- reference SQL (plain SQL over aggregated_transaction, default parameters) ---

SLICE_FILTER_SQL = "SELECT * FROM aggregated_transaction"

DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM aggregated_transaction"

PERIOD_COLUMNS_SQL = """
SELECT *, CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period,
       CASE WHEN quarter BETWEEN 1 AND 4 AND year <> 0
            THEN make_date(year, quarter * 3 - 2, 1) END AS period_start
FROM aggregated_transaction
"""

SUMMARY_METRICS_SQL = """
SELECT sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions,
       count(DISTINCT state) AS total_states, avg(amount) AS avg_transaction_value
FROM aggregated_transaction
"""

TOP_STATES_SQL = """
SELECT state, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions
FROM aggregated_transaction GROUP BY state
ORDER BY total_amount DESC NULLS FIRST, state LIMIT 10
"""

STATE_TOTALS_SQL = """
SELECT state, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_count
FROM aggregated_transaction GROUP BY state
"""

QUARTERLY_TRENDS_SQL = """
SELECT year, quarter, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions,
       CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period
FROM aggregated_transaction GROUP BY year, quarter ORDER BY year, quarter
"""

TYPE_BREAKDOWN_SQL = """
SELECT transaction_type, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions
FROM aggregated_transaction GROUP BY transaction_type
"""

TYPE_AVG_VALUE_SQL = """
SELECT transaction_type, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions,
       avg(CASE WHEN count <> 0 THEN amount / count END) AS avg_value
FROM aggregated_transaction GROUP BY transaction_type HAVING sum(count) > 0
"""

QUARTER_PATTERN_SQL = """
SELECT quarter, avg(amount) AS avg_amount, avg(count) AS avg_transactions
FROM aggregated_transaction GROUP BY quarter
"""

TYPE_QUARTER_TREND_SQL = """
SELECT year, quarter, transaction_type, sum(amount) AS total_amount,
       CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period
FROM aggregated_transaction GROUP BY year, quarter, transaction_type
"""

STATE_QUARTER_TRENDS_SQL = """
SELECT state, year, quarter, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_count
FROM aggregated_transaction GROUP BY state, year, quarter
"""

MERCHANT_P2P_SHARE_SQL = """
WITH s AS (
  SELECT state,
         coalesce(sum(CASE WHEN transaction_type = 'Merchant payments' THEN amount END), 0) AS merchant_amt,
         coalesce(sum(CASE WHEN transaction_type = 'Peer-to-peer payments' THEN amount END), 0) AS p2p_amt
  FROM aggregated_transaction GROUP BY state)
SELECT state, merchant_amt, p2p_amt,
       CASE WHEN merchant_amt + p2p_amt = 0 THEN 0 ELSE merchant_amt / (merchant_amt + p2p_amt) END AS merchant_share,
       1 - CASE WHEN merchant_amt + p2p_amt = 0 THEN 0 ELSE merchant_amt / (merchant_amt + p2p_amt) END AS p2p_share
FROM s
"""

MERCHANT_P2P_LONG_SQL = f"""
WITH w AS ({MERCHANT_P2P_SHARE_SQL})
SELECT state, 'merchant_share' AS type, merchant_share AS share FROM w
UNION ALL
SELECT state, 'p2p_share' AS type, p2p_share AS share FROM w
"""

STATE_VOLATILITY_SQL = f"""
WITH q AS ({STATE_QUARTER_TRENDS_SQL}),
     s AS (SELECT state, avg(total_amount) AS mean_amount, stddev_samp(total_amount) AS std_amount
           FROM q GROUP BY state)
SELECT state, mean_amount, std_amount,
       CASE WHEN mean_amount = 0 THEN 0.0 ELSE std_amount / mean_amount END AS cv
FROM s
"""

STATE_TYPE_AVG_VALUE_SQL = """
SELECT state, transaction_type, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_count,
       CASE WHEN sum(count) = 0 THEN 0.0 ELSE sum(amount) / sum(count) END AS avg_value
FROM aggregated_transaction GROUP BY state, transaction_type
"""

TYPE_VALUE_DISTRIBUTION_SQL = f"""
WITH v AS ({STATE_TYPE_AVG_VALUE_SQL})
SELECT transaction_type, count(avg_value) AS states, min(avg_value) AS min,
       quantile_cont(avg_value, 0.25) AS q1, quantile_cont(avg_value, 0.5) AS median,
       quantile_cont(avg_value, 0.75) AS q3, max(avg_value) AS max
FROM v GROUP BY transaction_type
"""

TRANSACTION_MIX_SQL = """
WITH chosen AS (
  SELECT state FROM aggregated_transaction WHERE state <> 'All'
  GROUP BY state ORDER BY sum(amount) DESC NULLS FIRST, state LIMIT 5)
SELECT state, transaction_type, sum(amount) AS total_amount
FROM aggregated_transaction WHERE state IN (SELECT state FROM chosen)
GROUP BY state, transaction_type
"""

STATE_RANKINGS_SQL = """
WITH s AS (
  SELECT state, sum(amount) AS total_amount, CAST(sum(count) AS BIGINT) AS total_transactions,
         avg(CASE WHEN count <> 0 THEN amount / count END) AS avg_transaction_value
  FROM aggregated_transaction GROUP BY state HAVING sum(count) > 0)
SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, state) AS INTEGER) AS rank
FROM s ORDER BY total_amount DESC NULLS FIRST, state LIMIT 15
"""

NATIONAL_RECONCILIATION_SQL = """
SELECT year, quarter, transaction_type,
       sum(CASE WHEN state = 'All' THEN amount END) AS national_amount,
       sum(CASE WHEN state <> 'All' THEN amount END) AS states_amount,
       sum(CASE WHEN state = 'All' THEN amount END) - sum(CASE WHEN state <> 'All' THEN amount END) AS difference,
       count(DISTINCT CASE WHEN state <> 'All' THEN state END) AS states
FROM aggregated_transaction GROUP BY year, quarter, transaction_type
"""
