"""User, device and engagement metrics (``aggregated_user``, ``map_user``, ``device_usage``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import period_label, top_k
from quarterlake.operators.filters import Slice, slice_filter


def top_devices(dev: DataFrame, flt: Slice | None = None, k: int = 10) -> DataFrame:
    """Device brands with the most users, with their mean user percentage."""
    flt = (flt or Slice()).only("year", "quarter", "states")
    per_brand = (slice_filter(dev, flt).groupBy("device_brand")
                 .agg(F.sum("user_count").alias("total_users"),
                      F.avg("user_percentage").alias("avg_percentage")))
    return top_k(per_brand, "total_users", ["device_brand"], k)


def device_share(dev: DataFrame, flt: Slice | None = None, k: int = 10) -> DataFrame:
    """Each top-``k`` brand's percent of the users of those ``k`` brands.

    The window spans only the ``k`` rows of the top-k.
    """
    top = top_devices(dev, flt, k).select("device_brand", "total_users")
    total = F.sum("total_users").over(Window.partitionBy())
    out = top.withColumn("_total", total)
    return (out.where(F.col("_total").isNotNull() & (F.col("_total") != 0))
            .select("device_brand", "total_users",
                    (100.0 * F.col("total_users") / F.col("_total")).alias("share_pct"))
            .orderBy(F.asc_nulls_first("total_users"), "device_brand"))


def registration_trend(duser: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Registered users summed over districts per year and quarter."""
    flt = (flt or Slice()).only("year", "states")
    return (slice_filter(duser, flt).groupBy("year", "quarter")
            .agg(F.sum("registered_users").alias("registered_users"))
            .withColumn("period", period_label()).orderBy("year", "quarter"))


def state_registration_trend(duser: DataFrame) -> DataFrame:
    """Registered users per state and quarter, summed over districts."""
    return (duser.groupBy("state", "year", "quarter")
            .agg(F.sum("registered_users").alias("total_registered_users")))


def top_registered_states(duser: DataFrame, flt: Slice | None = None, k: int = 10) -> DataFrame:
    """States with the most registered users, summed over districts and quarters.

    A cumulative source figure is overstated by the sum over quarters; that
    is kept as the dashboard defines it.
    """
    flt = (flt or Slice()).only("year", "states")
    per_state = (slice_filter(duser, flt).groupBy("state")
                 .agg(F.sum("registered_users").alias("total_registered_users")))
    return top_k(per_state, "total_registered_users", ["state"], k)


def user_engagement(duser: DataFrame, flt: Slice | None = None, k: int = 15) -> DataFrame:
    """States ranked by the unweighted mean of per-district opens per user."""
    flt = (flt or Slice()).only("year", "quarter", "states")
    ratio = F.when(F.col("registered_users") > 0,
                   F.col("app_opens").cast("double") / F.col("registered_users"))
    per_state = (slice_filter(duser, flt).groupBy("state")
                 .agg(F.sum("registered_users").alias("total_users"),
                      F.sum("app_opens").alias("total_opens"),
                      F.avg(ratio).alias("engagement_rate"))
                 .where(F.col("total_users") > 0))
    return top_k(per_state, "engagement_rate", ["state"], k)


def device_engagement(usage: DataFrame) -> DataFrame:
    """App opens per registered user by brand, as an exact decimal rounded half up.

    The rounding is done in integer arithmetic on the sums, so no binary
    floating-point step can move a value across a rounding boundary.
    """
    sums = (usage.groupBy("brand_name")
            .agg(F.sum("registered_users").alias("total_registered_users"),
                 F.sum("app_opens").alias("total_app_opens")))
    u = F.col("total_registered_users").cast("decimal(38,0)")
    o = F.col("total_app_opens").cast("decimal(38,0)")
    # round-half-away-from-zero of 100*o/u, computed exactly
    cents = F.expr("(abs(o) * 200 + abs(u)) div (abs(u) * 2)")
    sign = F.when((o < 0) != (u < 0), F.lit(-1)).otherwise(F.lit(1))
    ratio = F.when((u != 0) & o.isNotNull(),
                   (sign * cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))
    return (sums.withColumn("o", o).withColumn("u", u)
            .select("brand_name", "total_registered_users", "total_app_opens",
                    ratio.alias("engagement_ratio"))
            .orderBy(F.desc_nulls_first("engagement_ratio"), F.asc_nulls_last("brand_name")))


TOP_DEVICES_SQL = """
SELECT device_brand, CAST(sum(user_count) AS BIGINT) AS total_users, avg(user_percentage) AS avg_percentage
FROM aggregated_user GROUP BY device_brand
ORDER BY total_users DESC NULLS FIRST, device_brand LIMIT 10
"""

DEVICE_SHARE_SQL = f"""
WITH t AS ({TOP_DEVICES_SQL}), s AS (SELECT sum(total_users) AS tot FROM t)
SELECT device_brand, total_users, 100.0 * total_users / s.tot AS share_pct
FROM t, s WHERE s.tot IS NOT NULL AND s.tot <> 0
"""

REGISTRATION_TREND_SQL = """
SELECT year, quarter, CAST(sum(registered_users) AS BIGINT) AS registered_users,
       CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period
FROM map_user GROUP BY year, quarter
"""

STATE_REGISTRATION_TREND_SQL = """
SELECT state, year, quarter, CAST(sum(registered_users) AS BIGINT) AS total_registered_users
FROM map_user GROUP BY state, year, quarter
"""

TOP_REGISTERED_STATES_SQL = """
SELECT state, CAST(sum(registered_users) AS BIGINT) AS total_registered_users
FROM map_user GROUP BY state ORDER BY total_registered_users DESC NULLS FIRST, state LIMIT 10
"""

USER_ENGAGEMENT_SQL = """
SELECT state, CAST(sum(registered_users) AS BIGINT) AS total_users, CAST(sum(app_opens) AS BIGINT) AS total_opens,
       avg(CASE WHEN registered_users > 0 THEN app_opens / registered_users END) AS engagement_rate
FROM map_user GROUP BY state HAVING sum(registered_users) > 0
ORDER BY engagement_rate DESC NULLS FIRST, state LIMIT 15
"""

DEVICE_ENGAGEMENT_SQL = """
WITH s AS (SELECT brand_name, CAST(sum(registered_users) AS BIGINT) AS total_registered_users,
                  CAST(sum(app_opens) AS BIGINT) AS total_app_opens
           FROM device_usage GROUP BY brand_name)
SELECT brand_name, total_registered_users, total_app_opens,
       CASE WHEN total_registered_users <> 0 AND total_app_opens IS NOT NULL THEN
         CAST(sign(total_app_opens) * sign(total_registered_users)
              * ((abs(CAST(total_app_opens AS HUGEINT)) * 200 + abs(total_registered_users))
                 // (abs(CAST(total_registered_users AS HUGEINT)) * 2)) AS DECIMAL(38,0)) / 100
       END::DECIMAL(38,2) AS engagement_ratio
FROM s
"""
