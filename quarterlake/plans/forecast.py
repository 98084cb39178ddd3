"""Forecasts of quarterly amounts, with a back-test on the last known year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.plans.transactions import state_quarter_trends

YEAR = 4  # quarters


def state_forecast(txn: DataFrame, recent: int = 12, steady: float = 8.0) -> DataFrame:
    """Each state's amount in the next four quarters, and in the last four as they would have been forecast.

    A line through the state's last ``recent`` quarters gives level and trend; the
    mean ratio of each quarter of the year to that line gives the season, drawn
    towards 1 as if ``steady`` further quarters had none, since a few noisy years say
    little about it. Both halves of the result use the same model: the back-test
    only sees quarters before the four that it forecasts.

    Forecasts are never negative. One is NULL only where the state has no amount in
    the quarters it may use; a state whose last amounts are older than ``recent``
    quarters keeps its last one. ``actual`` is NULL where the state has no amount.
    """
    place = (F.col("year") * YEAR + F.col("quarter") - 1).alias("t")
    series = state_quarter_trends(txn).where((F.col("year") != 0) & F.col("quarter").between(1, 4)) \
        .select("state", place, F.col("total_amount").alias("actual"))
    latest = series.agg(F.max("t")).scalar()
    # What is known at either point in time, counted back from there.
    known = series.where(F.col("actual").isNotNull()).withColumn("cutoff", F.explode(F.array(latest - YEAR, latest))) \
        .withColumn("x", F.col("t") - F.col("cutoff")).where(F.col("x") <= 0)
    fresh = F.when(F.col("x") > -recent, F.col("actual"))
    lines = known.groupBy("state", "cutoff").agg(
        F.coalesce(F.regr_intercept(fresh, "x"), F.avg(fresh), F.max_by("actual", "x")).alias("level"),
        F.coalesce(F.regr_slope(fresh, "x"), F.lit(0.0)).alias("trend"))
    on_line = lambda x: F.col("level") + F.col("trend") * x
    ratio = F.when((F.col("x") > -recent) & (on_line(F.col("x")) > 0), F.col("actual") / on_line(F.col("x")))
    seasons = known.join(lines, ["state", "cutoff"]).groupBy("state", "cutoff", (F.col("t") % YEAR).alias("season")) \
        .agg(((F.coalesce(F.sum(ratio), F.lit(0.0)) + steady) / (F.count(ratio) + steady)).alias("factor"))
    wanted = series.select("state").distinct().withColumn("t", F.explode(F.sequence(latest - YEAR + 1, latest + YEAR))) \
        .withColumn("cutoff", F.when(F.col("t") <= latest, latest - YEAR).otherwise(latest)).withColumn("season", F.col("t") % YEAR)
    forecast = F.greatest(F.lit(0.0), on_line(F.col("t") - F.col("cutoff"))) * F.coalesce("factor", F.lit(1.0))
    first_day = F.make_date(F.floor(F.col("t") / YEAR).cast("int"), F.col("season") * 3 + 1, F.lit(1))
    return (wanted.join(series, ["state", "t"], "left").join(lines, ["state", "cutoff"], "left")
            .join(seasons, ["state", "cutoff", "season"], "left")
            .select("state", first_day.alias("period"), "actual", F.when(F.col("level").isNotNull(), forecast).alias("forecast")))
