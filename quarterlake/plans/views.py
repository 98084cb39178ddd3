"""Named SQL views over the fact tables and parameterised SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.plans.geography import district_totals, pincode_totals
from quarterlake.plans.insurance import insurance_state_totals
from quarterlake.plans.transactions import state_quarter_trends, state_totals
from quarterlake.plans.users import device_engagement


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the fact tables and the six named views; return the view names.

    ``view_device_engagement`` needs the ``device_usage`` table and is only
    registered when it is given.
    """
    register_tables(tables)
    state_totals(tables["aggregated_transaction"]).createOrReplaceTempView("view_top_states")
    pincode_totals(tables["top_transaction"]).createOrReplaceTempView("view_top_pincodes")
    names = ["view_top_states", "view_top_pincodes"]
    if "aggregated_transaction" in tables:
        state_quarter_trends(tables["aggregated_transaction"]).createOrReplaceTempView("view_state_quarter_trends")
        names.append("view_state_quarter_trends")
    if "map_transaction" in tables:
        district_totals(tables["map_transaction"]).createOrReplaceTempView("view_district_totals")
        names.append("view_district_totals")
    if "aggregated_insurance" in tables:
        insurance_state_totals(tables["aggregated_insurance"]).createOrReplaceTempView("view_insurance_state_totals")
        names.append("view_insurance_state_totals")
    if "device_usage" in tables:
        device_engagement(tables["device_usage"]).createOrReplaceTempView("view_device_engagement")
        names.append("view_device_engagement")
    return names


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text with named parameters (``:name``) bound as literals, never spliced."""
    return spark.sql(text, args=args or {})


# Default parameterised query: largest states from the view, limited by :k.
TOP_STATES_FROM_VIEW = """
SELECT state, total_amount, total_count FROM view_top_states
ORDER BY total_amount DESC NULLS FIRST, state LIMIT :k
"""


def sql_views(spark: SparkSession, tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Register the views and return, per view, its name and row count, plus the
    rows of the parameterised top-states query as a ``query`` entry."""
    from pyspark.sql import functions as F
    names = register_views(spark, tables)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows")
             for n in names]
    top = run_sql(spark, TOP_STATES_FROM_VIEW, {"k": k})
    parts.append(top.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("top_states_query").alias("name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
